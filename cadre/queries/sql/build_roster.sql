-- with: first_base_rows, first_role_rows
SELECT
    snapshot,
    person_id AS person_key,
    post.person_name,
    nullif(coalesce(held.role_agency, post.agency), '') AS agency,
    post.grade,
    coalesce(held.role_label, 'Sem Função') AS role_label,
    if(held.row_ord IS NULL, 'Não', 'Sim') AS has_role,
    post.service_entry,
    coalesce(held.role_entry, '-') AS role_entry
FROM first_base_rows AS post
LEFT JOIN first_role_rows AS held USING (snapshot, person_id)
