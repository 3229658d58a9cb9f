-- with: on_time_rows
SELECT
    snapshot,
    person_id AS person_key,
    post.person_name,
    nullif(coalesce(held.role_agency, post.home_agency), '') AS agency,
    post.grade,
    coalesce(held.role_label, 'Sem Função') AS role_label,
    if(held.row_ord IS NULL, 'Não', 'Sim') AS has_role,
    post.service_entry,
    coalesce(held.role_entry, '-') AS role_entry
FROM (
    SELECT DISTINCT ON (snapshot, person_id) * FROM on_time_rows WHERE is_base ORDER BY row_ord
) AS post
LEFT JOIN (
    SELECT DISTINCT ON (snapshot, person_id) * FROM on_time_rows WHERE is_role ORDER BY row_ord
) AS held USING (snapshot, person_id)
WHERE person_id IS NOT NULL
