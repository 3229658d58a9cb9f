-- with: first_role_rows
SELECT
    snapshot,
    career,
    person_id AS person_key,
    post.person_name,
    nullif(coalesce(held.role_agency, post.home_agency), '') AS agency,
    post.grade,
    coalesce(held.role_label, 'Sem Função') AS role_label,
    if(held.row_ord IS NULL, 'Não', 'Sim') AS has_role,
    post.service_entry,
    coalesce(held.role_entry, '-') AS role_entry
FROM (
    SELECT DISTINCT ON (snapshot, career, person_id) *
    FROM cleaned_registry
    WHERE person_id IS NOT NULL
        AND link_type IS DISTINCT FROM '1'
        AND career NOT IN ('', '-1', '0', 'NAN', 'SEM INFORMAÇÃO')
    ORDER BY row_ord
) AS post
LEFT JOIN first_role_rows AS held USING (snapshot, person_id)
