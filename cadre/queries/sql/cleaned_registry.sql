-- with: grade_labels, role_labels
-- Every registry row cleaned both as a base row and as a role row.
SELECT
    row_ord,
    snapshot,
    person_id,
    written_name,
    loaded_at,
    link_type,
    upper(title) AS career,
    is_base,
    coalesce(
        link_type = '1' AND role_label IS NOT NULL AND NOT is_base
        AND upper(title) NOT IN ('', '-1', '0', 'NAN'),
        false
    ) AS is_role,
    nullif(person_name, '') AS person_name,
    coalesce(upper(agency), 'NAN') AS home_agency,
    if(home_agency IN ('-1', '0', 'NAN', 'SEM INFORMAÇÃO'), NULL, home_agency) AS role_agency,
    grade,
    suspect,
    role_label,
    CASE
        WHEN service_entry NOT IN ('', 'nan', '-1', '0', 'SEM INFORMAÇÃO') THEN service_entry
        ELSE 'Não informada'
    END AS service_entry,
    CASE
        WHEN role_entry NOT IN ('', 'nan', '-1', '0', 'SEM INFORMAÇÃO') THEN role_entry
        ELSE 'Não informada'
    END AS role_entry
FROM stripped_registry
JOIN grade_labels USING (row_ord)
JOIN role_labels USING (row_ord)
