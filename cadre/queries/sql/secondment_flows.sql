-- with: first_base_rows, first_role_rows, registry_role_levels
SELECT
    snapshot,
    agency AS home_agency,
    role_agency AS host_agency,
    count(*) AS people,
    count(*) FILTER (level_order > 0) AS fce_holders,
    count(*) FILTER (level_order BETWEEN 1 AND 12) AS fce_below_13
FROM first_base_rows
JOIN first_role_rows USING (snapshot, person_id)
JOIN registry_role_levels USING (role_label)
WHERE agency != role_agency AND '' NOT IN (agency, role_agency)
GROUP BY ALL
