-- with: enrich_roster
SELECT
    level_order,
    level_label,
    count(*) AS n,
    row_number() OVER (ORDER BY level_order)::INTEGER AS place
FROM enrich_roster
WHERE role_type = 'FCE'
GROUP BY level_order, level_label
