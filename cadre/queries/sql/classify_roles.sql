-- with: enrich_roster
SELECT role_label, role_summary, role_type, level_label, level_order, count(*) AS n
FROM enrich_roster
WHERE role_label IS NOT NULL
GROUP BY ALL
