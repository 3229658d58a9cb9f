-- with: all_careers_roster, registry_role_levels
SELECT
    snapshot,
    career,
    count(*) AS total,
    count(*) FILTER (has_role = 'Sim') AS with_role,
    with_role / total * 100 AS pct,
    count(DISTINCT agency) AS agencies,
    avg(level_order) FILTER (level_order > 0) AS mean_level,
    row_number() OVER (PARTITION BY snapshot ORDER BY total DESC, career)::INTEGER AS place
FROM all_careers_roster
JOIN registry_role_levels USING (role_label)
GROUP BY snapshot, career
