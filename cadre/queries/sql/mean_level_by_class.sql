-- with: enrich_roster
SELECT
    grade_class,
    round_even(sum(level_order) / count(*) * 10, 0) / 10 AS mean_level,
    count(*) AS n,
    row_number() OVER (ORDER BY mean_level DESC, grade_class)::INTEGER AS place
FROM enrich_roster
WHERE role_type = 'FCE' AND grade IS NOT NULL
GROUP BY grade_class
