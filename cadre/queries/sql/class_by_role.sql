-- with: enrich_roster
SELECT
    grade_class,
    has_role,
    count(*) AS n,
    dense_rank() OVER (
        ORDER BY list_position(['A', 'B', 'C', 'ESPECIAL'], grade_class) NULLS LAST, grade_class
    )::INTEGER AS place
FROM enrich_roster
WHERE grade IS NOT NULL AND has_role IS NOT NULL
GROUP BY grade_class, has_role
