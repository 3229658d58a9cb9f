-- with: enrich_roster
SELECT
    grade_class,
    count(*) AS n,
    n / sum(n) OVER () * 100 AS pct,
    dense_rank() OVER (
        ORDER BY list_position(['A', 'B', 'C', 'ESPECIAL'], grade_class) NULLS LAST, grade_class
    )::INTEGER AS place
FROM enrich_roster
WHERE grade IS NOT NULL
GROUP BY grade_class
