SELECT
    grade,
    has_role,
    count(*) AS n,
    n / sum(n) OVER (PARTITION BY grade) * 100 AS pct,
    dense_rank() OVER (ORDER BY grade)::INTEGER AS place
FROM published_roster
WHERE grade IS NOT NULL AND has_role IS NOT NULL
GROUP BY grade, has_role
