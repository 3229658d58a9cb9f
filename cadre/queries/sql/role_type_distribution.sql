-- with: enrich_roster
SELECT
    role_type,
    count(*) AS n,
    n / sum(n) OVER () * 100 AS pct,
    row_number() OVER (ORDER BY n DESC, role_type)::INTEGER AS place
FROM enrich_roster
WHERE role_type != 'Sem Função'
GROUP BY role_type
