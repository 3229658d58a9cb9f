SELECT
    agency,
    count(*) AS total,
    count(*) FILTER (has_role = 'Sim') AS with_role,
    round_even(with_role / total * 100 * 10, 0) / 10 AS pct
FROM published_roster
WHERE agency IS NOT NULL
GROUP BY agency
