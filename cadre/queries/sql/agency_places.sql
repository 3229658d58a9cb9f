SELECT agency, count(*) AS n, row_number() OVER (ORDER BY count(*) DESC, agency)::INTEGER AS place
FROM published_roster
WHERE agency IS NOT NULL
GROUP BY agency
