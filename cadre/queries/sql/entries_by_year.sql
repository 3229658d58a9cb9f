-- with: enrich_roster
SELECT entry_year, count(*) AS n, row_number() OVER (ORDER BY entry_year)::INTEGER AS place
FROM enrich_roster
WHERE entry_date IS NOT NULL
GROUP BY entry_year
