-- with: enrich_roster
SELECT
    count(*) AS total,
    count(*) FILTER (has_role = 'Sim') AS with_role,
    if(total = 0, 0, with_role / total * 100) AS pct,
    count(DISTINCT agency) AS agencies,
    coalesce(first(entry_year ORDER BY year_n DESC, entry_year), '-') AS modal_year,
    coalesce(max(year_n), 0) AS modal_year_n
FROM (SELECT *, count(*) OVER (PARTITION BY entry_year) AS year_n FROM enrich_roster)
