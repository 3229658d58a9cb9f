-- with: enriched_monthly_roster
SELECT
    snapshot,
    count(*) AS total,
    count(*) FILTER (has_role = 'Sim') AS with_role,
    with_role / total * 100 AS pct,
    count(DISTINCT agency) AS agencies,
    first(entry_year ORDER BY year_n DESC, entry_year) AS modal_year,
    max(year_n) AS modal_year_n
FROM (
    SELECT *, count(*) OVER (PARTITION BY snapshot, entry_year) AS year_n
    FROM enriched_monthly_roster
)
GROUP BY snapshot
