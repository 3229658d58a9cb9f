-- with: enrich_roster
SELECT level_order, count(*) AS n, avg(wait) AS mean_years, median(wait) AS median_years
FROM (
    SELECT level_order, (try_strptime(role_entry, '%d/%m/%Y')::DATE - entry_date) / 365.25 AS wait
    FROM enrich_roster
    WHERE role_type = 'FCE' AND regexp_full_match(role_entry, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
)
WHERE wait >= 0
GROUP BY level_order
