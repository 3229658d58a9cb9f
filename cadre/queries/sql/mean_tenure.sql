-- with: enrich_roster
SELECT
    count(entry_date) AS n,
    avg(DATE '2026-02-28' - entry_date) / 365.25 AS mean_years,
    round_even(mean_years * 10, 0) / 10 AS shown_years
FROM enrich_roster
