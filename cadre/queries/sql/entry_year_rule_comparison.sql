-- with: legacy_entry_years
SELECT
    years.entry_year,
    count(*) FILTER (legacy_year = years.entry_year) AS earlier_n,
    count(*) FILTER (people.entry_year = years.entry_year) AS current_n,
    count(*) FILTER (legacy_year = people.entry_year) AS both_n
FROM (
    SELECT entry_year FROM legacy_entry_years UNION SELECT legacy_year FROM legacy_entry_years
) AS years
JOIN legacy_entry_years AS people ON years.entry_year IN (people.entry_year, legacy_year)
GROUP BY years.entry_year
