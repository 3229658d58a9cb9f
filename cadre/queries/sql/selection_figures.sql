-- with: selected_people
SELECT
    selection_id,
    count(year_n) AS total,
    count(*) FILTER (has_role = 'Sim') AS with_role,
    if(total = 0, 0, with_role / total * 100) AS pct,
    count(DISTINCT agency) AS agencies,
    coalesce(first(entry_year ORDER BY year_n DESC, entry_year), '-') AS modal_year,
    coalesce(max(year_n), 0) AS modal_year_n
FROM (SELECT selection_id FROM selections)
LEFT JOIN (
    SELECT *, count(*) OVER (PARTITION BY selection_id, entry_year) AS year_n FROM selected_people
) USING (selection_id)
GROUP BY selection_id
