-- with: entries_by_year, clean_departures
SELECT
    *,
    entries - departures AS net,
    entries >= departures AS is_gain,
    row_number() OVER (ORDER BY flow_year)::INTEGER AS place
FROM (
    SELECT flow_year, coalesce(n, 0) AS entries, coalesce(departures, 0) AS departures
    FROM (SELECT entry_year AS flow_year, n FROM entries_by_year)
    FULL JOIN clean_departures USING (flow_year)
)
WHERE try_cast(flow_year AS DOUBLE) >= 2010 AND EXISTS (FROM clean_departures)
