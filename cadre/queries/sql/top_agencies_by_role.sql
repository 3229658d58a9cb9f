-- with: agency_places
SELECT agency, has_role, count(*) AS n, agency_places.n AS agency_total, place
FROM published_roster
JOIN agency_places USING (agency)
WHERE place <= 10 AND has_role IS NOT NULL
GROUP BY ALL
