-- with: departure_lines
SELECT flow_year, sum(quantity)::BIGINT AS departures, count(DISTINCT export_id) AS exports
FROM departure_lines
GROUP BY flow_year
