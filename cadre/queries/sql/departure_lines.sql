SELECT export_id, year_text AS flow_year, try_cast(quantity_text AS BIGINT) AS quantity
FROM departures
WHERE regexp_full_match(year_text, '[0-9]+') AND regexp_full_match(quantity_text, '[0-9]{1,9}')
