WITH stripped AS (
    SELECT
        person_id,
        upper(regexp_replace(title, '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g')) AS career,
        regexp_replace(left_on, '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g') AS written,
        try_strptime(written, '%d/%m/%Y')::DATE AS day
    FROM departure_notices
),
kept AS (
    SELECT career, person_id, year(max(day) OVER (PARTITION BY career, person_id)) AS last_year
    FROM stripped
    WHERE regexp_full_match(written, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND year(day) > 0
        AND person_id IS NOT NULL AND career NOT IN ('', '-1', '0', 'NAN', 'SEM INFORMAÇÃO')
)
SELECT
    career,
    last_year::VARCHAR AS flow_year,
    count(DISTINCT person_id) AS departures,
    count(*) AS notices
FROM kept
GROUP BY ALL
