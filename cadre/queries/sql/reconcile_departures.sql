-- with: archive_exits
WITH dated AS (
    SELECT
        person_id,
        regexp_replace(left_on, '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g') AS written,
        try_strptime(written, '%d/%m/%Y')::DATE AS day
    FROM departure_notices
    WHERE person_id IS NOT NULL AND contains(upper(title), 'ANALISTA EM TECNOL DA INFORMACAO')
),
reported AS (
    SELECT person_id AS person_key, count(*) AS notices, max(day) AS left_on
    FROM dated
    WHERE regexp_full_match(written, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND year(day) > 0
    GROUP BY person_id
),
observed AS (
    SELECT person_key, snapshot AS last_seen, month, next_snapshot, kind
    FROM archive_exits
    QUALIFY snapshot = max(snapshot) OVER (PARTITION BY person_key)
)
SELECT
    person_key,
    CASE
        WHEN notices IS NULL THEN 'unreported'
        WHEN last_seen IS NULL THEN 'unknown_person'
        WHEN datediff('month', left_on, month) > 1 THEN 'listed_after'
        WHEN next_snapshot < strftime(left_on, '%Y%m') THEN 'dropped_early'
        ELSE 'consistent'
    END AS status,
    coalesce(notices, 0) AS notices,
    left_on,
    last_seen
FROM observed FULL JOIN reported USING (person_key)
WHERE notices > 0 OR kind = 'departed'
