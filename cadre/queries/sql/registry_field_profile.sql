SELECT
    snapshot,
    field_name,
    count(*) AS n,
    count(*) FILTER (stored IS NULL) AS null_n,
    count(*) FILTER (stripped = '') AS blank_n,
    count(*) FILTER (stripped NOT IN ('', stored)) AS padded_n,
    count(*) FILTER (upper(stripped) IN ('-1', '0', 'NAN', 'SEM INFORMAÇÃO')) AS placeholder_n,
    count(DISTINCT stored) AS distinct_n,
    max(length(stored))::INTEGER AS max_length
FROM (
    SELECT *, regexp_replace(stored, '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g') AS stripped
    FROM registry UNPIVOT INCLUDE NULLS (
        stored FOR field_name IN (COLUMNS(* EXCLUDE (row_ord, snapshot, loaded_at)))
    )
)
GROUP BY snapshot, field_name
