-- Registry rows with all fields but the id stripped, and the name as written beside them.
SELECT
    row_ord,
    snapshot,
    person_id,
    loaded_at,
    person_name AS written_name,
    coalesce(contains(upper(title), 'ANALISTA EM TECNOL DA INFORMACAO'), false) AS is_base,
    regexp_replace(
        COLUMNS(* EXCLUDE (row_ord, snapshot, person_id, loaded_at)),
        '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g'
    )
FROM registry
