-- with: cleaned_registry
SELECT
    make_timestamp(epoch_us(loaded_at))::DATE AS load_day,
    snapshot,
    count(*) AS n,
    count(*) FILTER (is_base) AS base_rows,
    count(*) FILTER (person_id IS NULL) AS null_keys,
    count(*) FILTER (suspect) AS suspect_grades
FROM cleaned_registry
GROUP BY ALL
