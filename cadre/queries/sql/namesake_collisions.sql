-- with: stripped_registry
SELECT
    snapshot,
    written_name AS person_name,
    count(DISTINCT person_id) AS people,
    count(DISTINCT person_id) FILTER (is_base) AS cohort_people
FROM stripped_registry
WHERE written_name IS NOT NULL
GROUP BY snapshot, written_name
HAVING people > 1 AND cohort_people > 0
