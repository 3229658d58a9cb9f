-- with: cohort_keys
SELECT registry.* EXCLUDE (loaded_at), is_base
FROM registry
SEMI JOIN cohort_keys USING (snapshot, person_id)
JOIN stripped_registry USING (row_ord)
