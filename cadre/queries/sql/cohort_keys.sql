-- with: stripped_registry
SELECT DISTINCT snapshot, person_id FROM stripped_registry WHERE is_base AND person_id IS NOT NULL
