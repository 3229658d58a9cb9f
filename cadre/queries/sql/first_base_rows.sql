-- with: cleaned_registry
SELECT snapshot, person_id, row_ord, person_name, home_agency AS agency, grade, service_entry
FROM cleaned_registry
WHERE is_base AND person_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY snapshot, person_id ORDER BY row_ord) = 1
