-- with: cleaned_registry
SELECT snapshot, person_id, row_ord, role_label, role_agency, role_entry
FROM cleaned_registry
WHERE is_role AND person_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY snapshot, person_id ORDER BY row_ord) = 1
