-- with: numbered_roster
WITH fields AS (
    FROM numbered_roster UNPIVOT INCLUDE NULLS (
        field_value FOR field_name IN (
            person_name, agency, grade, role_label, has_role, service_entry, role_entry
        )
    )
)
SELECT
    new.snapshot, person_key, field_name, old.field_value AS old_value, new.field_value AS new_value
FROM fields AS new
JOIN fields AS old USING (person_key, field_name)
WHERE old.month_no = new.month_no - 1 AND old.field_value IS DISTINCT FROM new.field_value
