-- with: enrich_roster
SELECT
    * REPLACE (
        nullif(person_name, '') AS person_name,
        nullif(agency, '') AS agency,
        nullif(role_label, '') AS role_label,
        nullif(service_entry, '') AS service_entry,
        nullif(role_entry, '') AS role_entry
    )
FROM enrich_roster
WHERE has_role = 'Sim' AND grade_class = 'B'
