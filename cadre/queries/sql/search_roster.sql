-- with: enrich_roster
SELECT
    * EXCLUDE (grade_class, entry_date, entry_year, role_type, level_label, level_order),
    count(*) OVER () AS matched,
    (SELECT count(*) FROM published_roster) AS total
FROM enrich_roster
WHERE list_bool_or([
    regexp_matches(visible, '^fundação|nível 1[3-7]', 'i')
    FOR visible IN [
        person_name, agency, grade, role_label, has_role, service_entry, role_entry, role_summary
    ]
])
