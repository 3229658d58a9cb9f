-- with: enrich_roster
SELECT * EXCLUDE (entry_date, role_type, level_label, level_order)
FROM enrich_roster
WHERE has_role = 'Sim' AND entry_year = '2010'
