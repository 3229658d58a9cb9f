-- with: enrich_roster
SELECT 'agency' AS facet, agency AS choice, row_number() OVER (ORDER BY agency)::INTEGER AS place
FROM enrich_roster WHERE agency IS NOT NULL GROUP BY agency
UNION ALL
SELECT 'grade_class', grade_class, row_number() OVER (ORDER BY grade_class)::INTEGER
FROM enrich_roster WHERE grade_class != 'Desconhecida' GROUP BY grade_class
UNION ALL
SELECT 'entry_year', entry_year, row_number() OVER (ORDER BY entry_year DESC)::INTEGER
FROM enrich_roster WHERE entry_year != 'Desconhecido' GROUP BY entry_year
UNION ALL
VALUES ('has_role', 'Sim', 1), ('has_role', 'Não', 2)
