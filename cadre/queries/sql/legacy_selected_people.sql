-- with: legacy_entry_years
SELECT selection_id, people.*
FROM selections AS wanted
JOIN legacy_entry_years AS people
    ON wanted.agency IN ('Todos', people.agency)
    AND wanted.has_role IN ('Todos', people.has_role)
    AND wanted.grade_class IN ('Todas', people.grade_class)
    AND wanted.entry_year IN ('Todos', people.legacy_year)
