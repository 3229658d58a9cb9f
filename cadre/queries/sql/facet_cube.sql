-- with: enrich_roster
SELECT
    agency_choice AS agency,
    role_choice AS has_role,
    class_choice AS grade_class,
    year_choice AS entry_year,
    count(*) AS total,
    count(*) FILTER (people.has_role = 'Sim') AS with_role,
    with_role / total * 100 AS pct,
    count(DISTINCT people.agency) AS agencies,
    first(people.entry_year ORDER BY year_n DESC, people.entry_year) AS modal_year
FROM (
    SELECT
        *,
        count(*) OVER (
            PARTITION BY agency_choice, role_choice, class_choice, year_choice, entry_year
        ) AS year_n
    FROM (
        SELECT
            *,
            if(filters & 1 > 0, nullif(agency, 'Todos'), 'Todos') AS agency_choice,
            if(filters & 2 > 0, nullif(has_role, 'Todos'), 'Todos') AS role_choice,
            if(filters & 4 > 0, grade_class, 'Todas') AS class_choice,
            if(filters & 8 > 0, entry_year, 'Todos') AS year_choice
        FROM (SELECT *, unnest(range(16)) AS filters FROM enrich_roster)
    )
    WHERE agency_choice IS NOT NULL
        AND role_choice IN ('Todos', 'Sim', 'Não')
        AND class_choice != 'Desconhecida'
        AND year_choice != 'Desconhecido'
) AS people
GROUP BY agency_choice, role_choice, class_choice, year_choice
