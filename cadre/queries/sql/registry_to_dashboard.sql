-- with: monthly_figures
SELECT snapshot, 'top_agencies_by_role' AS panel, agency AS category, has_role, count(*) AS n
FROM enriched_monthly_roster
SEMI JOIN (
    SELECT snapshot, agency FROM enriched_monthly_roster WHERE agency IS NOT NULL
    GROUP BY snapshot, agency
    QUALIFY row_number() OVER (PARTITION BY snapshot ORDER BY count(*) DESC, agency) <= 10
) USING (snapshot, agency)
WHERE has_role IS NOT NULL GROUP BY ALL
UNION ALL
SELECT snapshot, 'grade_by_role', grade, has_role, count(*)
FROM enriched_monthly_roster WHERE grade IS NOT NULL AND has_role IS NOT NULL GROUP BY ALL
UNION ALL
SELECT snapshot, 'entries_by_year', entry_year, 'Todos', count(*)
FROM enriched_monthly_roster WHERE entry_date IS NOT NULL GROUP BY ALL
UNION ALL
SELECT snapshot, 'class_by_role', grade_class, has_role, count(*)
FROM enriched_monthly_roster WHERE grade IS NOT NULL AND has_role IS NOT NULL GROUP BY ALL
UNION ALL
SELECT
    snapshot, 'role_type_distribution', if(level_order > 0, 'FCE', 'Outras Funções'), 'Todos',
    count(*)
FROM enriched_monthly_roster WHERE level_order >= 0 GROUP BY ALL
UNION ALL
SELECT snapshot, 'level_histogram', printf('Nível %02d', level_order), 'Todos', count(*)
FROM enriched_monthly_roster WHERE level_order > 0 GROUP BY ALL
UNION ALL
SELECT snapshot, 'kpi', category, 'Todos', n
FROM monthly_figures UNPIVOT (n FOR category IN (total, with_role, agencies))
UNION ALL
SELECT snapshot, 'modal_year', modal_year, 'Todos', modal_year_n FROM monthly_figures
