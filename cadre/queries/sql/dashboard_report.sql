-- with: selection_figures
SELECT selection_id, 'top_agencies_by_role' AS panel, agency AS category, has_role, count(*) AS n
FROM selected_people
SEMI JOIN (
    SELECT selection_id, agency FROM selected_people WHERE agency IS NOT NULL
    GROUP BY selection_id, agency
    QUALIFY row_number() OVER (PARTITION BY selection_id ORDER BY count(*) DESC, agency) <= 10
) USING (selection_id, agency)
WHERE has_role IS NOT NULL GROUP BY ALL
UNION ALL
SELECT selection_id, 'grade_by_role', grade, has_role, count(*)
FROM selected_people WHERE grade IS NOT NULL AND has_role IS NOT NULL GROUP BY ALL
UNION ALL
SELECT selection_id, 'entries_by_year', entry_year, 'Todos', count(*)
FROM selected_people WHERE entry_date IS NOT NULL GROUP BY ALL
UNION ALL
SELECT selection_id, 'class_by_role', grade_class, has_role, count(*)
FROM selected_people WHERE grade IS NOT NULL AND has_role IS NOT NULL GROUP BY ALL
UNION ALL
SELECT selection_id, 'role_type_distribution', role_type, 'Todos', count(*)
FROM selected_people WHERE level_order >= 0 GROUP BY ALL
UNION ALL
SELECT selection_id, 'level_histogram', level_label, 'Todos', count(*)
FROM selected_people WHERE level_order > 0 GROUP BY ALL
UNION ALL
SELECT selection_id, 'kpi', category, 'Todos', n
FROM selection_figures UNPIVOT (n FOR category IN (total, with_role, agencies))
UNION ALL
SELECT selection_id, 'modal_year', modal_year, 'Todos', modal_year_n FROM selection_figures
