-- with: legacy_selected_people
SELECT
    selection_id,
    'class_distribution' AS panel,
    grade_class AS category,
    count(*) / sum(count(*)) OVER (PARTITION BY selection_id) * 100 AS measure,
    row_number() OVER (
        PARTITION BY selection_id
        ORDER BY list_position(['A', 'B', 'C', 'ESPECIAL'], grade_class) NULLS LAST, grade_class
    )::INTEGER AS place
FROM legacy_selected_people WHERE grade IS NOT NULL GROUP BY selection_id, grade_class
UNION ALL
SELECT
    selection_id,
    'top_agencies',
    agency,
    count(*) AS n,
    row_number() OVER (PARTITION BY selection_id ORDER BY n DESC, agency)::INTEGER AS place
FROM legacy_selected_people WHERE agency IS NOT NULL GROUP BY selection_id, agency
QUALIFY place <= 20
UNION ALL
SELECT
    selection_id,
    'top_agencies_by_rate',
    agency,
    round_even(count(*) FILTER (has_role = 'Sim') / count(*) * 100 * 10, 0) / 10 AS pct,
    row_number() OVER (PARTITION BY selection_id ORDER BY pct DESC, agency)::INTEGER AS place
FROM legacy_selected_people WHERE agency IS NOT NULL GROUP BY selection_id, agency
HAVING count(*) >= 3
QUALIFY place <= 15
UNION ALL
SELECT
    selection_id,
    'mean_level_by_class',
    grade_class,
    round_even(sum(level_order) / count(*) * 10, 0) / 10 AS mean_level,
    row_number() OVER (PARTITION BY selection_id ORDER BY mean_level DESC, grade_class)::INTEGER
FROM legacy_selected_people WHERE role_type = 'FCE' AND grade IS NOT NULL
GROUP BY selection_id, grade_class
UNION ALL
SELECT
    selection_id,
    'mean_tenure',
    'Todos',
    round_even(avg(DATE '2026-02-28' - entry_date) / 365.25 * 10, 0) / 10,
    1
FROM selections LEFT JOIN legacy_selected_people USING (selection_id) GROUP BY selection_id
