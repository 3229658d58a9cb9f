-- with: numbered_roster
WITH ladder AS (
    FROM unnest([
        'A-I', 'A-II', 'A-III', 'A-IV', 'A-V',
        'B-I', 'B-II', 'B-III', 'B-IV', 'B-V', 'B-VI',
        'C-I', 'C-II', 'C-III', 'C-IV', 'C-V', 'C-VI',
        'Especial-I', 'Especial-II', 'Especial-III'
    ]) WITH ORDINALITY AS rungs (grade, rung)
)
SELECT
    new.snapshot,
    new.person_key,
    old.grade AS from_grade,
    new.grade AS to_grade,
    (reached.rung - started.rung)::INTEGER AS rungs,
    CASE
        WHEN rungs < 0 THEN 'regression'
        WHEN rungs > 1 THEN 'jump'
        WHEN new.grade LIKE '%-I' THEN 'promotion'
        ELSE 'progression'
    END AS kind,
    old.has_role = 'Sim' AS had_role
FROM numbered_roster AS new
JOIN numbered_roster AS old ON old.person_key = new.person_key AND old.month_no = new.month_no - 1
JOIN ladder AS started ON started.grade = old.grade
JOIN ladder AS reached ON reached.grade = new.grade
WHERE old.grade != new.grade
