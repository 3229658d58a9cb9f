-- with: stripped_registry
SELECT row_ord, cls[1] || lower(cls[2:]) || '-' || step || if(suspect, '(?)', '') AS grade, suspect
FROM (
    SELECT
        *,
        CASE
            WHEN cls = 'A' THEN step NOT IN ('I', 'II', 'III', 'IV', 'V')
            WHEN cls IN ('B', 'C') THEN step NOT IN ('I', 'II', 'III', 'IV', 'V', 'VI')
            WHEN cls = 'ESPECIAL' THEN step NOT IN ('I', 'II', 'III')
            ELSE false
        END AS suspect
    FROM (
        SELECT
            row_ord,
            coalesce(upper(cls), '-') AS cls,
            CASE
                WHEN regexp_full_match(step, '0{0,2}[1-6]')
                    THEN ['I', 'II', 'III', 'IV', 'V', 'VI'][step::INTEGER]
                ELSE coalesce(step, '-')
            END AS step
        FROM stripped_registry
    )
)
