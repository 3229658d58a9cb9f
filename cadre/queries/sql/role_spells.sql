-- with: enriched_monthly_roster
SELECT
    spells.* EXCLUDE (last_month_no, ongoing),
    CASE
        WHEN ongoing THEN 'ongoing' WHEN later.person_key IS NULL THEN 'left' ELSE 'ended'
    END AS outcome
FROM (
    SELECT
        person_key,
        min(snapshot) AS first_snapshot,
        max(snapshot) AS last_snapshot,
        count(*) AS snapshots,
        count(DISTINCT role_label) AS roles,
        max(level_order) AS top_level,
        max(month_no) AS last_month_no,
        bool_or(is_last) AS ongoing
    FROM (
        SELECT *, month_no - row_number() OVER (PARTITION BY person_key ORDER BY month_no) AS run
        FROM enriched_monthly_roster
        WHERE has_role = 'Sim'
    )
    GROUP BY person_key, run
) AS spells
LEFT JOIN numbered_roster AS later
    ON later.person_key = spells.person_key AND later.month_no = last_month_no + 1
