-- with: numbered_roster
SELECT
    * EXCLUDE (snapshot, month_no, is_last),
    min(snapshot) OVER (PARTITION BY person_key) AS first_snapshot,
    snapshot AS last_snapshot,
    is_last AS active
FROM numbered_roster
QUALIFY snapshot = max(snapshot) OVER (PARTITION BY person_key)
