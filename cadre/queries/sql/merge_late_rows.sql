-- with: build_roster, early_roster
SELECT
    changed.snapshot,
    changed.person_key,
    if(early.person_key IS NULL, 'insert', 'update') AS change_type,
    changed.* EXCLUDE (snapshot, person_key)
FROM (SELECT * FROM build_roster EXCEPT SELECT * FROM early_roster) AS changed
LEFT JOIN early_roster AS early
    ON early.snapshot = changed.snapshot AND early.person_key = changed.person_key
