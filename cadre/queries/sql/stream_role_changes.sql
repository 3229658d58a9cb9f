-- with: build_roster
SELECT
    new.snapshot,
    new.person_key,
    CASE
        WHEN old.has_role = new.has_role THEN 'changed'
        WHEN new.has_role = 'Sim' THEN 'appointed'
        ELSE 'dismissed'
    END AS event_type,
    old.snapshot AS previous_snapshot,
    old.role_label AS old_role,
    new.role_label AS new_role
FROM build_roster AS new
ASOF JOIN build_roster AS old ON new.person_key = old.person_key AND new.snapshot > old.snapshot
WHERE old.role_label != new.role_label
