-- with: build_roster
SELECT build_roster.*, post.row_ord AS base_row_ord, held.row_ord AS role_row_ord
FROM build_roster
JOIN first_base_rows AS post
    ON post.snapshot = build_roster.snapshot AND post.person_id = person_key
LEFT JOIN first_role_rows AS held
    ON held.snapshot = build_roster.snapshot AND held.person_id = person_key
