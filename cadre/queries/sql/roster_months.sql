-- with: build_roster
-- The roster's snapshots, numbered in text order.
SELECT
    snapshot,
    row_number() OVER (ORDER BY snapshot) AS month_no,
    snapshot = max(snapshot) OVER () AS is_last
FROM (SELECT DISTINCT snapshot FROM build_roster)
