-- with: archive_roster, archive_identities
-- Every roster row of the archive, with the kind of exit that follows it, if any.
WITH seen AS (
    SELECT * FROM archive_roster JOIN archive_identities ON person_id = person_key
),
months AS (
    SELECT
        snapshot,
        strptime(snapshot, '%Y%m') AS month,
        lead(snapshot) OVER (ORDER BY snapshot) AS next_snapshot,
        strftime(strptime(next_snapshot, '%Y%m') + INTERVAL 12 MONTH, '%Y%m') AS deadline,
        max(snapshot) OVER () AS latest
    FROM (SELECT DISTINCT snapshot FROM seen)
),
followed AS (
    SELECT
        *,
        (person_key, next_snapshot) IN (SELECT (person_key, snapshot) FROM seen) AS stays,
        (
            SELECT min(snapshot) FROM seen
            WHERE identity_id = member.identity_id AND snapshot > member.snapshot
        ) AS back_in
    FROM seen AS member JOIN months USING (snapshot)
)
SELECT
    *,
    CASE
        WHEN next_snapshot IS NULL OR stays THEN NULL
        WHEN back_in = next_snapshot THEN 'reissued'
        WHEN back_in <= deadline THEN 'returned'
        WHEN deadline > latest THEN 'pending'
        ELSE 'departed'
    END AS kind
FROM followed
