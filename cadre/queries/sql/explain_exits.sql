-- with: archive_exits
SELECT
    next_snapshot AS snapshot,
    count(kind) AS exits,
    count(*) FILTER (kind = 'reissued') AS reissued,
    count(*) FILTER (kind = 'returned') AS returned,
    count(*) FILTER (kind = 'pending') AS pending,
    count(*) FILTER (kind = 'departed') AS departed
FROM archive_exits
WHERE next_snapshot IS NOT NULL
GROUP BY next_snapshot
