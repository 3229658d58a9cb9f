-- with: build_roster
SELECT snapshot, agency, count(*) AS total, count(*) FILTER (has_role = 'Sim') AS with_role
FROM build_roster
WHERE agency IS NOT NULL
GROUP BY snapshot, agency
