-- with: agency_role_rate
SELECT *, row_number() OVER (ORDER BY pct DESC, agency)::INTEGER AS place
FROM agency_role_rate
WHERE total >= 3
QUALIFY place <= 15
