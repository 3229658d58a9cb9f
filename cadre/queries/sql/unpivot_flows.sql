-- with: flow_balance
SELECT flow_year, 'Ingressos' AS movement, entries AS n FROM flow_balance
UNION ALL
SELECT flow_year, 'Desligamentos', departures FROM flow_balance
