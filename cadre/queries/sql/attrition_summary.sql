-- with: flow_balance
SELECT
    *,
    entries - departures AS net,
    if(entries = 0, 0, departures / entries * 100) AS attrition_pct
FROM (
    SELECT
        coalesce(sum(entries), 0)::BIGINT AS entries,
        coalesce(sum(departures), 0)::BIGINT AS departures
    FROM flow_balance
)
