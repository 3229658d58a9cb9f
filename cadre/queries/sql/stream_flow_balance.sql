-- with: flow_balance
SELECT
    flow_year, entries, departures, net, sum(net) OVER (ORDER BY flow_year)::BIGINT AS running_net
FROM flow_balance
