-- with: archive_exits
WITH exposed AS (
    SELECT
        datediff('month', try_strptime(service_entry, '%d/%m/%Y'), month) AS served,
        datediff('month', month, strptime(next_snapshot, '%Y%m')) AS months,
        kind
    FROM archive_exits
    WHERE deadline <= latest
        AND regexp_full_match(service_entry, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
        AND service_entry NOT LIKE '%0000'
),
years AS (
    SELECT
        (served // 12)::INTEGER AS service_year,
        sum(months)::BIGINT AS person_months,
        count(*) FILTER (kind = 'departed') AS departures,
        1 - (1 - departures / person_months) ^ 12 AS yearly_rate
    FROM exposed
    WHERE served >= 0
    GROUP BY service_year
)
SELECT *, product(1 - yearly_rate) OVER (ORDER BY service_year) AS survival FROM years
