-- with: departure_lines
WITH yearly AS (
    SELECT export_id, try_cast(flow_year AS INTEGER) AS x, sum(quantity) AS y
    FROM departure_lines
    WHERE length(flow_year) = 4 AND flow_year >= '2010'
    GROUP BY ALL
),
lines AS (
    SELECT
        export_id,
        count(*) AS n,
        if(n = 1, 0, (n * sum(x * y) - sum(x) * sum(y)) / (n * sum(x * x) - sum(x) * sum(x))) AS b,
        avg(x) AS mean_x,
        avg(y) AS mean_y,
        max(max(x)) OVER () + 1 AS forecast_year
    FROM yearly
    GROUP BY export_id
)
SELECT
    export_id,
    n AS year_count,
    b AS slope,
    forecast_year,
    greatest(mean_y + b * (forecast_year - mean_x), 0) AS forecast
FROM lines
