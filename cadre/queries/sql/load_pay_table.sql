SELECT
    pay_code,
    try_cast(regexp_extract(pay_code, '^FCE (\d) (\d\d)$', 1) AS INTEGER) AS category,
    try_cast(regexp_extract(pay_code, '^FCE (\d) (\d\d)$', 2) AS INTEGER) AS level_order,
    try_cast(replace(replace(written_amount, '.', ''), ',', '.') AS DECIMAL(18, 2)) AS amount,
    try_cast(replace(replace(written_units, '.', ''), ',', '.') AS DECIMAL(18, 2)) AS units
FROM (
    SELECT
        pay_code,
        '[\s\pZ]*((?:\d{1,9}|\d{1,3}(?:\.\d{3}){1,2}),\d\d)[\s\pZ]*$' AS number,
        regexp_extract(amount_text, '^[\s\pZ]*(?:R\$)?' || number, 1) AS written_amount,
        regexp_extract(units_text, '^' || number, 1) AS written_units
    FROM pay_rates
)
