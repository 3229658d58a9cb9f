-- with: load_pay_table
SELECT
    agency,
    count(amount) AS priced,
    count(*) - count(amount) AS unpriced,
    coalesce(sum(amount), 0)::DECIMAL(28, 2) AS monthly_cost,
    coalesce(sum(units), 0)::DECIMAL(28, 2) AS units
FROM (
    SELECT
        agency,
        upper(regexp_replace(role_label, '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g')) AS label
    FROM published_roster
    WHERE has_role = 'Sim' AND agency IS NOT NULL
)
LEFT JOIN load_pay_table
    ON amount IS NOT NULL
    AND pay_code = nullif(replace(regexp_extract(label, '^(FCE \d\.\d\d)( |$)', 1), '.', ' '), '')
GROUP BY agency
