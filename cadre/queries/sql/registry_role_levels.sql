-- with: role_labels
-- The level of every role label that a roster built from the registry can hold.
SELECT role_label, if(digits BETWEEN '01' AND '17', digits::INTEGER, 0) AS level_order
FROM (
    SELECT DISTINCT
        role_label,
        regexp_extract(
            role_label,
            '(?:^|[^\pL\pN_])FCE(?:\n|[^\pL\pN_\n](?:.*?[^0-9])??)([0-9]{2})(?:$|[^\pL\pN_])',
            1
        ) AS digits
    FROM role_labels
    WHERE role_label NOT IN ('NAN', 'SEM FUNÇÃO')
)
UNION ALL
SELECT unnest(['NAN', 'SEM FUNÇÃO', 'Sem Função']), -1
