-- with: stripped_registry
SELECT
    row_ord,
    if(family = 'FEX', 'FCE', family) AS code_text,
    CASE
        WHEN regexp_full_match(digits, '[0-9]{3}') THEN digits[1] || '.' || digits[2:]
        WHEN regexp_full_match(digits, '[0-9]{4}') THEN digits[:3] || '.' || digits[4]
        ELSE nullif(digits, '')
    END AS level_text,
    activity_text,
    nullif(
        concat_ws(' - ', code_text || coalesce(' ' || level_text, ''), activity_text), ''
    ) AS role_label
FROM (
    SELECT
        row_ord,
        CASE
            WHEN NOT regexp_matches(upper(role_code), '^$|^-|^0|INFORMA')
                THEN regexp_extract(upper(role_code), '^[^-\s\v\x{85}\pZ]*')
        END AS family,
        CASE WHEN role_level NOT LIKE '-%' THEN ltrim(role_level, '0') END AS digits,
        CASE
            WHEN NOT regexp_matches(upper(activity), '^$|^-|^0|INFORMA') THEN upper(activity)
        END AS activity_text
    FROM stripped_registry
)
