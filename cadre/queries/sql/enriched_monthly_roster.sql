-- with: numbered_roster, registry_role_levels
SELECT
    *,
    upper(regexp_replace(string_split(grade, '-')[1], '[\s\v\x{85}\pZ]+$', '')) AS grade_class,
    CASE
        WHEN regexp_full_match(service_entry, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
            AND service_entry NOT LIKE '%0000'
            THEN try_strptime(service_entry, '%d/%m/%Y')::DATE
    END AS entry_date,
    coalesce(year(entry_date)::VARCHAR, 'Desconhecido') AS entry_year
FROM numbered_roster
JOIN registry_role_levels USING (role_label)
