-- with: build_roster
WITH candidates AS (
    SELECT
        snapshot,
        person_id AS person_key,
        post.person_name,
        nullif(coalesce(held.role_agency, post.home_agency), '') AS agency,
        post.grade,
        coalesce(held.role_label, 'Sem Função') AS role_label,
        post.service_entry,
        coalesce(held.role_entry, '-') AS role_entry
    FROM (FROM cleaned_registry WHERE is_base AND person_id IS NOT NULL) AS post
    LEFT JOIN (FROM cleaned_registry WHERE is_role) AS held USING (snapshot, person_id)
), offered AS (
    SELECT DISTINCT *
    FROM candidates UNPIVOT INCLUDE NULLS (
        value FOR field_name IN (person_name, agency, grade, role_label, service_entry, role_entry)
    )
), published AS (
    FROM build_roster UNPIVOT INCLUDE NULLS (
        value FOR field_name IN (person_name, agency, grade, role_label, service_entry, role_entry)
    )
)
SELECT snapshot, person_key, field_name, published.value AS published_value, count(*) AS choices
FROM offered
JOIN published USING (snapshot, person_key, field_name)
GROUP BY ALL
HAVING choices > 1
