-- with: stripped_registry
WITH RECURSIVE sightings AS (
    SELECT DISTINCT
        person_id, upper(person_name) AS name, try_strptime(service_entry, '%d/%m/%Y') AS entered
    FROM stripped_registry
    WHERE person_id IS NOT NULL
        AND person_name != ''
        AND regexp_full_match(service_entry, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
        AND service_entry NOT LIKE '%0000'
),
linked AS (
    SELECT DISTINCT one.person_id AS id, other.person_id AS other_id
    FROM sightings AS one
    JOIN sightings AS other USING (name, entered)
),
reachable AS (
    SELECT DISTINCT person_id, person_id AS id FROM registry WHERE person_id IS NOT NULL
    UNION
    SELECT person_id, other_id FROM reachable JOIN linked USING (id)
)
SELECT person_id, min(id) AS identity_id, count(*) AS id_count FROM reachable GROUP BY person_id
