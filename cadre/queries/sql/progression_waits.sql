-- with: archive_roster
WITH graded AS (
    SELECT * FROM archive_roster
    WHERE regexp_full_match(grade, '[ABC]-(I|II|III|IV|V)|[BC]-VI|Especial-(I|II|III)')
),
members AS (
    SELECT
        *,
        (
            SELECT coalesce(max(snapshot), '') FROM graded
            WHERE person_key = member.person_key AND grade != member.grade
        ) AS last_at_other_grade,
        (SELECT list(snapshot) FROM graded WHERE person_key = member.person_key) AS seen
    FROM graded AS member
    WHERE is_last AND grade != 'Especial-III'
)
SELECT
    person_key,
    grade,
    has_role,
    since,
    datediff('month', try_strptime(since, '%Y%m'), try_strptime(snapshot, '%Y%m'))::INTEGER
        AS months_waited,
    last_at_other_grade = '' AS is_lower_bound,
    CASE
        WHEN months_waited >= if(has_role = 'Sim', 12, 18) THEN true
        WHEN NOT is_lower_bound THEN false
    END AS is_due
FROM members,
LATERAL (SELECT list_min([one FOR one IN seen IF one > last_at_other_grade]) AS since)
