-- with: agency_places
WITH spellings AS (
    SELECT
        *,
        trim(regexp_replace(strip_accents(upper(agency)), '[\s\v\x{85}\pZ]+', ' ', 'g')) AS folded
    FROM agency_places
)
SELECT DISTINCT ON (variant.agency)
    variant.agency,
    variant.n,
    usual.agency AS suggested,
    usual.n AS suggested_n,
    levenshtein(variant.folded, usual.folded)::INTEGER AS distance
FROM spellings AS variant
JOIN spellings AS usual
    ON usual.place < variant.place AND levenshtein(variant.folded, usual.folded) <= 1
ORDER BY usual.place
