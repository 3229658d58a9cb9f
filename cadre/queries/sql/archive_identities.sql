-- with: resolve_person_identities
-- where registry is: SELECT * FROM registry_archive
SELECT * FROM resolve_person_identities
