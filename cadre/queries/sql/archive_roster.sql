-- with: numbered_roster
-- where registry is: SELECT * FROM registry_archive
SELECT * FROM numbered_roster
