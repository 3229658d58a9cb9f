-- with: agency_places
SELECT * FROM agency_places WHERE place <= 20
