-- with: agency_places
SELECT * FROM published_roster WHERE agency IN (SELECT agency FROM agency_places WHERE place <= 10)
