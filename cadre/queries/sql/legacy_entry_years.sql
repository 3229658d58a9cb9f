-- with: enrich_roster
SELECT *, if(service_entry LIKE '%/%', right(service_entry, 4), 'Desconhecido') AS legacy_year
FROM enrich_roster
