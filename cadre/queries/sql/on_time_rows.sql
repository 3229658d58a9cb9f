-- with: cleaned_registry
SELECT *
FROM cleaned_registry
QUALIFY loaded_at <= min(loaded_at) OVER (PARTITION BY snapshot) + INTERVAL 168 HOURS
