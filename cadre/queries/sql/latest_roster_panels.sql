-- with: dashboard_report
-- where published_roster is: SELECT * EXCLUDE (snapshot, person_key) FROM latest_roster
SELECT * FROM dashboard_report
