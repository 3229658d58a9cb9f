-- with: build_roster
SELECT * FROM build_roster QUALIFY snapshot = max(snapshot) OVER ()
