-- with: roster_months
SELECT * FROM build_roster JOIN roster_months USING (snapshot)
