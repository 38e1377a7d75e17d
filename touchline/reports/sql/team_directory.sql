-- uses: team_appearances
SELECT team_key, team_name, count(match_id) AS matches_played, min(full_date) AS first_date,
       max(full_date) AS last_date, last(division_name ORDER BY full_date, match_id) AS latest_division
FROM dim_team LEFT JOIN team_appearances USING (team_name)
GROUP BY ALL
