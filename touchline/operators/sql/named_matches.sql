-- Every stored match with its day, team names and division from the dimensions.
SELECT f.*, d.full_date, h.team_name AS home_team, a.team_name AS away_team, v.division_name, v.season_style
FROM fact_matches f
JOIN dim_date d USING (date_key)
JOIN dim_division v USING (division_key)
JOIN dim_team h ON h.team_key = f.home_team_key
JOIN dim_team a ON a.team_key = f.away_team_key
