-- The first row of each feed match that the warehouse lacks, with the season that a load gives it.
-- uses: first_wins_matches, season_options, named_matches
SELECT w.*, if(coalesce(season_style, default_style) = 'CALENDAR', calendar_label, split_label) AS season
FROM first_wins_matches w
JOIN season_options USING (row_id)
LEFT JOIN dim_division v ON v.division_name = w.division_name
ANTI JOIN named_matches m ON (m.full_date, m.home_team, m.away_team) = (w.match_date, w.home_team, w.away_team)
