-- uses: new_matches
SELECT match_date, home_team, away_team, division_name, season, ft_home_goals, ft_away_goals, ft_result
FROM new_matches
