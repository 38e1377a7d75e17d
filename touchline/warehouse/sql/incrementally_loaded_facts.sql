-- The facts after the feed has been merged into the warehouse, apart from the match ids.
-- uses: named_matches, new_matches
SELECT full_date AS match_date, home_team, away_team, division_name, season, ft_home_goals, ft_away_goals,
       ft_result, home_elo, away_elo, false AS is_new
FROM named_matches
UNION ALL
SELECT match_date, home_team, away_team, division_name, season, ft_home_goals, ft_away_goals,
       ft_result, home_elo, away_elo, true
FROM new_matches
