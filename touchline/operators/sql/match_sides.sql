-- Two rows per match, one from each side.
-- uses: named_matches
SELECT match_id, 'home' AS side, full_date, season, division_name, home_team AS team_name,
       away_team AS opponent_name, home_team = away_team AS self_play,
       ft_home_goals AS goals_scored, ft_away_goals AS goals_conceded,
       CASE ft_result WHEN 'H' THEN 3 WHEN 'D' THEN 1 ELSE 0 END AS points,
       home_elo AS elo, home_shots AS shots, home_target AS on_target, home_fouls AS fouls,
       home_corners AS corners, home_yellow AS yellow, home_red AS red, ft_result
FROM named_matches
UNION ALL
SELECT match_id, 'away', full_date, season, division_name, away_team, home_team, home_team = away_team,
       ft_away_goals, ft_home_goals, CASE ft_result WHEN 'A' THEN 3 WHEN 'D' THEN 1 ELSE 0 END,
       away_elo, away_shots, away_target, away_fouls, away_corners, away_yellow, away_red, ft_result
FROM named_matches
