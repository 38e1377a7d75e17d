SELECT match_id, 'self_play' AS problem FROM fact_matches WHERE home_team_key = away_team_key
UNION ALL
SELECT match_id, 'unknown_result' FROM fact_matches WHERE ft_result NOT IN ('H', 'D', 'A')
UNION ALL
SELECT match_id, 'result_mismatch' FROM fact_matches
WHERE ft_result IN ('H', 'D', 'A') AND ft_result != 'ADH'[sign(ft_home_goals::BIGINT - ft_away_goals) + 2]
UNION ALL
SELECT match_id, 'half_time_above_full_time' FROM fact_matches
WHERE ht_home_goals > ft_home_goals OR ht_away_goals > ft_away_goals
UNION ALL
SELECT match_id, 'target_above_shots' FROM fact_matches WHERE home_target > home_shots OR away_target > away_shots
UNION ALL
SELECT DISTINCT match_id, 'negative_value'
FROM (UNPIVOT fact_matches ON COLUMNS('goals|form|shots|target|fouls|corners|yellow|red')) WHERE value < 0
