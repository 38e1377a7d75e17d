-- uses: loadable_rows, named_matches
WITH latest AS (
    SELECT * FROM loadable_rows QUALIFY row_id = max(row_id) OVER (PARTITION BY match_date, home_team, away_team)
)
SELECT l.match_date, l.home_team, l.away_team, if(match_id IS NULL, 'inserted', 'updated') AS action, row_id,
       l.ft_home_goals, l.ft_away_goals, l.ft_result, match_id AS old_match_id,
       m.ft_home_goals AS old_home_goals, m.ft_away_goals AS old_away_goals, m.ft_result AS old_result
FROM latest l
LEFT JOIN named_matches m ON m.full_date = l.match_date AND m.home_team = l.home_team AND m.away_team = l.away_team
WHERE (l.ft_home_goals = m.ft_home_goals AND l.ft_away_goals = m.ft_away_goals AND l.ft_result = m.ft_result)
      IS NOT TRUE
