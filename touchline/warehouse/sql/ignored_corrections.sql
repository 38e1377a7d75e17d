-- uses: loadable_rows, first_wins_matches, named_matches
WITH standing AS (
    SELECT DISTINCT ON (match_date, home_team, away_team) * FROM (
        SELECT full_date AS match_date, home_team, away_team, 'warehouse' AS kept_from,
               ft_home_goals AS kept_home_goals, ft_away_goals AS kept_away_goals, ft_result AS kept_result
        FROM named_matches
        UNION ALL
        SELECT match_date, home_team, away_team, 'feed', ft_home_goals, ft_away_goals, ft_result
        FROM first_wins_matches
    ) ORDER BY kept_from DESC
)
SELECT row_id, standing.*, ft_home_goals AS offered_home_goals, ft_away_goals AS offered_away_goals,
       ft_result AS offered_result
FROM loadable_rows JOIN standing USING (match_date, home_team, away_team)
WHERE (ft_home_goals = kept_home_goals AND ft_away_goals = kept_away_goals AND ft_result = kept_result) IS NOT TRUE
