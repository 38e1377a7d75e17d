-- The clean rows that break no column limit, with warehouse types.
-- uses: checked_rows, clean_cells, column_limit_violations
WITH numbers AS (
    PIVOT (SELECT row_id, column_name, units FROM clean_cells ANTI JOIN column_limit_violations USING (row_id))
    ON column_name IN (
        'ft_home_goals', 'ft_away_goals', 'home_elo', 'away_elo', 'home_form3', 'home_form5', 'away_form3',
        'away_form5', 'ht_home_goals', 'ht_away_goals', 'home_shots', 'away_shots', 'home_target', 'away_target',
        'home_fouls', 'away_fouls', 'home_corners', 'away_corners', 'home_yellow', 'away_yellow', 'home_red',
        'away_red')
    USING any_value(try_cast(units AS INT))
)
SELECT row_id, delivery_id, match_date, home_team, away_team, division_name,
       n.ft_home_goals, n.ft_away_goals, ft_result,
       (n.home_elo * 0.01)::DECIMAL(7, 2) AS home_elo, (n.away_elo * 0.01)::DECIMAL(7, 2) AS away_elo,
       n.home_form3, n.home_form5, n.away_form3, n.away_form5, n.ht_home_goals, n.ht_away_goals, ht_result,
       n.home_shots, n.away_shots, n.home_target, n.away_target, n.home_fouls, n.away_fouls,
       n.home_corners, n.away_corners, n.home_yellow, n.away_yellow, n.home_red, n.away_red
FROM checked_rows JOIN numbers n USING (row_id)
