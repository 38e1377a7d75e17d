-- uses: checked_rows
SELECT row_id, division_name, match_date, home_team, away_team, ft_home_goals::DOUBLE AS ft_home_goals,
       ft_away_goals::DOUBLE AS ft_away_goals, ft_result
FROM checked_rows
WHERE failed_rule IS NULL
