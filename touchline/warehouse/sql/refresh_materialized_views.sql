-- uses: incrementally_loaded_facts, team_mom_goals
WITH goals AS (
    SELECT home_team AS team_name, season, match_date, ft_home_goals AS goals FROM incrementally_loaded_facts
    UNION ALL
    SELECT away_team, season, match_date, ft_away_goals FROM incrementally_loaded_facts WHERE home_team != away_team
), months AS (
    SELECT team_name, season, date_trunc('month', match_date) AS first_day, sum(goals)::BIGINT AS goals_scored
    FROM goals GROUP BY ALL
), refreshed AS (
    SELECT team_name, season, year(first_day)::INT AS year, month(first_day)::INT AS month, goals_scored,
           if(lag(first_day) OVER in_order = first_day - INTERVAL 1 MONTH, lag(goals_scored) OVER in_order, NULL)
               AS prev_month_goals,
           goals_scored - prev_month_goals AS mom_diff
    FROM months
    WINDOW in_order AS (PARTITION BY team_name ORDER BY first_day, season)
)
SELECT refreshed.*,
       CASE WHEN earlier.team_name IS NULL THEN 'new'
            WHEN earlier.goals_scored IS DISTINCT FROM refreshed.goals_scored
              OR earlier.prev_month_goals IS DISTINCT FROM refreshed.prev_month_goals THEN 'changed'
            ELSE 'same' END AS change
FROM refreshed LEFT JOIN team_mom_goals earlier USING (team_name, season, year, month)
