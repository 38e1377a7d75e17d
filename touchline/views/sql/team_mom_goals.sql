-- uses: team_appearances
WITH months AS (
    SELECT team_name, season, date_trunc('month', full_date) AS first_day, sum(goals_scored)::BIGINT AS goals_scored
    FROM team_appearances GROUP BY ALL
)
SELECT team_name, season, year(first_day)::INT AS year, month(first_day)::INT AS month, goals_scored,
       if(lag(first_day) OVER in_order = first_day - INTERVAL 1 MONTH, lag(goals_scored) OVER in_order, NULL)
           AS prev_month_goals,
       goals_scored - prev_month_goals AS mom_diff
FROM months
WINDOW in_order AS (PARTITION BY team_name ORDER BY first_day, season)
