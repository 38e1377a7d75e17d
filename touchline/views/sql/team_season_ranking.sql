-- uses: team_appearances
SELECT season, division_name, team_name,
       count(*) FILTER (points = 3) AS total_wins,
       rank() OVER (league ORDER BY count(*) FILTER (points = 3) DESC) AS win_rank,
       sum(goals_scored)::BIGINT AS total_goals,
       rank() OVER (league ORDER BY sum(goals_scored) DESC NULLS FIRST) AS goal_rank
FROM team_appearances
GROUP BY season, division_name, team_name
WINDOW league AS (PARTITION BY season, division_name)
