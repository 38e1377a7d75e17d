-- uses: decided_sides
SELECT team_name AS team_a, opponent_name AS team_b, count(*) AS meetings, count(*) FILTER (points = 3) AS a_wins,
       count(*) FILTER (points = 1) AS draws, count(*) FILTER (points = 0) AS b_wins,
       sum(ifnull(goals_scored, 0))::BIGINT AS a_goals, sum(ifnull(goals_conceded, 0))::BIGINT AS b_goals,
       max(full_date) AS last_meeting
FROM decided_sides
WHERE team_name < opponent_name
GROUP BY ALL
