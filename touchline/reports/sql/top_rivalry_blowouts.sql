-- uses: team_goal_difference
SELECT (row_number() OVER (ORDER BY abs(goal_difference) DESC, home_team, away_team))::INT AS position, *
FROM team_goal_difference
QUALIFY position <= 20
