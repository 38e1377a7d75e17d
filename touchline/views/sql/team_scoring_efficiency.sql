-- uses: team_appearances, team_ratios
SELECT team_name, count(*) AS matches_played, ifnull(sum(goals_scored), 0)::BIGINT AS total_goals,
       ifnull(sum(shots), 0)::BIGINT AS total_shots, ifnull(sum(on_target), 0)::BIGINT AS total_on_target,
       count(shots) AS matches_with_shot_data, goals_per_shot, goals_per_on_target,
       matches_with_shot_data >= 100 AS sufficient_data
FROM team_appearances JOIN team_ratios USING (team_name)
GROUP BY team_name, goals_per_shot, goals_per_on_target
