-- uses: team_shooting_efficiency
SELECT team_name, total_shots, shooting_accuracy, matches_with_shot_data
FROM team_shooting_efficiency
WHERE sufficient_data AND shooting_accuracy IS NOT NULL
