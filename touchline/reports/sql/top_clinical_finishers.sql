-- uses: team_scoring_efficiency
SELECT (row_number() OVER (ORDER BY goals_per_shot DESC, team_name))::INT AS position,
       team_name, goals_per_shot, goals_per_on_target, matches_with_shot_data
FROM team_scoring_efficiency
WHERE sufficient_data AND goals_per_shot IS NOT NULL
QUALIFY position <= 20
