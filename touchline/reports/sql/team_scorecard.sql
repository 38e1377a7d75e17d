-- uses: avg_goals_per_team, team_performance_tier
-- uses: team_shooting_efficiency, team_scoring_efficiency, team_aggressiveness
SELECT team_name, shooting.matches_played, avg_goals_scored, avg_goals_conceded, win_ratio, performance_tier,
       if(shooting.sufficient_data, shooting_accuracy, NULL) AS shooting_accuracy,
       if(scoring.sufficient_data, goals_per_shot, NULL) AS goals_per_shot,
       if(cards.sufficient_data, aggressiveness_score, NULL) AS aggressiveness_score
FROM avg_goals_per_team
JOIN team_performance_tier USING (team_name)
JOIN team_shooting_efficiency shooting USING (team_name)
JOIN team_scoring_efficiency scoring USING (team_name)
JOIN team_aggressiveness cards USING (team_name)
