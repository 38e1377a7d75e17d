-- uses: season_totals_so_far, team_season_ranking
SELECT team_name, match_id, full_date, division_name, points_earned, cumulative_points, cumulative_goals,
       win_rank, goal_rank
FROM season_totals_so_far JOIN team_season_ranking USING (season, division_name, team_name)
WHERE season = '2019-20'
  AND team_name IN (SELECT team_name FROM team_season_ranking WHERE season = '2019-20' AND division_name = 'ROM')
