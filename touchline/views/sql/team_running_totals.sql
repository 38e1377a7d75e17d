-- uses: season_totals_so_far
SELECT season, full_date, team_name, points_earned, goals_scored, cumulative_points, cumulative_goals
FROM season_totals_so_far
