-- uses: season_totals_so_far
SELECT match_id, team_name, season, full_date, points_earned, cumulative_points, cumulative_goals
FROM season_totals_so_far
