-- Each appearance with its team's points and goals in the season up to then.
-- uses: team_appearances
SELECT match_id, team_name, season, full_date, division_name, points AS points_earned, goals_scored,
       (sum(points) OVER so_far)::BIGINT AS cumulative_points,
       (sum(goals_scored) OVER so_far)::BIGINT AS cumulative_goals
FROM team_appearances
WINDOW so_far AS (PARTITION BY team_name, season ORDER BY full_date, match_id)
