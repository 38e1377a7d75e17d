-- Each team's four ratios, rounded in whole-number arithmetic, halves away from zero.
-- uses: team_appearances
WITH parts AS (
    SELECT team_name, 'accuracy' AS ratio, 1000 * sum(on_target) AS top, sum(shots) AS bottom
    FROM team_appearances WHERE shots IS NOT NULL AND on_target IS NOT NULL GROUP BY team_name
    UNION ALL
    SELECT team_name, 'per_shot', 1000 * sum(goals_scored), sum(shots)
    FROM team_appearances WHERE shots IS NOT NULL GROUP BY team_name
    UNION ALL
    SELECT team_name, 'per_target', 1000 * sum(goals_scored), sum(on_target)
    FROM team_appearances WHERE on_target IS NOT NULL GROUP BY team_name
    UNION ALL
    SELECT team_name, 'aggression', 50 * sum(yellow) + 100 * sum(red) + 10 * sum(fouls), count(*)
    FROM team_appearances WHERE fouls IS NOT NULL AND yellow IS NOT NULL AND red IS NOT NULL GROUP BY team_name
), quotients AS (
    SELECT team_name, ratio, sign(top) * sign(bottom) * ((2 * abs(top) + abs(bottom)) // (2 * abs(bottom))) AS units
    FROM parts WHERE bottom != 0
)
SELECT team_name,
       (max(units) FILTER (ratio = 'accuracy') * 0.001)::DECIMAL(18, 3) AS shooting_accuracy,
       (max(units) FILTER (ratio = 'per_shot') * 0.001)::DECIMAL(18, 3) AS goals_per_shot,
       (max(units) FILTER (ratio = 'per_target') * 0.001)::DECIMAL(18, 3) AS goals_per_on_target,
       (max(units) FILTER (ratio = 'aggression') * 0.01)::DECIMAL(18, 2) AS aggressiveness_score
FROM dim_team LEFT JOIN quotients USING (team_name)
GROUP BY team_name
