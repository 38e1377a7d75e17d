-- uses: team_performance_tier
SELECT performance_tier, count(*) AS teams, teams / (SELECT count(*) FROM team_performance_tier) AS team_share
FROM team_performance_tier
GROUP BY performance_tier
