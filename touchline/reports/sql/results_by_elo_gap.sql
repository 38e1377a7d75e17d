WITH gaps AS (
    SELECT ft_result, home_elo - away_elo AS gap FROM fact_matches
    WHERE home_team_key != away_team_key AND ft_result IN ('H', 'D', 'A') AND gap IS NOT NULL
)
SELECT (gap - (gap % 50 + 50) % 50)::INT AS gap_from, count(*) AS matches,
       count(*) FILTER (ft_result = 'H') AS home_wins, count(*) FILTER (ft_result = 'D') AS draws,
       count(*) FILTER (ft_result = 'A') AS away_wins, (home_wins + draws / 2) / matches AS actual_score,
       avg(1 / (1 + pow(10, -gap::DOUBLE / 400))) AS expected_score
FROM gaps
GROUP BY gap_from
