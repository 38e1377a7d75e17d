-- uses: named_matches
WITH cells AS (
    SELECT division_name, season,
           unnest(['shots', 'target', 'fouls', 'corners', 'yellow', 'red', 'elo', 'half_time']) AS stat_group,
           list_count(unnest([[home_shots, away_shots], [home_target, away_target], [home_fouls, away_fouls],
                              [home_corners, away_corners], [home_yellow, away_yellow], [home_red, away_red],
                              [home_elo, away_elo], [ht_home_goals, ht_away_goals]])) AS recorded
    FROM named_matches
)
SELECT division_name, season, stat_group, count(*) AS matches, count(*) FILTER (recorded = 2) AS complete_matches,
       count(*) FILTER (recorded = 1) AS partial_matches, 100 * sum(2 - recorded) / (2 * count(*)) AS null_pct
FROM cells
GROUP BY ALL
