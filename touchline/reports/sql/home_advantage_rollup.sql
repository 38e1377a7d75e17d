-- uses: named_matches
SELECT ['division_season', 'division', 'season', 'all'][grouping(division_name, season) + 1] AS level,
       division_name, season, count(*) AS matches, avg((ft_result = 'H')::INT) AS home_win_share,
       avg((ft_result = 'D')::INT) AS draw_share, avg((ft_result = 'A')::INT) AS away_win_share,
       avg(ft_home_goals::BIGINT - ft_away_goals) AS avg_home_margin
FROM named_matches
WHERE home_team != away_team AND ft_result IN ('H', 'D', 'A')
GROUP BY CUBE (division_name, season)
HAVING count(*) > 0
