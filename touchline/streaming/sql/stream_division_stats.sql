-- uses: first_wins_matches
SELECT division_name, count(*) AS total_matches, avg(ft_home_goals::BIGINT + ft_away_goals) AS avg_goals_per_match
FROM first_wins_matches
GROUP BY ALL
