SELECT count(*) AS total_matches, (SELECT count(*) FROM dim_team) AS total_teams,
       (SELECT count(*) FROM dim_division) AS total_divisions, (SELECT count(*) FROM dim_date) AS total_days,
       avg(ft_home_goals::BIGINT + ft_away_goals) AS avg_goals_per_match
FROM fact_matches
