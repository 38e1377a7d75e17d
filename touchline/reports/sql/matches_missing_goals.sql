SELECT * FROM fact_matches WHERE ft_home_goals IS NULL
