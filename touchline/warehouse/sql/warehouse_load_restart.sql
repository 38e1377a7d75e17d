-- uses: initially_loaded_facts
SELECT season, division_name, count(*) AS matches, sum(ft_home_goals::BIGINT + ft_away_goals)::BIGINT AS total_goals,
       min(match_date) AS first_date, max(match_date) AS last_date
FROM initially_loaded_facts
GROUP BY ALL
