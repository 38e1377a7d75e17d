-- uses: named_matches
SELECT season, division_name, count(*) AS matches,
       sum(ft_home_goals::BIGINT + ft_away_goals)::BIGINT AS total_goals,
       min(full_date) AS first_date, max(full_date) AS last_date
FROM named_matches
GROUP BY ALL
