SELECT full_date, quarter, count(match_id) AS matches,
       ifnull(sum(ft_home_goals::BIGINT + ft_away_goals), 0)::BIGINT AS goals,
       (sum(count(match_id)) OVER (ORDER BY full_date RANGE INTERVAL 27 DAYS PRECEDING))::BIGINT AS matches_28_days
FROM dim_date LEFT JOIN fact_matches USING (date_key)
GROUP BY full_date, quarter
