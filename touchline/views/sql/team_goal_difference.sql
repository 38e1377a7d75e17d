-- uses: named_matches
SELECT home_team, away_team, ifnull(sum(ft_home_goals::BIGINT - ft_away_goals), 0)::BIGINT AS goal_difference
FROM named_matches
GROUP BY ALL
