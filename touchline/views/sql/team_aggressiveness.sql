-- uses: team_appearances, team_ratios
SELECT team_name, count(*) AS matches_played, ifnull(sum(fouls), 0)::BIGINT AS total_fouls,
       ifnull(sum(yellow), 0)::BIGINT AS total_yellow, ifnull(sum(red), 0)::BIGINT AS total_red,
       count(fouls::BIGINT + yellow + red) AS matches_with_card_data, aggressiveness_score,
       matches_with_card_data >= 100 AS sufficient_data
FROM team_appearances JOIN team_ratios USING (team_name)
GROUP BY team_name, aggressiveness_score
