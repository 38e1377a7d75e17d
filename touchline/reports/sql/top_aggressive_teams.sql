-- uses: team_aggressiveness
SELECT (row_number() OVER (ORDER BY aggressiveness_score DESC, team_name))::INT AS position,
       team_name, aggressiveness_score, matches_with_card_data
FROM team_aggressiveness
WHERE sufficient_data
QUALIFY position <= 20
