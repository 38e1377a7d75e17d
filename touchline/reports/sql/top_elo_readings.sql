-- uses: team_elo_trend
SELECT (row_number() OVER (ORDER BY avg_elo DESC, team_name, month))::INT AS position, *
FROM team_elo_trend
QUALIFY position <= 20
