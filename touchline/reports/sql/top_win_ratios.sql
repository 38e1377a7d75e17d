-- uses: win_records
SELECT (row_number() OVER (ORDER BY win_ratio DESC, team_name))::INT AS position,
       team_name, win_ratio, wins, matches_played
FROM win_records
WHERE matches_played >= 10
QUALIFY position <= 20
