-- uses: checked_rows
SELECT team_name, count(*) AS appearances, row_number() OVER (ORDER BY team_name) AS sort_position
FROM (SELECT unnest([home_team, away_team]) AS team_name FROM checked_rows
      WHERE failed_rule IS DISTINCT FROM 'null_critical')
WHERE regexp_matches(team_name, '[^\x00-\x7F]')
GROUP BY team_name
