-- The team dimension after a load, apart from the new keys.
-- uses: loadable_rows
SELECT team_name, team_key AS stored_key, team_key IS NULL AS is_new
FROM (SELECT DISTINCT unnest([home_team, away_team]) AS team_name FROM loadable_rows)
FULL JOIN dim_team USING (team_name)
