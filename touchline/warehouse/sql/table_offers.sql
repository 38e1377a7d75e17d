-- Per table: the rows stored, those that the feed offers, the distinct ones among them, and the new ones.
-- uses: loadable_rows, first_wins_matches, new_matches
WITH teams AS (SELECT DISTINCT unnest([home_team, away_team]) AS team_name FROM loadable_rows),
divisions AS (SELECT DISTINCT division_name FROM loadable_rows),
days AS (
    SELECT unnest(generate_series(min(match_date), max(match_date), INTERVAL 1 DAY))::DATE AS full_date
    FROM loadable_rows
)
SELECT 'dim_team' AS table_name, (SELECT count(*) FROM dim_team) AS stored, count(*) AS offered,
       count(*) AS distinct_offered, count(*) - count(team_key) AS unknown
FROM teams LEFT JOIN dim_team USING (team_name)
UNION ALL
SELECT 'dim_division', (SELECT count(*) FROM dim_division), count(*), count(*), count(*) - count(division_key)
FROM divisions LEFT JOIN dim_division USING (division_name)
UNION ALL
SELECT 'dim_date', (SELECT count(*) FROM dim_date), count(*), count(*), count(*) - count(date_key)
FROM days LEFT JOIN dim_date USING (full_date)
UNION ALL
SELECT 'fact_matches', (SELECT count(*) FROM fact_matches), (SELECT count(*) FROM loadable_rows),
       (SELECT count(*) FROM first_wins_matches), (SELECT count(*) FROM new_matches)
