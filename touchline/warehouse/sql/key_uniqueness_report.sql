WITH checks(table_name, key_columns, row_count, distinct_values) AS (
    SELECT 'dim_team', 'team_key', count(*), count(DISTINCT team_key) FROM dim_team
    UNION ALL SELECT 'dim_team', 'team_name', count(*), count(DISTINCT team_name) FROM dim_team
    UNION ALL SELECT 'dim_division', 'division_key', count(*), count(DISTINCT division_key) FROM dim_division
    UNION ALL SELECT 'dim_division', 'division_name', count(*), count(DISTINCT division_name) FROM dim_division
    UNION ALL SELECT 'dim_date', 'date_key', count(*), count(DISTINCT date_key) FROM dim_date
    UNION ALL SELECT 'dim_date', 'full_date', count(*), count(DISTINCT full_date) FROM dim_date
    UNION ALL SELECT 'fact_matches', 'match_id', count(*), count(DISTINCT match_id) FROM fact_matches
    UNION ALL SELECT 'fact_matches', 'date_key,home_team_key,away_team_key', count(*),
                     count(DISTINCT (date_key, home_team_key, away_team_key)) FROM fact_matches
)
SELECT table_name, key_columns, row_count, row_count - distinct_values AS repeated_rows, repeated_rows = 0 AS is_unique
FROM checks
