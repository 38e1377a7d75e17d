WITH pointers AS (
    UNPIVOT (
        SELECT 'fact_matches' AS table_name, match_id AS id, COLUMNS('_key$') FROM fact_matches
        UNION ALL
        SELECT 'staged_matches', stage_id, COLUMNS('_key$') FROM staged_matches
    ) ON COLUMNS('_key$') INTO NAME column_name VALUE key_value
)
SELECT table_name, column_name, key_value, count(*) AS rows_affected, min(id) AS first_id
FROM pointers
WHERE CASE column_name WHEN 'date_key' THEN key_value NOT IN (SELECT date_key FROM dim_date)
                       WHEN 'division_key' THEN key_value NOT IN (SELECT division_key FROM dim_division)
                       ELSE key_value NOT IN (SELECT team_key FROM dim_team) END
GROUP BY ALL
