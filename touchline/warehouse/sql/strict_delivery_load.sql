-- uses: checked_rows, column_limit_violations, named_matches
WITH counted AS (
    SELECT delivery_id, count(*) AS rows_received, count(*) FILTER (failed_rule IS NULL) AS rows_clean,
           count(*) FILTER (row_id IN (SELECT row_id FROM column_limit_violations)) AS rows_unloadable,
           count(*) FILTER (failed_rule IS NULL AND division_name IS NULL) AS unmapped_divisions
    FROM checked_rows GROUP BY delivery_id
), winners AS (
    SELECT match_date AS full_date, home_team, away_team, arg_min(delivery_id, row_id) AS delivery_id
    FROM checked_rows JOIN counted USING (delivery_id)
    WHERE failed_rule IS NULL AND rows_unloadable = 0 GROUP BY ALL
), inserted AS (
    SELECT delivery_id, count(*) AS rows_inserted
    FROM winners ANTI JOIN named_matches USING (full_date, home_team, away_team) GROUP BY ALL
)
SELECT delivery_id, if(rows_unloadable > 0, 'refused', if(rows_clean = 0, 'no_valid_rows', 'loaded')) AS status,
       rows_received, rows_clean, rows_unloadable, unmapped_divisions, ifnull(rows_inserted, 0) AS rows_inserted
FROM counted LEFT JOIN inserted USING (delivery_id)
