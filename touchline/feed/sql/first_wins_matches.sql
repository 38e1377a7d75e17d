-- uses: loadable_rows
SELECT match_date, home_team, away_team, row_id, count(*) OVER same_match AS copies,
       * EXCLUDE (match_date, home_team, away_team, row_id, delivery_id)
FROM loadable_rows
WINDOW same_match AS (PARTITION BY match_date, home_team, away_team)
QUALIFY row_id = min(row_id) OVER same_match
