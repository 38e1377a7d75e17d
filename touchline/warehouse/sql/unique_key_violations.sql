WITH stored AS (
    SELECT date_key, home_team_key, away_team_key, count(*) AS stored, min(match_id) AS match_id
    FROM fact_matches GROUP BY ALL
), staged AS (
    SELECT date_key, home_team_key, away_team_key, count(*) AS staged, count(DISTINCT stage_id) AS ids,
           min(stage_id) AS first_stage_id
    FROM staged_matches WHERE list_count([date_key, home_team_key, away_team_key]) = 3 GROUP BY ALL
)
SELECT date_key, home_team_key, away_team_key, ifnull(stored, 0) AS stored_rows, ifnull(staged, 0) AS staged_rows,
       ifnull(ids, 0) AS staged_ids, match_id, first_stage_id
FROM stored FULL JOIN staged USING (date_key, home_team_key, away_team_key)
WHERE stored_rows + staged_rows > 1
