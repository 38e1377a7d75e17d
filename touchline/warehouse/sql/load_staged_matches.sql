-- Elo is rounded from its shortest decimal text.
WITH offers AS (
    SELECT DISTINCT *, try_cast(home_elo::VARCHAR AS DECIMAL(7, 2)) AS home_rating,
           try_cast(away_elo::VARCHAR AS DECIMAL(7, 2)) AS away_rating
    FROM staged_matches
), checked AS (
    SELECT offers.*, CASE
        WHEN offers.season IS NULL OR list_count([date_key, offers.division_key, home_team_key, away_team_key]) < 4
            THEN 'null_key'
        WHEN length(offers.season) > 10 OR length(offers.ft_result) > 1 OR length(offers.ht_result) > 1
            OR (NOT isnan(offers.home_elo) AND (abs(home_rating) <= 99999.99) IS NOT TRUE)
            OR (NOT isnan(offers.away_elo) AND (abs(away_rating) <= 99999.99) IS NOT TRUE) THEN 'column_limit'
        WHEN date_key NOT IN (SELECT date_key FROM dim_date)
            OR offers.division_key NOT IN (SELECT division_key FROM dim_division)
            OR home_team_key NOT IN (SELECT team_key FROM dim_team)
            OR away_team_key NOT IN (SELECT team_key FROM dim_team) THEN 'unknown_key'
        WHEN match_id IS NOT NULL THEN 'already_stored' END AS refusal
    FROM offers LEFT JOIN fact_matches USING (date_key, home_team_key, away_team_key)
)
SELECT stage_id,
       coalesce(refusal, if(stage_id = min(stage_id) OVER same_match, 'inserted', 'repeat')) AS outcome,
       if(outcome = 'inserted', home_rating, NULL) AS home_elo, if(outcome = 'inserted', away_rating, NULL) AS away_elo
FROM checked
WINDOW same_match AS (PARTITION BY refusal, date_key, home_team_key, away_team_key)
