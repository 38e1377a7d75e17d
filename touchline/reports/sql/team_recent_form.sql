-- uses: team_appearances
SELECT match_id, team_name, full_date,
       ifnull(sum(points) OVER (in_order ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING), 0)::INT AS form3,
       ifnull(sum(points) OVER (in_order ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING), 0)::INT AS form5,
       (full_date - lag(full_date) OVER in_order)::INT AS rest_days
FROM team_appearances
WINDOW in_order AS (PARTITION BY team_name ORDER BY full_date, match_id)
