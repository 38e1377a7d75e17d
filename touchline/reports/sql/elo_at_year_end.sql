-- uses: team_appearances
WITH years AS (
    SELECT unnest(generate_series(year(min(full_date)), year(max(full_date))))::INT AS year FROM dim_date
)
SELECT team_name, year, elo, full_date AS reading_date
FROM team_appearances JOIN years ON year(full_date) <= year
WHERE elo IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY team_name, year ORDER BY full_date DESC, match_id DESC) = 1
