-- uses: team_appearances
WITH per_division AS (
    SELECT team_name, season, division_name, count(*) AS matches, sum(points) AS points
    FROM team_appearances GROUP BY ALL
), seasons AS (
    SELECT team_name, season, try_cast(regexp_extract(season, '^[0-9]{4}') AS INT) AS year,
           sum(matches)::BIGINT AS matches_played, sum(points) / sum(matches) AS points_per_match,
           first(division_name ORDER BY matches DESC, division_name) AS main_division
    FROM per_division GROUP BY ALL
)
SELECT now.* EXCLUDE (year), earlier.main_division AS prev_division,
       earlier.points_per_match AS prev_points_per_match, now.main_division != earlier.main_division AS changed_division
FROM seasons now
LEFT JOIN seasons earlier ON earlier.team_name = now.team_name AND earlier.season = CASE now.season
    WHEN printf('%04d', now.year) THEN printf('%04d', now.year - 1)
    WHEN printf('%04d-%02d', now.year, (now.year + 1) % 100) THEN printf('%04d-%02d', now.year - 1, now.year % 100)
END
