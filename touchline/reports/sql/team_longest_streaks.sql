-- Within a run, a match's number among all matches and among those of its kind differ by the same amount.
-- uses: decided_sides
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY team_name ORDER BY full_date, match_id) AS number FROM decided_sides
), members AS (
    SELECT *, number - row_number() OVER (PARTITION BY team_name, streak_type ORDER BY number) AS run
    FROM numbered
    JOIN (VALUES ('winning', 3), ('unbeaten', 3), ('unbeaten', 1), ('losing', 0)) kinds(streak_type, points)
        USING (points)
)
SELECT team_name, streak_type, count(*) AS matches, min(full_date) AS start_date, max(full_date) AS end_date
FROM members
GROUP BY team_name, streak_type, run
QUALIFY row_number() OVER (PARTITION BY team_name, streak_type ORDER BY count(*) DESC, min(number)) = 1
