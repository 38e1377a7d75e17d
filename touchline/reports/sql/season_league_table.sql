-- uses: decided_sides
WITH records AS (
    SELECT season, division_name, team_name, count(*) AS played, count(*) FILTER (points = 3) AS won,
           count(*) FILTER (points = 1) AS drawn, played - won - drawn AS lost,
           sum(ifnull(goals_scored, 0))::BIGINT AS goals_for, sum(ifnull(goals_conceded, 0))::BIGINT AS goals_against,
           goals_for - goals_against AS goal_difference
    FROM decided_sides GROUP BY season, division_name, team_name
)
SELECT season, division_name, team_name,
       rank() OVER (PARTITION BY season, division_name
                    ORDER BY 3 * won + drawn DESC, goal_difference DESC, goals_for DESC) AS position,
       * EXCLUDE (season, division_name, team_name), 3 * won + drawn AS points
FROM records
