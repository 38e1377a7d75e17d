-- uses: team_appearances
SELECT statistic, count(*) AS teams, count(*) FILTER (matches = 0) AS teams_without_data,
       count(*) FILTER (matches >= 100) AS teams_with_sufficient_data
FROM (SELECT count(COLUMNS('^(shots|on_target|fouls|corners|yellow|red|elo)$'))
      FROM team_appearances GROUP BY team_name)
UNPIVOT (matches FOR statistic IN (COLUMNS(*)))
GROUP BY statistic
