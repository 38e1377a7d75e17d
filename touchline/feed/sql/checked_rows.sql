-- Every feed row with cleaned names, a parsed date and the first rule that it fails as of 2025-06-30.
-- uses: plain_cells
WITH parsed AS (
    SELECT * REPLACE (
               regexp_replace(home_team, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS home_team,
               regexp_replace(away_team, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS away_team,
               if(regexp_full_match(match_date, '\d{4}-\d\d?-\d\d?'), try_cast(match_date AS DATE), NULL)
                   AS match_date),
           match_date || home_team || away_team || ft_home_goals || ft_away_goals || ft_result IS NULL AS incomplete,
           list_bool_and([regexp_full_match(goals, ' *[+-]?\d+(\.\d+)? *') AND NOT regexp_matches(goals, '-.*[1-9]')
                          FOR goals IN [ft_home_goals, ft_away_goals]]) AS goals_valid
    FROM plain_cells
)
SELECT parsed.* EXCLUDE (incomplete, goals_valid)
           REPLACE (coalesce(h.good_name, home_team) AS home_team, coalesce(a.good_name, away_team) AS away_team),
       make_timestamp(epoch_us(received_at))::DATE AS received_day,
       CASE WHEN incomplete THEN 'null_critical'
            WHEN NOT goals_valid THEN 'bad_goals'
            WHEN match_date IS NULL OR match_date NOT BETWEEN DATE '1678-01-01' AND DATE '2025-06-30' THEN 'bad_date'
       END AS failed_rule
FROM parsed
LEFT JOIN team_name_fixes h ON h.bad_name = home_team
LEFT JOIN team_name_fixes a ON a.bad_name = away_team
