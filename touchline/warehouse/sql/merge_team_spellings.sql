-- uses: named_matches
WITH repairs AS (
    SELECT bad_name, arg_max(good_name, fix_id) AS good_name
    FROM new_name_fixes WHERE length(good_name) <= 50 GROUP BY bad_name
), teams AS (
    SELECT team_key, coalesce(good_name, team_name) AS new_name,
           first(team_key) OVER (PARTITION BY new_name ORDER BY new_name != team_name, team_key) AS new_key
    FROM dim_team LEFT JOIN repairs ON bad_name = team_name
)
SELECT match_id, if(match_id = first(match_id) OVER same, 'kept', 'removed') AS action,
       m.home_team AS old_home_team, m.away_team AS old_away_team, first(match_id) OVER same AS kept_match_id,
       full_date AS match_date, h.new_name AS home_team, a.new_name AS away_team,
       h.new_key AS home_team_key, a.new_key AS away_team_key,
       first(ft_home_goals) OVER same AS ft_home_goals, first(ft_away_goals) OVER same AS ft_away_goals
FROM named_matches m JOIN teams h ON h.team_key = m.home_team_key JOIN teams a ON a.team_key = m.away_team_key
WINDOW same AS (PARTITION BY full_date, h.new_key, a.new_key ORDER BY match_id
                ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
QUALIFY count(*) OVER same > 1 OR h.new_name != m.home_team OR a.new_name != m.away_team
