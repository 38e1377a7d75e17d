-- uses: checked_rows, loadable_rows, season_options, new_matches
WITH offers AS (
    SELECT l.*, if(coalesce(season_style, default_style) = 'CALENDAR', calendar_label, split_label) AS season,
           delivery_id IN (SELECT delivery_id FROM checked_rows WHERE strftime(received_day, '%Y-%m') = '2024-03')
               AS withdrawn
    FROM loadable_rows l
    JOIN season_options USING (row_id)
    LEFT JOIN dim_division v ON v.division_name = l.division_name
), remaining AS (
    SELECT * FROM offers WHERE NOT withdrawn
    QUALIFY row_id = min(row_id) OVER (PARTITION BY match_date, home_team, away_team)
)
SELECT match_date, home_team, away_team, if(r.row_id IS NULL, 'deleted', 'replaced') AS action,
       gone.row_id AS withdrawn_row_id, r.row_id AS new_row_id, r.division_name, r.season,
       r.ft_home_goals, r.ft_away_goals, r.ft_result
FROM (SELECT * FROM offers SEMI JOIN new_matches USING (row_id) WHERE withdrawn) gone
LEFT JOIN remaining r USING (match_date, home_team, away_team)
