-- uses: checked_rows, season_options
SELECT row_id, date_key,
       CASE WHEN season_style = 'CALENDAR' THEN calendar_label WHEN season_style != 'CALENDAR' THEN split_label END
           AS season,
       division_key, h.team_key AS home_team_key, a.team_key AS away_team_key,
       list_count([division_key, h.team_key, a.team_key]) = 3 AS is_mapped
FROM checked_rows r
JOIN season_options USING (row_id)
LEFT JOIN dim_division v ON v.division_name = r.division_name
LEFT JOIN dim_team h ON h.team_name = home_team
LEFT JOIN dim_team a ON a.team_name = away_team
