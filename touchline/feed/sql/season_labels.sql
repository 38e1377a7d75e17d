-- uses: season_options
SELECT row_id, division_name, default_style AS season_style, match_date, date_key,
       if(default_style = 'CALENDAR', calendar_label, split_label) AS season
FROM season_options
WHERE division_name IS NOT NULL
