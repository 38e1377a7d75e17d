-- Each clean row with its division's default season style and its label under either style.
-- uses: checked_rows
SELECT row_id, division_name, match_date, strftime(match_date, '%Y%m%d')::BIGINT AS date_key,
       if(division_name IN ('SWE', 'NOR', 'USA', 'IRL', 'FIN', 'JAP', 'CHN', 'BRA', 'ARG'), 'CALENDAR', 'AUG_MAY')
           AS default_style,
       strftime(match_date, '%Y') AS calendar_label,
       if(strftime(match_date, '%Y-%m') = '2020-07', '2019-20',
          strftime(match_date - INTERVAL 6 MONTH, '%Y-') || strftime(match_date + INTERVAL 6 MONTH, '%y'))
           AS split_label
FROM checked_rows
WHERE failed_rule IS NULL
