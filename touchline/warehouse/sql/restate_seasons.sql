-- uses: named_matches
SELECT match_id, division_name, full_date, season AS old_season,
       CASE WHEN division_name = 'ROM' THEN strftime(full_date, '%Y')
            WHEN strftime(full_date, '%Y-%m') = '2020-07' THEN '2019-20'
            ELSE strftime(full_date - INTERVAL 6 MONTH, '%Y-') || strftime(full_date + INTERVAL 6 MONTH, '%y')
       END AS new_season
FROM named_matches
WHERE division_name IN ('ROM', 'SWE') AND new_season != season
