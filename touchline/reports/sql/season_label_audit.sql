-- uses: named_matches
SELECT division_name, season_style, season, count(*) AS matches, min(full_date) AS first_date,
       max(full_date) AS last_date,
       count(*) FILTER (season != CASE
           WHEN season_style = 'CALENDAR' THEN strftime(full_date, '%Y')
           WHEN strftime(full_date, '%Y-%m') = '2020-07' THEN '2019-20'
           ELSE strftime(full_date - INTERVAL 6 MONTH, '%Y-') || strftime(full_date + INTERVAL 6 MONTH, '%y')
       END) AS mislabelled_matches
FROM named_matches
GROUP BY ALL
