-- uses: checked_rows
SELECT received_day, count(*) AS rows_received, count(*) FILTER (failed_rule = 'null_critical') AS null_critical,
       count(*) FILTER (failed_rule = 'bad_goals') AS bad_goals, count(*) FILTER (failed_rule = 'bad_date') AS bad_date,
       count(*) - count(failed_rule) AS rows_clean
FROM checked_rows
GROUP BY received_day
