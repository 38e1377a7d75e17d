-- uses: checked_rows
SELECT date_trunc('week', match_date)::DATE AS week_start,
       count(*) FILTER (received_day - match_date <= 7) AS on_time_rows,
       count(*) FILTER (received_day - match_date > 7) AS late_rows,
       max(received_day - match_date)::INT AS max_delay_days
FROM checked_rows
WHERE failed_rule IS NULL
GROUP BY week_start
