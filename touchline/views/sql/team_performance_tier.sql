-- uses: win_records
SELECT team_name, win_ratio,
       CASE WHEN matches_played < 10 THEN 'Insufficient Data'
            WHEN 2 * wins >= matches_played THEN 'High'
            WHEN 10 * wins >= 3 * matches_played THEN 'Mid'
            ELSE 'Low' END AS performance_tier
FROM win_records
