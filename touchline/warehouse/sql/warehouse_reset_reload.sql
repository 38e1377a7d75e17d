-- uses: table_offers
SELECT 'before' AS phase, table_name, true AS table_exists, stored AS row_count, 12 AS views_present FROM table_offers
UNION ALL
SELECT 'reset', table_name, false, NULL, 0 FROM table_offers
UNION ALL
SELECT 'reloaded', table_name, true, distinct_offered, 12 FROM table_offers
