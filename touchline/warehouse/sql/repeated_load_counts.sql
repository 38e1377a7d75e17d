-- uses: table_offers
SELECT 1 AS run, table_name, stored AS rows_before, offered AS rows_offered, unknown AS rows_inserted,
       stored + unknown AS rows_after
FROM table_offers
UNION ALL
SELECT 2, table_name, stored + unknown, offered, 0, stored + unknown FROM table_offers
