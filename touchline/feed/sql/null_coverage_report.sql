-- uses: plain_cells
SELECT column_name, total_rows, total_rows - filled AS missing_rows,
       100 * missing_rows / nullif(total_rows, 0) AS missing_pct
FROM (SELECT count(*) AS total_rows, count(COLUMNS(* EXCLUDE (row_id, delivery_id, received_at))) FROM plain_cells)
UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE (total_rows))))
