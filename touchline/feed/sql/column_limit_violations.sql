-- uses: clean_cells
SELECT row_id, column_name,
       CASE WHEN cell_value IS NULL THEN if(column_name = 'division_name', 'missing', NULL)
            WHEN column_name = 'division_name' THEN if(length(cell_value) > 4, 'too_long', NULL)
            WHEN column_name LIKE '%team' THEN if(length(cell_value) > 50, 'too_long', NULL)
            WHEN column_name LIKE '%result' THEN if(length(cell_value) > 1, 'too_long', NULL)
            WHEN NOT is_number THEN 'not_number'
            WHEN column_name LIKE '%elo' THEN if(abs(units) <= 9999999, NULL, 'out_of_range')
            ELSE if(units BETWEEN -2147483648 AND 2147483647, NULL, 'out_of_range')
       END AS rule,
       cell_value
FROM clean_cells
WHERE rule IS NOT NULL
