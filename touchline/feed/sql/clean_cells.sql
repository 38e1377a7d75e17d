-- One row per cell of a clean row, with its number in units of the column, rounded on the digits.
-- uses: checked_rows
WITH cells AS (
    SELECT row_id, column_name, cell_value, if(column_name LIKE '%elo', 2, 0) AS decimals,
           regexp_extract(cell_value, '^ *([+-]?)(\d+)(?:\.(\d+))? *$', ['sign', 'whole', 'fraction']) AS digits
    FROM (SELECT * EXCLUDE (delivery_id, received_at, received_day, match_date, failed_rule)
          FROM checked_rows WHERE failed_rule IS NULL)
    UNPIVOT INCLUDE NULLS (cell_value FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))
)
SELECT row_id, column_name, cell_value, digits.whole != '' AS is_number,
       if(digits.sign = '-', -1, 1)
           * ((try_cast(digits.whole || left(digits.fraction || '000', decimals + 1) AS HUGEINT) + 5) // 10) AS units
FROM cells
