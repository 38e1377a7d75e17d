-- The feed with its missing cells as nulls.
SELECT row_id, delivery_id, received_at,
       if(COLUMNS(* EXCLUDE (row_id, delivery_id, received_at)) IN (
              '', 'NA', 'N/A', 'n/a', '#NA', '#N/A', '#N/A N/A', '<NA>', 'NULL', 'null', 'None',
              'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'),
          NULL, COLUMNS(* EXCLUDE (row_id, delivery_id, received_at))) AS "\0"
FROM raw_matches
