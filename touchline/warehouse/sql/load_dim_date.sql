-- uses: loadable_rows
SELECT full_date, strftime(full_date, '%Y%m%d')::BIGINT AS date_key, month(full_date)::INT AS month,
       quarter(full_date)::INT AS quarter, dim_date.date_key IS NULL AS is_new
FROM (SELECT unnest(generate_series(min(match_date), max(match_date), INTERVAL 1 DAY))::DATE AS full_date
      FROM loadable_rows)
FULL JOIN dim_date USING (full_date)
