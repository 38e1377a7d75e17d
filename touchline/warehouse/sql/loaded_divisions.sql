-- The division dimension after a load, apart from the new keys.
-- uses: loadable_rows, season_options
SELECT division_name, division_key AS stored_key, coalesce(season_style, default_style) AS season_style,
       division_key IS NULL AS is_new
FROM (SELECT DISTINCT division_name, default_style FROM season_options SEMI JOIN loadable_rows USING (row_id))
FULL JOIN dim_division USING (division_name)
