-- uses: checked_rows, loadable_rows
SELECT row_id, r.delivery_id, coalesce(failed_rule, 'column_limit') AS reason, r.division_name, r.match_date,
       r.home_team, r.away_team, r.ft_home_goals, r.ft_away_goals, r.ft_result
FROM raw_matches r JOIN checked_rows USING (row_id) ANTI JOIN loadable_rows USING (row_id)
