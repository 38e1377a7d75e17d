-- What a first load stores, apart from the match ids, which are its own choice.
-- uses: first_wins_matches, season_labels
SELECT w.match_date, home_team, away_team, w.division_name, season_style, season,
       w.* EXCLUDE (match_date, home_team, away_team, division_name, row_id, copies)
FROM first_wins_matches w JOIN season_labels USING (row_id)
