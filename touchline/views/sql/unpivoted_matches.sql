-- uses: match_sides
SELECT * EXCLUDE (ft_result) FROM match_sides
