-- Both sides of the matches between two different teams that have a known result.
-- uses: match_sides
SELECT * FROM match_sides WHERE NOT self_play AND ft_result IN ('H', 'D', 'A')
