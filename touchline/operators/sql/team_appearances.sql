-- One row per match and team in it. Self-play keeps the home side and wins on either letter.
-- uses: match_sides
SELECT * REPLACE (CASE WHEN self_play AND ft_result = 'A' THEN 3 ELSE points END AS points)
FROM match_sides
WHERE side = 'home' OR NOT self_play
