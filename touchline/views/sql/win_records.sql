-- Matches, wins and win ratio per team.
-- uses: team_appearances
SELECT team_name, count(*) AS matches_played, count(*) FILTER (points = 3) AS wins,
       wins / matches_played AS win_ratio
FROM team_appearances
GROUP BY team_name
