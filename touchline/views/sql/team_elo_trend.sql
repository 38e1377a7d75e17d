-- The mean is rounded in whole hundredths, halves away from zero.
-- uses: team_appearances
SELECT team_name, date_trunc('month', full_date)::DATE AS month,
       (sign(sum(elo)) * (((200 * abs(sum(elo)))::HUGEINT + count(*)) // (2 * count(*))) * 0.01)::DECIMAL(7, 2)
           AS avg_elo
FROM team_appearances
WHERE elo IS NOT NULL
GROUP BY ALL
