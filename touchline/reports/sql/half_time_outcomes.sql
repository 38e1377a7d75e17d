-- uses: named_matches
SELECT division_name, ht_result, ft_result, count(*) AS matches,
       count(*) / sum(count(*)) OVER (PARTITION BY division_name, ht_result) AS outcome_share
FROM named_matches
WHERE ht_result IN ('H', 'D', 'A') AND ft_result IN ('H', 'D', 'A')
GROUP BY division_name, ht_result, ft_result
