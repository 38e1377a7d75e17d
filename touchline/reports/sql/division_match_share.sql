-- uses: division_stats
SELECT division_name, total_matches, total_matches / (SELECT count(*) FROM fact_matches) AS match_share,
       rank() OVER (ORDER BY total_matches DESC) AS size_rank
FROM division_stats
