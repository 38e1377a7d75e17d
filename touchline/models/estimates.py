"""Approximate metrics from mergeable sketches, whose size does not grow with the match history."""

from pyspark.sql import DataFrame

from touchline.functions.columns import aliased_exprs
from touchline.operators.sides import unpivot_sides
from touchline.sources.tables import Star

# 2^14 HyperLogLog buckets give a standard error of about 0.8%.
SKETCH_BITS = 14
# The rank error of a quantile is at most 1/QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def approx_distinct_pairings(star: Star) -> DataFrame:
    """Count matches exactly, and distinct teams and ordered pairings approximately, per season and overall.

    The overall metrics come from merging the per-season sketches, so the fact table is aggregated only once.
    """
    sketches = star.facts.groupBy("season").agg(
        *aliased_exprs(
            matches="count(*)",
            hosts=f"hll_sketch_agg(home_team_key, {SKETCH_BITS})",
            guests=f"hll_sketch_agg(away_team_key, {SKETCH_BITS})",
            pairings=f"hll_sketch_agg(xxhash64(home_team_key, away_team_key), {SKETCH_BITS})",
        )
    )
    agg_exprs = {
        "matches": "sum(matches)",
        "approx_teams": "hll_sketch_estimate(hll_union_agg(hll_union(hosts, guests)))",
        "approx_pairings": "hll_sketch_estimate(hll_union_agg(pairings))",
    }
    rollup = sketches.rollup("season").agg(
        *aliased_exprs(level="IF(grouping(season) = 1, 'all', 'season')", **agg_exprs)
    )
    return rollup.select("level", "season", *agg_exprs)


def approx_elo_quantiles(star: Star) -> DataFrame:
    """Return each division's exact minimum and maximum Elo and its approximate 10th, 50th and 90th percentiles."""
    agg_exprs = aliased_exprs(
        readings="count(*)",
        min_elo="min(elo)",
        max_elo="max(elo)",
        quantiles=f"percentile_approx(elo, array(0.1D, 0.5D, 0.9D), {QUANTILE_ACCURACY})",
    )
    elo_stats = (
        unpivot_sides(star.facts)
        .where("elo IS NOT NULL")
        .groupBy("division_key")
        .agg(*agg_exprs)
    )
    percentiles = aliased_exprs(
        p10="quantiles[0]", p50="quantiles[1]", p90="quantiles[2]"
    )
    return star.with_division_name(elo_stats).select(
        "division_name", "readings", "min_elo", *percentiles, "max_elo"
    )
