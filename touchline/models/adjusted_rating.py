"""Goal-margin ratings adjusted for home advantage and opponent strength.

A team's rating is the sum, over its matches, of its margin plus the opponent's rating, divided by its
match count plus `PRIOR_MATCHES`. These equations form a sparse, symmetric, positive definite system,
solved with the Chronopoulos and Gear (1989) variant of the preconditioned conjugate gradient method.
Its inner products can all be computed while the vectors are written, so each iteration is one Spark action.
The pairs table, by far the largest, is partitioned once; only the team vectors are shuffled in each iteration.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.errors import NotConvergedError
from touchline.functions.columns import aliased_exprs
from touchline.operators.sides import unpivot_sides
from touchline.plans.lineage import materialize, materialize_with_metrics
from touchline.sources.tables import Star

log = logging.getLogger(__name__)

# Regularization: each team is treated as having this many extra draws against an average team.
PRIOR_MATCHES = 10

# To limit skew, an opponent with more pairs than this is salted across several tasks.
PAIRS_PER_PART = 1_000_000


def opponent_adjusted_rating(
    star: Star, tolerance: float = 0.0005, max_steps: int = 1000
) -> DataFrame:
    """Rate every team with a scored match against another team, iterating until no residual exceeds `tolerance`."""
    pairs, metrics = materialize_with_metrics(
        _aggregate_pairs(star.facts),
        home_advantage="try_divide(sum(home_margin), sum(matches))",
    )
    home_advantage = F.lit(metrics["home_advantage"]).cast("double")
    weight = F.sum("matches") + PRIOR_MATCHES
    initial_state = pairs.groupBy("team_key").agg(
        weight.alias("weight"),
        ((F.sum("margin") - home_advantage * F.sum("home_surplus")) / weight).alias(
            "gap"
        ),
        *aliased_exprs(parts=f"int(ceil(count(*) / {PAIRS_PER_PART}))"),
        *aliased_exprs(rating="0D", direction="0D", slope="0D", gap_slope="0D"),
    )
    initial_state = materialize(initial_state)
    cached_pairs = _cache_by_opponent(pairs, initial_state)
    try:
        ratings = _solve(cached_pairs, initial_state, tolerance, max_steps)
    finally:
        cached_pairs.unpersist()
    return star.with_team_name(ratings).select(
        "team_name",
        *aliased_exprs(matches=f"weight - {PRIOR_MATCHES}"),
        home_advantage.alias("home_advantage"),
        "rating",
    )


def _aggregate_pairs(facts: DataFrame) -> DataFrame:
    """Aggregate matches to one row per team and opponent. This is the only scan of the fact table."""
    return (
        unpivot_sides(facts)
        .withColumn("margin", F.expr("bigint(goals_scored) - goals_conceded"))
        .where("NOT self_play AND margin IS NOT NULL")
        .groupBy("team_key", "opponent_key")
        .agg(
            *aliased_exprs(
                matches="count(*)",
                home_surplus="sum(IF(is_home, 1, -1))",
                home_margin="sum(IF(is_home, margin, -margin))",
                margin="sum(margin)",
            )
        )
    )


def _cache_by_opponent(pairs: DataFrame, teams: DataFrame) -> DataFrame:
    """Cache the pairs partitioned and sorted by join key. Lost blocks are recomputed from the materialized table."""
    skewed_keys = teams.where("parts > 1").selectExpr(
        "team_key AS opponent_key", "parts"
    )
    salted = pairs.join(skewed_keys, "opponent_key", "left").selectExpr(
        "team_key",
        "opponent_key",
        "matches",
        "pmod(hash(team_key), coalesce(parts, 1)) AS part",
    )
    num_partitions = int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cached = (
        salted.repartition(num_partitions, "opponent_key", "part")
        .sortWithinPartitions("opponent_key", "part")
        .cache()
    )
    # Spark only knows a cache's partitioning once the cache is populated.
    cached.count()
    return cached


def _solve(
    pairs: DataFrame, state: DataFrame, tolerance: float, max_steps: int
) -> DataFrame:
    """Iterate until convergence. The first iteration has step size 0 and only computes the initial metrics."""
    momentum = step_size = prev_norm = 0.0
    for step in range(max_steps):
        state, metrics = materialize_with_metrics(
            _update_ratings(pairs, state, momentum, step_size),
            worst="coalesce(max(abs(gap)), 0)",
            norm="sum(weight * gap * gap)",
            curvature="sum(weight * gap * gap_slope)",
        )
        log.info(
            "Step %d: the equations are off by at most %.6f.", step, metrics["worst"]
        )
        if metrics["worst"] <= tolerance:
            return state
        norm = metrics["norm"]
        curvature = metrics["curvature"]
        if step:
            momentum = norm / prev_norm
            curvature -= momentum * norm / step_size
        step_size, prev_norm = norm / curvature, norm
    raise NotConvergedError(f"The ratings did not settle within {max_steps} steps.")


def _update_ratings(
    pairs: DataFrame, state: DataFrame, momentum: float, step_size: float
) -> DataFrame:
    """Apply one conjugate gradient update to all ratings.

    Per team, `gap` is the preconditioned residual (right-hand side of its equation minus the left) and `direction`
    is the search direction. `slope` and `gap_slope` are the preconditioned system matrix multiplied by `direction`
    and `gap` respectively. Inner products over teams are weighted by `weight`.
    """
    direction = f"(gap + {momentum!r}D * direction)"
    slope = f"(gap_slope + {momentum!r}D * slope)"
    update_cols = aliased_exprs(
        rating=f"rating + {step_size!r}D * {direction}",
        gap=f"gap - {step_size!r}D * {slope}",
    )
    updated = state.select(
        "team_key",
        "parts",
        "weight",
        *update_cols,
        *aliased_exprs(direction=direction, slope=slope),
    )
    opponents = updated.selectExpr(
        "team_key AS opponent_key", "gap", "explode(sequence(0, parts - 1)) AS part"
    )
    contributions = pairs.join(opponents, ["opponent_key", "part"], "left").selectExpr(
        "team_key", "matches * gap AS pull"
    )
    passthrough_aggs = {name: f"max({name})" for name in updated.columns[1:]}
    per_team = updated.unionByName(contributions, allowMissingColumns=True).groupBy(
        "team_key"
    )
    return per_team.agg(
        *aliased_exprs(
            **passthrough_aggs, gap_slope="max(gap) - sum(pull) / max(weight)"
        )
    )
