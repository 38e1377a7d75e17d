"""Cluster teams into playing styles by their shooting and discipline statistics."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.columns import aliased_exprs
from touchline.operators.sides import unpivot_appearances
from touchline.plans.concurrency import run_concurrently
from touchline.plans.lineage import materialize_with_metrics
from touchline.sources.tables import Star
from touchline.views.totals import MIN_MATCHES_WITH_DATA

STYLE_FEATURES = ("shots", "on_target", "corners", "fouls", "yellow")
NUM_CLUSTERS = 4

# k-means can converge to a poor local optimum, so fit with several seeds and keep the lowest-cost model.
SEEDS = (1, 2, 3)


def team_style_clusters(
    star: Star,
    num_clusters: int = NUM_CLUSTERS,
    min_matches: int = MIN_MATCHES_WITH_DATA,
) -> DataFrame:
    """Cluster teams with at least `min_matches` fully recorded matches by their standardized mean statistics."""
    mean_exprs = {f"avg_{feature}": f"avg({feature})" for feature in STYLE_FEATURES}
    profiles = (
        unpivot_appearances(star.facts)
        .dropna(subset=STYLE_FEATURES)
        .groupBy("team_key")
        .agg(*aliased_exprs(matches="count(*)", **mean_exprs))
        .where(f"matches >= {min_matches}")
    )
    profiles, metrics = materialize_with_metrics(
        profiles,
        **{f"centre_{name}": f"avg({name})" for name in mean_exprs},
        **{
            f"spread_{name}": f"IF(min({name}) < max({name}), stddev_pop({name}), NULL)"
            for name in mean_exprs
        },
    )
    # Drop zero-variance features, as they do not affect distances. If none remain, all teams share one cluster.
    feature_cols = [name for name in mean_exprs if metrics[f"spread_{name}"]]
    scaled = [
        (F.col(name) - metrics[f"centre_{name}"]) / metrics[f"spread_{name}"]
        for name in feature_cols
    ]
    if scaled:
        clustered = _with_cluster(
            profiles.withColumn("features", array_to_vector(F.array(*scaled))),
            num_clusters,
        )
    else:
        clustered = profiles.withColumn("cluster", F.lit(0))
    return star.with_team_name(clustered).select("team_name", *mean_exprs, "cluster")


def _with_cluster(features_df: DataFrame, num_clusters: int) -> DataFrame:
    estimator = KMeans(k=num_clusters, maxIter=100, tol=0.01, predictionCol="cluster")
    fit_jobs = {
        f"seed {seed}": partial(estimator.fit, features_df, {estimator.seed: seed})
        for seed in SEEDS
    }
    models = run_concurrently(features_df.sparkSession, fit_jobs)
    return min(models.values(), key=lambda model: model.summary.trainingCost).transform(
        features_df
    )
