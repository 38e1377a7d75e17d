"""Shared model utilities: time-based train/test split, training on weighted samples and evaluation."""

import logging
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.columns import aliased_exprs
from touchline.plans.lineage import materialize_with_metrics

log = logging.getLogger(__name__)

# Matches before this date form the training set; matches on or after it form the test set.
TEST_START_DATE = date(2021, 7, 1)

# Keeps the fit well-defined with constant or collinear features, with negligible shrinkage.
RIDGE_PENALTY = 1e-4


@dataclass(frozen=True)
class EvaluationResult:
    """A model's output rows, with the mean test loss of the model and of a constant baseline."""

    rows: DataFrame
    loss: float | None
    baseline_loss: float | None


def is_later(test_start_date: date) -> str:
    """Return a SQL predicate that selects the test set and supports Parquet file skipping."""
    return f"(date_key >= {test_start_date:%Y%m%d})"


def zero_if_null(sql: str) -> str:
    """Return a SQL expression that replaces null feature values with 0."""
    return f"coalesce({sql}, 0)"


def build_weighted_samples(
    rows: DataFrame,
    features: Mapping[str, str],
    label: str,
    by_label: bool = False,
    **metric_exprs: str,
) -> tuple[DataFrame, dict]:
    """Aggregate rows with identical features into weighted samples for MLlib.

    Features are integers, mostly small, so there are far fewer samples than rows. The facts are scanned
    once, and the distributed optimizer reads only the samples. A sample's `label` is the mean over its
    rows; with `by_label`, the label is also a grouping key. Returns the samples and a dict holding the
    input row count (`rows`) and any `metric_exprs` aggregated over the samples.
    """
    group_keys = aliased_exprs(**features, **({"_class": label} if by_label else {}))
    samples_df = rows.groupBy(*group_keys).agg(
        *aliased_exprs(label=f"avg({label})", weight="double(count(*))")
    )
    samples_df, metrics = materialize_with_metrics(
        samples_df, rows="coalesce(sum(weight), 0)", **metric_exprs
    )
    feature_vector = array_to_vector(F.array(*features).cast("array<double>"))
    return (
        samples_df.select(feature_vector.alias("features"), "label", "weight"),
        metrics,
    )


def linear_predictor_sql(
    features: Mapping[str, str], weights: Iterable[float], intercept: float
) -> str:
    """Return SQL for a fitted linear predictor, so that scoring is a plain projection that uses codegen."""
    terms = (
        f"{float(weight)!r}D * ({sql})"
        for weight, sql in zip(weights, features.values(), strict=True)
    )
    return f"({float(intercept)!r}D + {' + '.join(terms)})"


def fit_count_model(
    rows: DataFrame, features: Mapping[str, str], label: str
) -> tuple[Column, float | None]:
    """Fit a least-squares count model.

    Returns the prediction column, clipped at 0, and the mean label. Both are null for empty input.
    """
    samples_df, metrics = build_weighted_samples(
        rows, features, label, mean="try_divide(sum(weight * label), sum(weight))"
    )
    if not metrics["rows"]:
        return F.lit(None).cast("double"), None
    model = LinearRegression(
        solver="normal", regParam=RIDGE_PENALTY, weightCol="weight"
    ).fit(samples_df)
    return (
        F.expr(
            f"greatest({linear_predictor_sql(features, model.coefficients, model.intercept)}, 0D)"
        ),
        metrics["mean"],
    )


def squared_error(prediction: Column | float | None, label_col: str) -> Column:
    """Return the squared error, the loss used by the count models."""
    return F.pow(F.col(label_col) - F.lit(prediction).cast("double"), 2)


def evaluate_model(
    title: str, rows: DataFrame, test_df: DataFrame, loss: Column, baseline_loss: Column
) -> EvaluationResult:
    """Average the model and baseline losses over the test set, log them and return them with the output rows."""
    result = EvaluationResult(
        rows, *test_df.agg(F.avg(loss), F.avg(baseline_loss)).first()
    )
    log.info(
        "%s on later matches: model %s, baseline %s.",
        title,
        result.loss,
        result.baseline_loss,
    )
    return result
