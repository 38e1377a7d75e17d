"""Predict home win, draw and away win probabilities from pre-match Elo and form."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.columns import aliased_exprs
from touchline.models.training import (
    RIDGE_PENALTY,
    TEST_START_DATE,
    EvaluationResult,
    evaluate_model,
    is_later,
    zero_if_null,
    linear_predictor_sql,
    build_weighted_samples,
)
from touchline.sources.tables import Star

# Maps each result to its probability column. A result's position here is its class index.
PROBABILITY_COLUMNS = {"H": "p_home", "D": "p_draw", "A": "p_away"}

_ELO_DIFF = "int(rint(double(home_elo - away_elo) / 10))"
FEATURES = {
    "elo_lead": _ELO_DIFF,
    "elo_distance": f"abs({_ELO_DIFF})",
    "form3_lead": zero_if_null("bigint(home_form3) - away_form3"),
    "form5_lead": zero_if_null("bigint(home_form5) - away_form5"),
}

_CLASS_INDEX = f"instr('{''.join(PROBABILITY_COLUMNS)}', ft_result) - 1"
_MIN_PROBABILITY = 1e-15


def predict_match_result(
    star: Star, test_from: date = TEST_START_DATE
) -> EvaluationResult:
    """Fit a multinomial logistic regression on matches before `test_from` and evaluate its log loss on the rest."""
    rated_matches = star.facts.where(
        "home_elo IS NOT NULL AND away_elo IS NOT NULL AND ft_result IN ('H', 'D', 'A')"
    )
    prior_exprs = {
        prob_col: f"try_divide(sum(IF(label = {index}, weight, 0)), sum(weight))"
        for index, prob_col in enumerate(PROBABILITY_COLUMNS.values())
    }
    train_df = rated_matches.where(f"NOT {is_later(test_from)}")
    samples, metrics = build_weighted_samples(
        train_df, FEATURES, _CLASS_INDEX, by_label=True, **prior_exprs
    )
    baseline = {
        prob_col: F.lit(metrics[prob_col]).cast("double") for prob_col in prior_exprs
    }

    test_df = rated_matches.where(is_later(test_from) if metrics["rows"] else "false")
    has_multiple_classes = sum(bool(metrics[prob_col]) for prob_col in prior_exprs) > 1
    scored = (
        _with_probabilities(test_df, samples)
        if has_multiple_classes
        else test_df.withColumns(baseline)
    )
    predictions = scored.select("match_id", "ft_result", *prior_exprs)
    return evaluate_model(
        "Log loss",
        predictions,
        predictions,
        _log_loss(*prior_exprs),
        _log_loss(*baseline.values()),
    )


def _with_probabilities(matches: DataFrame, samples: DataFrame) -> DataFrame:
    label_metadata = {
        "ml_attr": {"type": "nominal", "num_vals": len(PROBABILITY_COLUMNS)}
    }
    estimator = LogisticRegression(
        family="multinomial", regParam=RIDGE_PENALTY, weightCol="weight", tol=1e-5
    )
    model = estimator.fit(samples.withMetadata("label", label_metadata))
    class_params = zip(
        PROBABILITY_COLUMNS,
        model.coefficientMatrix.toArray(),
        model.interceptVector,
        strict=True,
    )
    logits = {
        f"logit_{result}": linear_predictor_sql(FEATURES, weights, intercept)
        for result, weights, intercept in class_params
    }
    softmax = {
        prob_col: f"1 / ({' + '.join(f'exp({logit} - logit_{result})' for logit in logits)})"
        for result, prob_col in PROBABILITY_COLUMNS.items()
    }
    return matches.select("*", *aliased_exprs(**logits)).select(
        "*", *aliased_exprs(**softmax)
    )


def _log_loss(*probabilities: Column | str) -> Column:
    return -F.log(
        F.greatest(
            F.get(F.array(*probabilities), F.expr(_CLASS_INDEX)),
            F.lit(_MIN_PROBABILITY),
        )
    )
