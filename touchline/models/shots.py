"""Shot models: expected goals and imputation of missing shot counts."""

from datetime import date

from touchline.functions.columns import aliased_exprs
from touchline.models.training import (
    TEST_START_DATE,
    EvaluationResult,
    evaluate_model,
    fit_count_model,
    is_later,
    zero_if_null,
    squared_error,
)
from touchline.operators.sides import unpivot_sides
from touchline.sources.tables import Star

GOAL_FEATURES = {
    "hits": "on_target",
    "misses": "shots - on_target",
    "at_home": "int(is_home)",
}

SHOT_FEATURES = {
    "scored": zero_if_null("goals_scored"),
    "conceded": zero_if_null("goals_conceded"),
    "score_unknown": "int(goals_scored IS NULL)",
    "elo_lead": zero_if_null("int(rint(double(elo - opponent_elo) / 25))"),
    "form_lead": zero_if_null("bigint(form5) - opponent_form5"),
    "at_home": "int(is_home)",
}


def expected_goals(star: Star, test_from: date = TEST_START_DATE) -> EvaluationResult:
    """Predict expected goals from shots and venue for each side in the test set, alongside its actual goals."""
    sides = unpivot_sides(star.facts).where(
        "goals_scored IS NOT NULL AND on_target BETWEEN 0 AND shots"
    )
    prediction, train_mean = fit_count_model(
        sides.where(f"NOT {is_later(test_from)}"), GOAL_FEATURES, "goals_scored"
    )
    test_df = sides.where("false" if train_mean is None else is_later(test_from))
    output_df = star.with_team_name(
        test_df.withColumn("expected_goals", prediction)
    ).selectExpr(
        "match_id", "side", "team_name", "goals_scored AS goals", "expected_goals"
    )
    errors = squared_error(prediction, "goals_scored"), squared_error(
        train_mean, "goals_scored"
    )
    return evaluate_model("Mean squared error of goals", output_df, test_df, *errors)


def impute_shots(star: Star, test_from: date = TEST_START_DATE) -> EvaluationResult:
    """Estimate every side's shots from the score, Elo, form and venue. Negative counts are treated as missing."""
    sides = unpivot_sides(star.facts).select(
        "*",
        *aliased_exprs(
            recorded_shots="IF(shots >= 0, shots, NULL)",
            is_imputed="(shots >= 0) IS NOT TRUE",
            is_holdout=f"(shots >= 0 AND {is_later(test_from)}) IS TRUE",
        ),
    )
    prediction, train_mean = fit_count_model(
        sides.where(f"shots >= 0 AND NOT {is_later(test_from)}"), SHOT_FEATURES, "shots"
    )
    output_df = sides.select(
        "match_id",
        "side",
        "recorded_shots",
        "is_imputed",
        "is_holdout",
        prediction.alias("estimated_shots"),
    )
    test_df = sides.where(f"shots >= 0 AND {is_later(test_from)}")
    errors = squared_error(prediction, "shots"), squared_error(train_mean, "shots")
    return evaluate_model("Mean squared error of shots", output_df, test_df, *errors)
