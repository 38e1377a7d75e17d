"""Test ratings against brute-force results, approximations against exact values, and models on holdout data."""

from collections import defaultdict
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.made_up_league import generate_league_matches, get_team_style
from tests.support import (
    is_query,
    match,
    run_sql,
    create_star_schema,
    make_star_tables,
    values,
    write_tables,
)
from touchline.errors import NotConvergedError
from touchline.models import (
    adjusted_rating,
    elo,
    groups,
    queries,
    results,
    shots,
    styles,
)
from touchline.schema import FACTS
from touchline.sources.tables import Star, read_star
from touchline.sql_definitions import build_relation_sql

AFTER_CUTOFF_FILTER = "full_date >= DATE '2021-07-01'"
RATED_MATCH_FILTER = (
    "home_elo IS NOT NULL AND away_elo IS NOT NULL AND ft_result IN ('H', 'D', 'A')"
)


@pytest.fixture(params=["medium_folder", "odd_folder"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def league_folder(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("league"), **make_star_tables(generate_league_matches())
    )


@pytest.fixture(params=["medium_folder", "league_folder"])
def learnable(request) -> str:
    """Return the path of a match dataset that contains a learnable signal."""
    return request.getfixturevalue(request.param)


def select(folder: str, relation: str, condition: str = "true") -> pd.DataFrame:
    sql = f"SELECT *, year(full_date) AS year, {AFTER_CUTOFF_FILTER} AS later FROM ({build_relation_sql(relation)}) WHERE {condition}"
    return run_sql(folder, sql).to_pandas()


def test_elo_ratings_match_reference_implementation(spark, odd_folder):
    ratings = defaultdict(lambda: 1500.0)
    expected = []
    for year, sides in select(odd_folder, "decided_sides").groupby("year"):
        residuals_by_team = defaultdict(list)
        for side in sides.itertuples():
            expected_score = 1 / (
                1
                + 10 ** ((ratings[side.opponent_name] - ratings[side.team_name]) / 400)
            )
            residuals_by_team[side.team_name].append(
                {3: 1, 1: 0.5, 0: 0}[side.points] - expected_score
            )
        for team, residuals in residuals_by_team.items():
            ratings[team] += 400 * sum(residuals) / (len(residuals) + 10)
            expected.append(
                (team, year, len(residuals), pytest.approx(ratings[team], abs=1e-9))
            )
    assert values(queries.elo_from_results(spark, odd_folder)) == sorted(
        expected, key=lambda row: row[:2]
    )


def test_elo_rating_carries_forward_across_inactive_years(spark):
    star = create_star_schema(
        spark,
        match("Ash", "Birch", day="2018-05-05"),
        match("Birch", "Cedar", result="D", day="2019-05-05"),
        match("Elm", "Ash", result="D", day="2020-05-05"),
    )
    elo_after_win = 1500 + 400 * 0.5 / 11
    elo_after_draw = (
        elo_after_win
        + 400 * (0.5 - 1 / (1 + 10 ** ((1500 - elo_after_win) / 400))) / 11
    )
    ash_ratings = values(
        elo.elo_from_results(star).where("team_name = 'Ash'"), "year", "rating"
    )
    assert ash_ratings == [
        (2018, pytest.approx(elo_after_win)),
        (2020, pytest.approx(elo_after_draw)),
    ]


def test_adjusted_ratings_converge_to_fixed_point(spark, folder):
    ratings = (
        queries.opponent_adjusted_rating(spark, folder)
        .toPandas()
        .set_index("team_name")
        .sort_index()
    )
    sides = select(
        folder,
        "match_sides",
        "NOT self_play AND goals_scored IS NOT NULL AND goals_conceded IS NOT NULL",
    )
    margin = sides.goals_scored.astype(float) - sides.goals_conceded
    advantage = margin[sides.side == "home"].mean()
    adjusted_margin = (
        margin
        - np.where(sides.side == "home", advantage, -advantage)
        + sides.opponent_name.map(ratings.rating)
    )
    margins_by_team = adjusted_margin.groupby(sides.team_name)
    assert ratings.matches.to_dict() == margins_by_team.size().to_dict()
    assert np.allclose(ratings.home_advantage, advantage)
    assert (
        margins_by_team.sum() / (margins_by_team.size() + 10) - ratings.rating
    ).abs().max() <= 0.001


def test_rating_iterations_split_skewed_keys_without_shuffling_pairs(
    spark, settings, monkeypatch, written_plans
):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    star = create_star_schema(
        spark, *(match("Hub", f"Club {number}", (number, 1)) for number in range(5))
    )
    expected = dict(
        values(adjusted_rating.opponent_adjusted_rating(star), "team_name", "rating")
    )
    monkeypatch.setattr(adjusted_rating, "PAIRS_PER_PART", 2)
    assert dict(
        values(adjusted_rating.opponent_adjusted_rating(star), "team_name", "rating")
    ) == pytest.approx(expected)
    iteration_plans = [plan for plan in written_plans if "InMemoryTableScan" in plan]
    pair_subplans = [
        plan.partition("InMemoryTableScan")[0].rpartition("SortMergeJoin")[2]
        for plan in iteration_plans
    ]
    assert len(iteration_plans) > 2 and not any(
        "Exchange" in subplan for subplan in pair_subplans
    )


def test_adjusted_rating_raises_when_not_converged(spark, odd_folder):
    with pytest.raises(NotConvergedError):
        adjusted_rating.opponent_adjusted_rating(
            read_star(spark, odd_folder), max_steps=1
        )


def test_teams_are_grouped_by_connected_component(spark):
    matches = [
        match("Ash", "Birch", result=None),
        match("Cedar", "Birch"),
        match("Elm", "Elm"),
        match("Fir", "Oak"),
    ]
    rows = values(
        groups.connected_team_groups(
            create_star_schema(spark, *matches, idle_teams=["Yew"])
        )
    )
    name_by_key = {key: name for key, name, _, _ in rows}
    assert {
        name: (name_by_key[component], size) for _, name, component, size in rows
    } == {
        **dict.fromkeys(["Ash", "Birch", "Cedar"], ("Birch", 3)),
        **dict.fromkeys(["Fir", "Oak"], ("Oak", 2)),
        "Elm": ("Elm", 1),
        "Yew": ("Yew", 1),
    }


def test_approx_distinct_counts_are_within_five_percent(spark, folder):
    matches = select(folder, "named_matches")
    estimates = values(queries.approx_distinct_pairings(spark, folder))
    seasons = [("season", name) for name in sorted(set(matches.season))]
    assert [row[:2] for row in estimates] == [("all", None), *seasons]
    for level, season, match_count, team_count, pairing_count in estimates:
        subset = matches if level == "all" else matches[matches.season == season]
        assert match_count == len(subset)
        assert team_count == pytest.approx(
            len({*subset.home_team, *subset.away_team}), rel=0.05, abs=2
        )
        assert pairing_count == pytest.approx(
            len(set(zip(subset.home_team, subset.away_team))), rel=0.05, abs=2
        )


def test_approx_quantile_rank_error_is_within_one_percent(spark, folder):
    elo_by_division = (
        select(folder, "match_sides", "elo IS NOT NULL")
        .groupby("division_name")
        .elo.agg(list)
        .to_dict()
    )
    estimates = values(queries.approx_elo_quantiles(spark, folder))
    assert [row[0] for row in estimates] == sorted(elo_by_division)
    for division, count, min_elo, *quantiles, max_elo in estimates:
        ratings = elo_by_division[division]
        assert (count, min_elo, max_elo) == (len(ratings), min(ratings), max(ratings))
        for probability, value in zip((0.1, 0.5, 0.9), quantiles, strict=True):
            assert value in ratings
            assert (
                sum(rating < value for rating in ratings)
                <= (probability + 0.01) * count + 1
            )
            assert (
                sum(rating <= value for rating in ratings)
                >= (probability - 0.01) * count - 1
            )


def test_result_probabilities_beat_class_prior_baseline(spark, learnable):
    matches = select(learnable, "named_matches", RATED_MATCH_FILTER)
    model_result = results.predict_match_result(read_star(spark, learnable))
    predictions = model_result.rows.toPandas()
    probabilities = predictions[["p_home", "p_draw", "p_away"]].to_numpy()
    assert sorted(predictions.match_id) == sorted(matches[matches.later].match_id)
    assert probabilities.min() >= 0 and np.allclose(
        probabilities.sum(axis=1), 1, rtol=0, atol=1e-9
    )
    log_loss = -np.log(
        probabilities[predictions.index, predictions.ft_result.map("HDA".index)]
    ).mean()
    baseline_loss = -np.log(
        predictions.ft_result.map(
            matches[~matches.later].ft_result.value_counts(normalize=True)
        )
    ).mean()
    assert (model_result.loss, model_result.baseline_loss) == pytest.approx(
        (log_loss, baseline_loss)
    )
    assert log_loss <= 0.98 * baseline_loss


def test_expected_goals_beat_training_mean_baseline(spark, learnable):
    sides = select(
        learnable,
        "match_sides",
        "goals_scored IS NOT NULL AND on_target BETWEEN 0 AND shots",
    )
    predictions = queries.expected_goals_model(spark, learnable).toPandas()
    holdout = sides[sides.later][["match_id", "side", "team_name", "goals_scored"]]
    assert sorted(predictions.iloc[:, :4].values.tolist()) == sorted(
        holdout.values.tolist()
    )
    baseline_mse = (
        (predictions.goals - sides[~sides.later].goals_scored.mean()) ** 2
    ).mean()
    assert (
        predictions.expected_goals.min() >= 0
        and ((predictions.goals - predictions.expected_goals) ** 2).mean()
        <= 0.75 * baseline_mse
    )
    assert predictions.expected_goals.sum() == pytest.approx(
        predictions.goals.sum(), rel=0.1
    )


def test_shot_imputation_beats_training_mean_baseline(spark, learnable):
    sides = select(learnable, "match_sides")
    predictions = (
        queries.impute_missing_shots(spark, learnable)
        .toPandas()
        .merge(sides, on=["match_id", "side"])
    )
    is_recorded = predictions.shots >= 0
    assert len(predictions) == len(sides) and (predictions.estimated_shots >= 0).all()
    assert predictions.recorded_shots.equals(predictions.shots.where(is_recorded))
    assert predictions.is_imputed.equals(
        ~is_recorded
    ) and predictions.is_holdout.equals(is_recorded & predictions.later)
    holdout = predictions[predictions.is_holdout]
    train_mean = predictions[is_recorded & ~predictions.later].shots.mean()
    assert ((holdout.shots - holdout.estimated_shots) ** 2).mean() <= 0.9 * (
        (holdout.shots - train_mean) ** 2
    ).mean()


def test_models_do_not_clip_large_counts(spark):
    shot_counts = {"home_shots": 300, "away_shots": 300}
    days = ("2020-01-04", "2022-01-04")
    matches = [
        match(
            "Ash",
            "Birch",
            (on_target, on_target),
            day=day,
            home_target=on_target,
            away_target=on_target,
            **shot_counts,
        )
        for day in days
        for on_target in (120, 280)
    ]
    shots_result = shots.impute_shots(create_star_schema(spark, *matches))
    goals_result = shots.expected_goals(create_star_schema(spark, *matches))
    assert (
        values(shots_result.rows, "estimated_shots") == [(pytest.approx(300),)] * 8
        and shots_result.baseline_loss == 0
    )
    assert (goals_result.loss, goals_result.baseline_loss) == pytest.approx(
        (0, 80**2), abs=0.01
    )


@pytest.mark.parametrize(
    ("model", "answer", "other_value", "output"),
    [
        (
            results.predict_match_result,
            "ft_result",
            "translate(ft_result, 'HD', 'AA')",
            "p_home",
        ),
        (shots.expected_goals, "ft_home_goals", "ft_home_goals * 0", "expected_goals"),
        (shots.impute_shots, "home_shots", "40", "estimated_shots"),
    ],
)
def test_holdout_labels_do_not_leak_into_model(
    spark, odd_folder, model, answer, other_value, output
):
    star = read_star(spark, odd_folder)
    relabeled_df = star.facts.withColumn(
        answer, F.expr(f"IF(date_key >= 20210701, {other_value}, {answer})")
    )
    before, after = (
        [value for _, value in values(model(tables).rows, "match_id", output)]
        for tables in (
            star,
            Star(lambda name: relabeled_df if name == FACTS else star.table(name)),
        )
    )
    assert before and np.isfinite(before).all() and after == pytest.approx(before)


@pytest.mark.parametrize("seen", ["H", "HD"])
def test_probabilities_are_valid_when_class_is_missing_from_training(spark, seen):
    elo_ratings = {"home_elo": Decimal(1500), "away_elo": Decimal(1400)}
    train_matches = [
        match("Ash", "Birch", result=result, **elo_ratings) for result in seen
    ]
    star = create_star_schema(
        spark,
        *train_matches,
        match("Ash", "Birch", result="A", day="2021-07-01", **elo_ratings),
    )
    [probabilities] = values(
        results.predict_match_result(star).rows, "p_home", "p_draw", "p_away"
    )
    assert min(probabilities) >= 0 and sum(probabilities) == pytest.approx(1)


def test_style_clusters_are_compact_and_assigned_by_nearest_centroid(spark, learnable):
    feature_columns = ["shots", "on_target", "corners", "fouls", "yellow"]
    appearances_by_team = (
        select(learnable, "team_appearances")
        .dropna(subset=feature_columns)
        .groupby("team_name")
    )
    means = appearances_by_team[feature_columns].mean()[
        appearances_by_team.size() >= 100
    ]
    assignments = (
        queries.team_style_clusters(spark, learnable)
        .toPandas()
        .set_index("team_name")
        .sort_index()
    )
    assert list(assignments.index) == list(means.index) and np.allclose(
        assignments.drop(columns="cluster"), means
    )
    scaled_features = ((means - means.mean()) / means.std(ddof=0)).fillna(0)
    centroids = scaled_features.groupby(assignments.cluster).mean()
    distances = ((scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (distances.argmin(axis=1) == assignments.cluster).mean() >= 0.95
    assert (
        distances[range(len(assignments)), assignments.cluster].sum()
        <= 0.45 * (scaled_features**2).to_numpy().sum()
    )


def test_clustering_recovers_synthetic_styles_despite_constant_feature(
    spark, league_folder
):
    clusters = values(
        queries.team_style_clusters(spark, league_folder), "team_name", "cluster"
    )
    assert len({(get_team_style(team), cluster) for team, cluster in clusters}) == 4


def test_single_team_forms_one_cluster(spark):
    home_stats = dict.fromkeys(
        ["home_shots", "home_target", "home_corners", "home_fouls", "home_yellow"], 2
    )
    star = create_star_schema(spark, match("Ash", "Birch", **home_stats))
    assert values(
        styles.team_style_clusters(star, min_matches=1), "team_name", "cluster"
    ) == [("Ash", 0)]


@pytest.mark.parametrize(
    "name", [name for name, query in vars(queries).items() if is_query(query)]
)
def test_empty_input_returns_no_rows(spark, empty_folder, name):
    assert getattr(queries, name)(spark, empty_folder).collect() == []
