"""Test warehouse loads, surrogate key and match ID assignment, and corrections to stored data."""

from collections import Counter

import pytest

from tests.support import (
    assert_matches_sql_definition,
    create_df,
    run_sql,
    create_validated_feed,
    collect_stored_facts,
    values,
)
from touchline.feed import quarantine
from touchline.schema import DIVISIONS, FACTS, MATCH_NATURAL_KEY
from touchline.sources.tables import Star, read_table
from touchline.sql_definitions import build_relation_sql
from touchline.warehouse import corrections, deliveries, integrity, queries, staging


def get_ids_in_source_order(facts_df, folder: str) -> list[int]:
    deduplicated_rows = run_sql(
        folder, build_relation_sql("first_wins_matches")
    ).to_pylist()
    row_id_by_key = {
        tuple(row[name] for name in MATCH_NATURAL_KEY): row["row_id"]
        for row in deduplicated_rows
    }
    return [
        row[0]
        for row in sorted(
            values(facts_df, "match_id", *MATCH_NATURAL_KEY),
            key=lambda row: row_id_by_key[row[1:]],
        )
    ]


def test_initial_load_matches_sql_and_assigns_ids_in_source_order(spark, odd_folder):
    facts_df = queries.warehouse_initial_load(spark, odd_folder)
    assert_matches_sql_definition(
        facts_df.drop("match_id"), odd_folder, "initially_loaded_facts"
    )
    ids = get_ids_in_source_order(facts_df, odd_folder)
    assert ids == sorted(set(ids))


def test_initial_load_without_valid_rows_is_empty_and_logged(
    spark, empty_folder, caplog
):
    assert queries.warehouse_initial_load(spark, empty_folder).isEmpty()
    assert "no loadable row" in caplog.text


@pytest.mark.parametrize(
    ("query", "key", "expected"),
    [
        (queries.load_dim_team, "team_key", "loaded_teams"),
        (queries.load_dim_division, "division_key", "loaded_divisions"),
    ],
)
def test_new_dimension_keys_are_unique_and_exceed_existing_keys(
    spark, settings, odd_folder, query, key, expected
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": False})
    dimension_df = query(spark, odd_folder)
    assert_matches_sql_definition(dimension_df.drop(key), odd_folder, expected)
    keys = values(dimension_df, "is_new", key, "stored_key")
    assert [current_key for _, current_key, _ in keys] == sorted(
        {current_key for _, current_key, _ in keys}
    )
    assert (
        all(
            current_key == stored_key
            for is_new, current_key, stored_key in keys
            if not is_new
        )
        and keys[-1][0]
    )


def test_rejected_delivery_inserts_no_rows_and_does_not_block_later_deliveries(
    spark, warehouse
):
    feed_df = create_validated_feed(
        spark,
        {"ft_home_goals": "9"},
        {"home_team": "Cedar", "division_name": None},
        {"delivery_id": 2},
        {"delivery_id": 3, "ft_result": ""},
    )
    assert values(deliveries.load_deliveries(warehouse, feed_df)) == [
        (1, "refused", 2, 2, 1, 1, 0),
        (2, "loaded", 1, 1, 0, 0, 1),
        (3, "no_valid_rows", 1, 0, 0, 0, 0),
    ]
    assert collect_stored_facts(warehouse, "home_team", "ft_home_goals") == [("Ash", 2)]
    assert values(warehouse.read("dim_team"), "team_name") == [("Ash",), ("Birch",)]


def test_staged_load_preserves_warehouse_integrity(spark, odd_folder):
    store = queries.create_working_copy(spark, odd_folder)
    staged_df = read_table(spark, odd_folder, "staged_matches")
    before = values(store.read(FACTS))
    outcomes_df = staging.load_staged(store, staged_df)
    integrity.verify_integrity(Star(store.read))
    after = values(store.read(FACTS))
    inserted_df = staged_df.join(
        outcomes_df.where("outcome = 'inserted'"), "stage_id", "left_semi"
    ).distinct()
    assert after[: len(before)] == before
    assert [row[1:9] for row in after[len(before) :]] == [
        row[1:9] for row in values(inserted_df)
    ]
    invalid_df = outcomes_df.where(
        "outcome IN ('null_key', 'column_limit', 'unknown_key')"
    )
    assert values(
        store.read(quarantine.STAGED_ROWS_TABLE), "stage_id", "reason"
    ) == values(invalid_df, "stage_id", "outcome")
    assert len(Counter(values(outcomes_df, "outcome"))) == 6
    assert staging.load_staged(store, create_df(spark, "staged_matches", [])).isEmpty()


def test_restatement_changes_only_season_labels_and_styles(spark, small_folder):
    store = queries.create_working_copy(spark, small_folder)
    before = values(store.read(FACTS).drop("season"))
    assert not corrections.restate_seasons(
        store, {"ROM": "CALENDAR", "none": "CALENDAR"}
    ).isEmpty()
    assert values(store.read(FACTS).drop("season")) == before
    assert values(
        store.read(DIVISIONS).where("division_name = 'ROM'"), "season_style"
    ) == [("CALENDAR",)]
    assert corrections.restate_seasons(store, {"ROM": "CALENDAR"}).isEmpty()
    with pytest.raises(ValueError, match="WINTER"):
        corrections.restate_seasons(store, {"ROM": "WINTER"})
