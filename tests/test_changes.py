"""Tests that warehouse update jobs store the expected rows while minimizing reads and file rewrites."""

import re

import pytest

from tests.support import (
    create_df,
    match,
    create_validated_feed,
    create_star_schema,
    collect_stored_facts,
    values,
)
from touchline.feed import quarantine
from touchline.feed.cleaning import get_known_name_fixes
from touchline.schema import DIVISIONS, FACTS, TEAMS
from touchline.sources import changes
from touchline.sources.store import TableStore
from touchline.sources.tables import Star
from touchline.views import materialized
from touchline.warehouse import corrections, facts, integrity, layout, spellings


def folders(store: TableStore) -> dict[str, list[str]]:
    return {name: store.folders(name) for name in store.tables()}


def get_fact_files(store: TableStore, condition: str = "true") -> set[tuple]:
    return set(
        values(
            store.read_located(FACTS)
            .join(store.read(DIVISIONS), "division_key")
            .where(condition),
            "file",
        )
    )


def assert_views_are_current(store: TableStore) -> None:
    for name, view in materialized.MATERIALIZED_VIEWS.items():
        assert values(store.read(name)) == values(view.compute(Star(store.read)))


def test_quarantine_keeps_distinct_rejected_rows_with_same_row_id(spark, store):
    for invalid_values in (
        {"match_date": "never"},
        {"ft_home_goals": "-1"},
        {"ft_home_goals": "-1"},
    ):
        quarantine.set_aside(
            store,
            quarantine.FEED_ROWS_TABLE,
            create_validated_feed(spark, invalid_values).rejected,
        )
    assert values(store.read(quarantine.FEED_ROWS_TABLE), "row_id", "reason") == [
        (1, "bad_date"),
        (1, "bad_goals"),
    ]


def test_corrections_do_not_rewrite_files_of_other_divisions(spark, store, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": False})
    matches = [
        match(f"Host {index}", "Guest", division=f"D{index % 4}") for index in range(40)
    ]
    layout.copy_tables(store, create_star_schema(spark, *matches))
    settings({"spark.sql.adaptive.coalescePartitions.enabled": True})
    unaffected_files = get_fact_files(store, "division_name != 'D1'")
    assert corrections.restate_seasons(store, {"D1": "CALENDAR"}).count() == 10
    assert len(unaffected_files) == 3 and unaffected_files < get_fact_files(store)

    unaffected_files = get_fact_files(store, "division_name != 'D2'")
    match_key = {
        "home_team": "Host 2",
        "away_team": "Guest",
        "match_date": "2020-01-04",
    }
    assert values(
        corrections.upsert_feed(store, create_validated_feed(spark, match_key)),
        "action",
    ) == [("updated",)]
    assert len(unaffected_files) == 3 and unaffected_files < get_fact_files(store)
    integrity.verify_integrity(
        Star(TableStore(spark, store.location).read), {FACTS: 40}
    )


def test_merge_spellings_keeps_first_duplicate_match(spark, store):
    matches = [
        match("Asch", "Birch", (3, 0)),
        match("Ash", "Birch"),
        match("Ash", "Asch"),
        match("Elm", "Ash"),
    ]
    layout.copy_tables(store, create_star_schema(spark, *matches, idle_teams=["Yew"]))
    materialized.refresh(store)
    team_keys = dict(values(store.read(TEAMS), "team_name", "team_key"))
    fixes = [
        ("Asch", "Elm"),
        ("Asch", "Ash"),
        ("Asch", "x" * 51),
        ("Yew", "Oak"),
        ("Oak", "Fir"),
    ]
    rows = [
        {"fix_id": fix_id, "bad_name": bad, "good_name": good}
        for fix_id, (bad, good) in enumerate(fixes)
    ]
    merged_df = spellings.merge_spellings(
        store, create_df(spark, "new_name_fixes", rows)
    )
    assert values(
        merged_df,
        "match_id",
        "action",
        "old_home_team",
        "kept_match_id",
        "away_team",
        "ft_home_goals",
    ) == [
        (1, "kept", "Asch", 1, "Birch", 3),
        (2, "removed", "Ash", 1, "Birch", 3),
        (3, "kept", "Ash", 3, "Ash", 1),
    ]
    assert collect_stored_facts(store, "match_id", "home_team") == [
        (1, "Ash"),
        (3, "Ash"),
        (4, "Elm"),
    ]
    expected_keys = {name: team_keys[name] for name in ("Ash", "Birch", "Elm")} | {
        "Oak": team_keys["Yew"]
    }
    assert dict(values(store.read(TEAMS), "team_name", "team_key")) == expected_keys
    outcomes = [
        outcome
        for _, outcome in values(
            store.read(spellings.PROCESSED_FIXES_TABLE), "fix_id", "outcome"
        )
    ]
    assert outcomes == ["superseded", "applied", "too_long", "applied", "no_such_team"]

    folders_before = folders(store)
    assert (
        spellings.merge_spellings(
            store, create_df(spark, "new_name_fixes", rows)
        ).isEmpty()
        and folders(store) == folders_before
    )
    materialized.refresh(store)
    assert_views_are_current(store)


def test_updates_above_broadcast_threshold_copy_unchanged_rows_without_shuffle(
    spark, store, settings, monkeypatch
):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    monkeypatch.setattr(changes, "MAX_BROADCAST_BYTES", -1)
    with store.transaction():
        store.append("scores", spark.range(100).selectExpr("id", "0 AS goals"))
        updates_df = (
            store.read_located("scores")
            .where("id < 10")
            .selectExpr("id", "file", "7 AS goals")
        )
        assert (
            changes.update_rows(
                store, "scores", updates_df, "id", ["goals"], deleted="id < 3"
            )
            == 97
        )
    assert values(store.read("scores")) == [
        (row_id, 7 if row_id < 10 else 0) for row_id in range(3, 100)
    ]
    scores_df = store.read_located("scores")
    assert set(changes.list_source_files(scores_df.where("id < 10"))).isdisjoint(
        changes.list_source_files(scores_df.where("id >= 10"))
    )
