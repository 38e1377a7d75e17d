"""Test warehouse state detection, build recovery, resets, published views and the CLI."""

from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import AnalysisException

from tests.support import (
    AS_OF,
    create_feed_df,
    create_df,
    match,
    make_star_tables,
    collect_stored_facts,
    values,
)
from touchline import cli
from touchline.errors import IntegrityError, PartialSchemaError, ResetNotConfirmedError
from touchline.feed.cleaning import get_known_name_fixes
from touchline.schema import DATES, DIVISIONS, FACTS, SOURCE_COLUMNS, TEAMS
from touchline.sources.store import TableStore
from touchline.sources.tables import Star, table_path
from touchline.views import publishing
from touchline.views.queries import publish_views
from touchline.warehouse import integrity, layout, lifecycle
from touchline.warehouse.lifecycle import WarehouseState


def must_not_load():
    pytest.fail("The feed was read.")


def test_build_skips_populated_warehouse_without_reading_feed(store, small_folder):
    assert lifecycle.inspect_warehouse(store).state is WarehouseState.FRESH
    layout.clone_tables(store, small_folder)
    assert lifecycle.build_warehouse(store, must_not_load).action == "skip"


def test_partial_schema_error_lists_existing_and_missing_tables(store, small_folder):
    layout.clone_tables(store, small_folder, [TEAMS])
    with pytest.raises(
        PartialSchemaError,
        match="dim_team.*lacks.*dim_date.*dim_division.*fact_matches",
    ):
        lifecycle.build_warehouse(store, must_not_load)
    assert TableStore(store.spark, store.location).tables() == [TEAMS]


def test_table_without_data_directory_is_reported_missing(
    spark, store, small_folder, tmp_path
):
    layout.clone_tables(store, small_folder, [TEAMS, DATES, DIVISIONS])
    layout.clone_tables(store, str(tmp_path / "gone"), [FACTS])
    with pytest.raises(
        PartialSchemaError,
        match=r"dim_date.*dim_division.*dim_team.*lacks \['fact_matches'\]",
    ):
        lifecycle.build_warehouse(store, must_not_load)


@pytest.mark.parametrize("ending", ["", ".parquet"])
def test_existing_parquet_tables_are_detected_until_reset(spark, tmp_path, ending):
    def get_status() -> tuple[WarehouseState, list[str]]:
        inspection = lifecycle.inspect_warehouse(TableStore(spark, str(tmp_path)))
        return inspection.state, inspection.missing

    for name, rows in make_star_tables([match("Ash", "Birch")]).items():
        if name == FACTS:
            assert get_status() == (WarehouseState.PARTIAL, [FACTS])
        create_df(spark, name, rows).write.parquet(f"{tmp_path}/{name}{ending}")
    files = set(tmp_path.rglob("*"))
    store = lifecycle.build_from_csv(spark, "never read", str(tmp_path), AS_OF)
    assert (
        get_status() == (WarehouseState.POPULATED, [])
        and set(tmp_path.rglob("*")) == files
    )
    assert values(spark.table("division_stats")) == [("D1", 1, 1.0)]
    lifecycle.reset(store, confirm=True)
    assert get_status()[0] is WarehouseState.FRESH and files < set(tmp_path.rglob("*"))


def test_empty_table_requires_load(store, small_folder, empty_folder):
    layout.clone_tables(store, small_folder, [TEAMS, DATES, DIVISIONS])
    layout.clone_tables(store, empty_folder, [FACTS])
    inspection = lifecycle.inspect_warehouse(store)
    assert (inspection.state, inspection.action) == (WarehouseState.EMPTY, "load")


@pytest.mark.parametrize(("commits", "facts_stored"), [(2, 0), (3, 2), (4, 4)])
def test_interrupted_build_resumes_on_restart(spark, store, commits, facts_stored):
    inputs = create_feed_df(
        spark, *({"home_team": name} for name in "DCDBA")
    ), get_known_name_fixes(spark)
    store.after_commit(
        "stop", Mock(side_effect=[None] * (commits - 1) + [InterruptedError])
    )
    with pytest.raises(InterruptedError):
        lifecycle.build_from_feed(store, lambda: inputs, AS_OF, installments=2)

    reopened_store = TableStore(spark, store.location)
    assert reopened_store.read(FACTS).count() == facts_stored
    assert (
        lifecycle.build_from_feed(reopened_store, lambda: inputs, AS_OF).state
        is WarehouseState.INTERRUPTED
    )
    assert [
        name
        for _, name in collect_stored_facts(reopened_store, "match_id", "home_team")
    ] == list("DCBA")
    assert lifecycle.inspect_warehouse(reopened_store).state is WarehouseState.POPULATED


def test_integrity_check_reports_all_constraint_violations(spark):
    tables = make_star_tables(
        [
            match("Ash", "Birch"),
            match("Ash", "Birch"),
            match("Ash", "Cedar", division_key=99),
        ]
    )
    with pytest.raises(
        IntegrityError,
        match="1 key values lack.*fact_matches repeat.*3 rows instead of 4",
    ):
        integrity.verify_integrity(
            Star(lambda name: create_df(spark, name, tables[name])), {TEAMS: 4}
        )


def test_build_failure_is_logged_and_raised(spark, tmp_path, caplog):
    with pytest.raises(AnalysisException):
        lifecycle.build_from_csv(
            spark, str(tmp_path / "absent"), str(tmp_path / "warehouse"), AS_OF
        )
    assert "failed" in caplog.text


def test_reset_requires_confirmation_and_preserves_source_files(
    spark, store, odd_folder
):
    source_files = sorted(Path(odd_folder).iterdir())
    layout.clone_tables(store, odd_folder)
    with store.transaction():
        store.append("teams", spark.range(1))
    publishing.publish_live_views(store)
    with pytest.raises(ResetNotConfirmedError):
        lifecycle.reset(store)
    assert len(store.tables()) == 5 and len(publishing.get_published_views(spark)) == 12
    for _ in range(2):
        lifecycle.reset(store, confirm=True)
        assert (
            TableStore(spark, store.location).tables() == []
            and publishing.get_published_views(spark) == {}
        )
    assert sorted(Path(odd_folder).iterdir()) == source_files


def test_views_over_parquet_folder_reflect_appended_files_immediately(spark, tmp_path):
    tables = make_star_tables(
        [match("Ash", "Birch"), match("Ash", "Birch", result="A", day="2020-01-05")]
    )
    first_match, second_match = tables.pop(FACTS)
    for name, rows in (tables | {FACTS: [first_match]}).items():
        create_df(spark, name, rows).write.parquet(table_path(str(tmp_path), name))
    publishing.publish_folder(spark, str(tmp_path))
    assert values(spark.table("win_ratio_per_team")) == [("Ash", 1.0), ("Birch", 0.0)]
    create_df(spark, FACTS, [second_match]).write.parquet(
        table_path(str(tmp_path), FACTS), mode="append"
    )
    assert values(spark.table("win_ratio_per_team")) == [("Ash", 0.5), ("Birch", 0.5)]


def test_cli_end_to_end(spark, tmp_path, capsys, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    source = tmp_path / "matches.csv"
    source.write_text(
        ",".join(SOURCE_COLUMNS) + "\nSWE,2020-07-15,Ash,Birch,,,,,,,2,1,H\n"
    )

    def run_cli(*args: str) -> tuple[int, str]:
        return cli.main([str(tmp_path / "warehouse"), *args]), capsys.readouterr().out

    assert run_cli("build", str(source), "--as-of", "2021-06-30") == (0, "")
    assert run_cli("status") == (
        0,
        "POPULATED\ndim_team 2\ndim_division 1\ndim_date 1\nfact_matches 1\n",
    )
    assert run_cli("restate", "AUG_MAY", "SWE") == (0, "")
    assert (
        "|2019-20|Ash "
        in run_cli(
            "sql",
            "SELECT season, team_name FROM v_team_season_ranking WHERE win_rank = 1",
        )[1]
    )
    assert run_cli("serve", "from_the_command_line") == (0, "")
    name_fix = {"fix_id": 1, "bad_name": "Ash", "good_name": "Elm"}
    create_df(spark, "new_name_fixes", [name_fix]).write.parquet(f"{tmp_path}/fix")
    assert run_cli("merge", f"{tmp_path}/fix") == (0, "")
    assert values(spark.table("from_the_command_line.win_ratio_per_team")) == [
        ("Birch", 0.0),
        ("Elm", 1.0),
    ]
    assert run_cli("reset") == (1, "")
    assert run_cli("reset", "--confirm") == (0, "")
    assert run_cli("status") == (0, "FRESH\n")
