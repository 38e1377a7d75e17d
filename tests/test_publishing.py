"""Test that published views match their DataFrame implementations and are dropped on reset."""

import re
from pathlib import Path
from urllib.parse import unquote, urlparse

import pytest

from tests.support import values
from touchline.plans.concurrency import run_concurrently
from touchline.sources.store import TableStore
from touchline.sources.tables import Star
from touchline.views import publishing, unpivoted
from touchline.warehouse import layout, lifecycle, queries


def assert_views_equal_functions(views: dict, star: Star) -> None:
    def matches_function(name: str) -> bool:
        expected_df = publishing.VIEWS.get(name, unpivoted.unpivoted_matches)(star)
        return views[name].dtypes == expected_df.dtypes and [] != values(
            views[name]
        ) == values(expected_df)

    results = run_concurrently(
        star.facts.sparkSession,
        {name: lambda name=name: matches_function(name) for name in views},
    )
    assert results == dict.fromkeys(views, True) and len(views) >= 12


def test_sql_views_match_dataframe_functions_without_nested_loop_joins(
    spark, store, odd_folder
):
    layout.clone_tables(store, odd_folder)
    publishing.publish_all(store)
    views = publishing.get_published_views(spark) | {
        unpivoted.VIEW_NAME: spark.table(unpivoted.VIEW_NAME)
    }
    assert_views_equal_functions(views, Star(store.read))
    for view in views.values():
        assert not re.search(
            "NestedLoop|Cartesian", view._jdf.queryExecution().executedPlan().toString()
        )


def test_reset_drops_only_its_own_catalog_entries(spark, store, small_folder):
    other_store = queries.create_working_copy(spark, small_folder)
    layout.clone_tables(store, small_folder)
    publishing.publish_all(store)
    for warehouse, database in (
        (store, "reset_views"),
        (store, "taken_over"),
        (other_store, "taken_over"),
    ):
        publishing.publish_to_database(warehouse, database)
        spark.range(1).write.saveAsTable(f"{database}.teams", mode="ignore")
    legacy_file = Path(
        unquote(urlparse(spark.table("reset_views.teams").inputFiles()[0]).path)
    )

    lifecycle.reset(TableStore(spark, store.location), confirm=True)
    assert (
        spark.catalog.listTables("reset_views")
        == spark.catalog.listTables("default")
        == []
    )
    assert len(spark.catalog.listTables("taken_over")) == 17 and legacy_file.exists()
    with pytest.raises(Exception, match="TABLE_OR_VIEW_NOT_FOUND"):
        spark.sql("SELECT * FROM unpivoted_matches")
