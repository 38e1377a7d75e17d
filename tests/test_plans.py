"""Test physical plan properties that timing on small inputs would not reveal."""

import re

import pytest

from tests.support import is_query
from touchline.operators.copies import exclude_existing_rows
from touchline.operators.sides import unpivot_appearances
from touchline.plans.lineage import materialize_lookup, materialize
from touchline.plans.shaping import estimate_size_bytes
from touchline.reports import queries as reports
from touchline.schema import MATCH_KEYS
from touchline.sources.tables import read_star
from touchline.views import queries as views

ANALYTICS_QUERIES = [
    query
    for module in (views, reports)
    for query in vars(module).values()
    if is_query(query) and query is not views.publish_views
]


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_final_plan(df) -> str:
    df.collect()
    return get_executed_plan(df).partition("== Initial Plan ==")[0]


def test_team_views_scan_fact_table_once_with_column_pruning(
    spark, settings, small_folder
):
    settings({"spark.sql.maxMetadataStringLength": 1000})
    scans = re.findall(
        r"fact_matches.*ReadSchema: struct<(.*)>",
        get_executed_plan(views.win_ratio_per_team(spark, small_folder)),
    )
    assert scans == ["home_team_key:bigint,away_team_key:bigint,ft_result:string"]


def test_season_filter_is_pushed_down_to_all_fact_scans(spark, settings, small_folder):
    settings({"spark.sql.maxMetadataStringLength": 1000})
    scans = re.findall(
        r"fact_matches.*PushedFilters: \[(.*)\]",
        get_executed_plan(reports.team_season_slice(spark, small_folder)),
    )
    assert scans and all("EqualTo(season,2019-20)" in filters for filters in scans)


@pytest.mark.parametrize("query", [reports.season_league_table])
def test_ranking_scans_fact_table_once(spark, written_plans, small_folder, query):
    final_plan = get_final_plan(query(spark, small_folder))
    assert "".join([*written_plans, final_plan]).count("fact_matches.parquet") == 1


def test_team_name_lookup_uses_skew_join_when_not_broadcast(
    spark, settings, odd_folder
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 1000,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": 1000,
        }
    )
    star = read_star(spark, odd_folder)
    assert "skew=true" in get_final_plan(
        star.with_team_name(unpivot_appearances(star.facts.repartition(4)))
    )


def test_small_load_does_not_shuffle_existing_facts(spark, settings, medium_folder):
    facts_df = read_star(spark, medium_folder).facts
    incoming_df = materialize(facts_df.select(*MATCH_KEYS).where("date_key = 20200104"))
    settings({"spark.sql.autoBroadcastJoinThreshold": estimate_size_bytes(incoming_df)})
    plan = get_executed_plan(exclude_existing_rows(incoming_df, facts_df, MATCH_KEYS))
    assert (
        "hashpartitioning" not in plan.partition("BroadcastHashJoin")[2]
        and "LeftSemi, BuildRight" in plan
    )


@pytest.mark.parametrize(("max_bytes", "is_broadcast"), [(10_000, True), (100, False)])
def test_lookup_table_is_broadcast_only_within_size_limit(
    spark, settings, max_bytes, is_broadcast
):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    joined_df = spark.range(1000).join(
        materialize_lookup(spark.range(100), max_bytes), "id"
    )
    assert (
        "BroadcastExchange" in get_executed_plan(joined_df)
    ) == is_broadcast and joined_df.count() == 100
