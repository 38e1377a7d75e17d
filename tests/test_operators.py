"""Test the skew-resistant operators against equivalent window functions and brute-force implementations."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import values
from touchline.operators.components import find_connected_components
from touchline.operators.ranking import with_ranks, with_row_numbers
from touchline.operators.slicing import compute_slice_bounds
from touchline.sources.tables import create_small_dataframe

MATCH_ORDER_COLUMNS = ("date_key", "match_id")


@pytest.fixture(autouse=True)
def many_tasks(settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": False})


@pytest.fixture(scope="module")
def log(spark):
    """Return a skewed match log: team 0 has about half of the rows, with one to dozens of matches per day."""
    rng = random.Random(1)
    rows = [
        (
            match_id,
            rng.choice([0, rng.randrange(1, 9)]),
            rng.choice("ab"),
            int(rng.expovariate(0.06)) + 1,
            rng.choice([None, None, 0, 1, 3]),
        )
        for match_id in range(-300, 300)
    ]
    return create_small_dataframe(
        spark,
        rows,
        "match_id long, team_key long, season string, date_key long, points int",
    )


def test_ranks_match_window_rank(log):
    window = Window.partitionBy("season").orderBy(
        F.desc_nulls_first("points"), F.desc("team_key")
    )
    ranked_df = with_ranks(log, ["season"], {"place": ["points", "team_key"]})
    assert values(ranked_df) == values(log.withColumn("place", F.rank().over(window)))


def test_row_numbers_are_consecutive_in_key_order(log):
    numbered_df = with_row_numbers(log, "match_id", "number")
    assert values(numbered_df, "number", "match_id") == list(
        enumerate(range(-300, 300), start=1)
    )


def test_slice_bounds_cover_each_row_exactly_once(spark):
    ids = [2**62 + offset for offset in (0, 1, 2, 3, 10**6, 10**6 + 1, 10**9)]
    df = create_small_dataframe(spark, [(row_id,) for row_id in ids], "id long")
    bounds = compute_slice_bounds(df, "id", 3)
    assert [
        row_id for low, high in bounds for row_id in ids if low <= row_id <= high
    ] == ids
    assert compute_slice_bounds(df.where("false"), "id", 3) == []


@pytest.mark.parametrize("block_size", [1, 1000])
def test_connected_components_on_path_star_and_random_graphs(
    spark, settings, block_size
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": block_size})
    rng = random.Random(2)
    nodes = rng.sample(range(-500, 500), 200)
    edges = [
        *zip(nodes[:60], nodes[1:61]),
        *((nodes[61], node) for node in nodes[62:120]),
    ]
    edges += [tuple(rng.sample(nodes[120:], 2)) for _ in range(50)]
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = component_by_node[src] | component_by_node[dst]
        component_by_node.update(dict.fromkeys(merged, merged))
    edges_df = create_small_dataframe(
        spark, [(max(edge), min(edge)) for edge in edges], "high long, low long"
    )
    expected = sorted(
        (node, min(members))
        for node, members in component_by_node.items()
        if node != min(members)
    )
    assert (
        values(find_connected_components(edges_df, block_size=block_size)) == expected
    )
