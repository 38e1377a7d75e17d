"""Test winnowing-based decontamination against a brute-force sliding-window search."""

from random import Random

import duckdb
import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    reference_contamination,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import assert_tables_equal, sort_rows, values
from touchline.llm import decontamination, joins, queries
from touchline.sources.tables import create_small_dataframe, table_path
from touchline.sql_definitions import build_relation_sql


def assert_matches_reference(spark, docs, items, window=10, gram=5) -> int:
    benchmark = with_conflicting_columns(
        create_small_dataframe(spark, items, "item_id bigint, text string").coalesce(2)
    )
    result = decontamination.find_contamination(
        with_conflicting_columns(create_documents_df(spark, docs)),
        benchmark,
        window,
        gram,
    )
    rows = []
    for doc_id, n_words, n_hit, spans, item_ids in result.collect():
        hit_positions = [
            position for start, end in spans for position in range(start, end)
        ]
        assert n_hit == len(hit_positions) and all(
            left.end < right.start
            for left, right in zip(spans, spans[1:], strict=False)
        )
        rows.append((doc_id, n_words, hit_positions, item_ids))
    assert sort_rows(rows) == sort_rows(reference_contamination(docs, items, window))
    return sum(bool(row[2]) for row in rows)


def test_sample_contamination_matches_reference_sql(spark, medium_folder):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(table_path(medium_folder, name)).create_view(name)
        expected = pa.table(
            connection.sql(build_relation_sql("benchmark_contamination"))
        )
    assert any(expected["contaminated"].to_pylist())
    assert_tables_equal(queries.benchmark_contamination(spark, medium_folder), expected)


@pytest.mark.parametrize(
    ("window", "gram", "shortest"), [(10, 5, 10), (10, 5, 7), (10, 1, 9), (6, 6, 4)]
)
def test_finds_all_matching_windows_in_repetitive_texts(spark, window, gram, shortest):
    rng = Random(gram + shortest)

    def generate_text(length: int) -> str:
        return "".join(
            rng.choice("aAbB") + rng.choice([" ", ", ", "_"]) for _ in range(length)
        )

    items = [
        (item_id, generate_text(shortest + item_id % 6)) for item_id in range(5, 17)
    ]
    docs = [(doc_id, generate_text(rng.randrange(60))) for doc_id in range(300)]
    assert 30 < assert_matches_reference(spark, docs, items, window, gram) < 300


@pytest.mark.parametrize("broadcast_bytes", [joins.MAX_BROADCAST_BYTES, -1])
def test_edge_case_documents_and_benchmark_items(
    spark, settings, monkeypatch, broadcast_bytes
):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    passage = " ".join(f"W{number}" for number in range(500, 512))
    items = [
        (1, None),
        (2, "?!"),
        (3, "ONE"),
        (10, "same words"),
        (10, "same words"),
        (9, "words twice"),
    ]
    items += [
        (None, "any id"),
        (4, "ünïcödé"),
        (5, "文字 😀  "),
        (6, passage),
        (7, "οδος"),
        (8, "one more"),
    ]
    assert assert_matches_reference(spark, EDGE_CASE_DOCUMENTS, items) == 6


def test_ignores_overlap_shorter_than_window(spark):
    words = "a b c d e f g h i j k l".split()
    docs = [(1, " ".join(words[:9])), (2, " ".join(["x", *words[1:11], "y"]))]
    assert assert_matches_reference(spark, docs, [(1, " ".join(words))]) == 1


@pytest.mark.parametrize(("docs", "items"), [([], [(1, "a b")]), ([(1, "a b")], [])])
def test_empty_tables(spark, docs, items):
    assert assert_matches_reference(spark, docs, items) == 0


def test_winnowing_selects_k_grams_at_expected_density_without_duplicates(spark):
    words_df = spark.sql(
        "SELECT transform(sequence(1, 7000), n -> string(n)) AS words, 10 AS span"
    )
    positions = values(decontamination._winnow(words_df, gram=5), "place")
    assert len(positions) == len(set(positions)) == pytest.approx(2000, rel=0.05)
