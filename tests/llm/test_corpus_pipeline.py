"""Each stage's decisions, and the whole pipeline. The credential is made up for the tests."""

import re

import pytest

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    reference_contamination,
    create_documents_df,
    reference_fingerprint_groups,
    get_executed_plan,
    reference_simhash,
    encode_texts,
    with_conflicting_columns,
)
from tests.support import sort_rows, read_rows, values
from touchline.llm import queries
from touchline.llm.token_ids import as_bytes


def test_pipeline_applies_every_stage_to_sample_data(spark, medium_folder, monkeypatch):
    stage_outputs = []
    materialize = corpus_pipeline.materialize
    monkeypatch.setattr(
        corpus_pipeline,
        "materialize",
        lambda df: stage_outputs.append(materialize(df)) or stage_outputs[-1],
    )
    pieces = corpus_pipeline.run(spark, medium_folder)
    schema = queries.read_corpus_table(spark, medium_folder, "documents").schema
    assert [df.schema for df in stage_outputs[:-1]] == [schema] * 4
    high_quality, deduplicated, decontaminated, redacted = (
        dict(values(df, "doc_id", "text")) for df in stage_outputs[:-1]
    )

    labels = read_rows(medium_folder, "labels")
    assert sum(
        (row["doc_id"] in high_quality) != row["quality"] for row in labels
    ) <= 0.01 * len(labels)
    fingerprints = {key: reference_simhash(text) for key, text in high_quality.items()}
    groups = reference_fingerprint_groups(fingerprints.values(), 2)
    assert set(deduplicated) == set(
        {
            groups[fingerprints[key]]: key for key in sorted(high_quality, reverse=True)
        }.values()
    )
    items = [
        (row["item_id"], row["text"]) for row in read_rows(medium_folder, "benchmark")
    ]
    assert set(decontaminated) == {
        key
        for key, _, hits, _ in reference_contamination(deduplicated.items(), items)
        if not hits
    }
    assert len(decontaminated) < len(deduplicated) < len(high_quality)
    assert (
        decontaminated
        != redacted
        == {
            key: re.sub("[0-9a-f]{40}", "<REDACTED>", text)
            for key, text in decontaminated.items()
        }
    )
    assert stage_outputs[3].where("n_chars != length(text)").isEmpty()

    packed = dict.fromkeys(redacted, b"")
    for doc_id, _, ids in values(pieces, "doc_id", "start", "ids"):
        packed[doc_id] += ids
    assert list(packed.values()) == [
        as_bytes([*ids, 0]) for ids in encode_texts(redacted.values())
    ]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.PIPELINE_STAGES)
def test_stages_handle_edge_cases_and_empty_input(spark, small_folder, name, stage):
    passage = read_rows(small_folder, "benchmark")[0]["text"]
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (5, passage),
        (None, passage),
        (8, "password: hunter22"),
    ]
    docs = with_conflicting_columns(create_documents_df(spark, rows))
    result = stage(spark, docs, small_folder)
    assert stage(spark, docs.where("false"), small_folder).isEmpty()
    if name == "packing":
        assert values(result.where("start = 0"), "doc_id") == sort_rows(
            (key,) for key, _ in rows
        )
        return
    assert result.dtypes == docs.dtypes and set(values(result, "row", "spans")) == {
        ("extra row", "extra spans")
    }
    actual = values(result, "doc_id", "text")
    expected = {
        "simhash_near_dedup": {row for row in rows if (row[1] or "").strip()}
        - {(None, passage)}
        | {(1, None)},
        "benchmark_decontamination": [row for row in rows if row[1] != passage],
        "secret_scan": [*rows[:-1], (8, "password: <REDACTED>")],
    }
    if name in expected:
        assert actual == sort_rows(expected[name])
    else:
        assert {(5, passage), (None, passage)} <= set(actual) <= set(rows)


def test_quality_filter_keeps_all_documents_when_none_is_labelled(spark, small_folder):
    rows = [(-1, "$$$ !!!"), (None, None)]
    assert values(
        corpus_pipeline.keep_good_quality(
            spark, create_documents_df(spark, rows), small_folder
        )
    ) == sort_rows(rows)


@pytest.mark.parametrize(
    "query", [queries.document_licences, queries.benchmark_contamination]
)
def test_native_operators_avoid_python_udfs_and_scan_documents_once(
    spark, written_plans, small_folder, query
):
    plans = get_executed_plan(query(spark, small_folder)) + "".join(written_plans)
    assert not re.search("Python|Pandas|InArrow|NestedLoop|Cartesian", plans)
    assert plans.count("documents.parquet") == 1
