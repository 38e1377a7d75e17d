"""Tests for the quality classifier, including evaluation on held-out labels."""

import zlib

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    get_executed_plan,
    with_conflicting_columns,
)
from tests.support import read_rows, values
from touchline.llm import quality, queries
from touchline.sources.tables import create_small_dataframe

FAST_TRAINING_CONFIG = quality.TrainingConfig(min_steps=400, buckets=2**12)
GOOD = "a calm sentence about the weather"
BAD = "BUY!!! NOW!!! $$$ CLICK!!!"


def create_labels_df(spark, rows):
    return create_small_dataframe(spark, rows, "doc_id bigint, label int").coalesce(1)


@pytest.fixture(scope="module")
def model(spark):
    docs = create_documents_df(
        spark, [(10, GOOD), (11, BAD), *EDGE_CASE_DOCUMENTS[:-1]]
    )
    labels = create_labels_df(
        spark,
        [
            (10, 1),
            (10, 1),
            (11, 0),
            (1, 1),
            (2, 0),
            (4, None),
            (5, 7),
            (None, 0),
            (99, 0),
        ],
    )
    return quality.train_quality_model(
        with_conflicting_columns(docs), labels, FAST_TRAINING_CONFIG
    )


def test_held_out_predictions_meet_per_class_recall(spark, medium_folder):
    true_labels = {
        row["doc_id"]: row["quality"] for row in read_rows(medium_folder, "labels")
    }
    scores = queries.quality_scores(spark, medium_folder)
    rows = values(scores)
    assert [doc_id for doc_id, *_ in rows] == sorted(
        row["doc_id"] for row in read_rows(medium_folder, "documents")
    )
    for doc_id, held_out, score, predicted in rows:
        assert held_out == (
            zlib.crc32(str(doc_id).encode()) % 4 == 2
        ) and predicted == (score >= 0.7)
    for label, min_recall in ((1, 0.98), (0, 0.85)):
        correct = [
            predicted == label
            for key, held_out, _, predicted in rows
            if held_out and true_labels.get(key) == label
        ]
        assert np.mean(correct) >= min_recall
    assert get_executed_plan(scores).count("ArrowEvalPython") == 1


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    doc_ids = range(8)
    docs = create_documents_df(spark, [(key, [GOOD, BAD][key % 2]) for key in doc_ids])
    models = []
    for flip in (0, 1):
        labels = [
            (key, key % 2 ^ (flip and zlib.crc32(str(key).encode()) % 4 == 2))
            for key in doc_ids
        ]
        create_labels_df(spark, labels).toDF("doc_id", "quality").write.parquet(
            f"{tmp_path}/{flip}/labels.parquet"
        )
        models.append(
            queries.train_corpus_quality_model(spark, docs, f"{tmp_path}/{flip}")
        )
    assert models[0].embeddings.any() and np.array_equal(
        models[0].embeddings, models[1].embeddings
    )


def test_scores_match_softmax_of_mean_embedding(spark, model):
    def reference_score(text):
        bucket_ids, weights = quality._build_feature_bag(
            text or "", FAST_TRAINING_CONFIG.buckets
        )
        exp_logits = np.exp(
            weights @ model.embeddings[bucket_ids] @ model.output + model.bias
        )
        return exp_logits[1] / exp_logits.sum()

    rows = [(10, GOOD), (11, BAD), *EDGE_CASE_DOCUMENTS]
    scored = quality.score_quality(
        with_conflicting_columns(create_documents_df(spark, rows)), model
    ).collect()
    for doc_id in {doc_id for doc_id, _ in rows}:
        expected = sorted(reference_score(text) for key, text in rows if key == doc_id)
        assert sorted(score for key, score in scored if key == doc_id) == pytest.approx(
            expected, abs=1e-5
        )
    assert reference_score(GOOD) > 0.9 > 0.1 > reference_score(BAD)


def test_scores_long_texts_without_truncation(spark, model):
    docs = create_documents_df(
        spark, [(1, f"{GOOD} " * 5000), (2, f"{GOOD} " * 5000 + f"{BAD} " * 50_000)]
    )
    assert [score > 0.5 for _, score in values(quality.score_quality(docs, model))] == [
        True,
        False,
    ]


def test_untrained_model_scores_one_half_and_empty_input_returns_no_rows(spark, model):
    untrained = quality.train_quality_model(
        create_documents_df(spark, []),
        create_labels_df(spark, []),
        FAST_TRAINING_CONFIG,
    )
    assert values(
        quality.score_quality(
            create_documents_df(spark, [(1, GOOD), (2, None)]), untrained
        )
    ) == [(1, 0.5), (2, 0.5)]
    assert quality.score_quality(create_documents_df(spark, []), model).isEmpty()


@pytest.mark.parametrize(
    ("bound", "size"), [({"max_documents": 7}, 7), ({"max_text_bytes": 35}, 3)]
)
def test_training_sample_respects_limits_without_truncating_texts(spark, bound, size):
    docs = create_documents_df(spark, [(key, f"text {key:05}") for key in range(30)])
    labels = create_labels_df(
        spark, [(key, label) for key in range(30) for label in (0, 1)]
    )
    texts, targets = quality._collect_training_sample(
        docs, labels, quality.TrainingConfig(**bound)
    )
    assert list(map(len, texts)) == [10] * size and targets == [0.5] * size
