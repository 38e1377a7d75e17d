"""Test SimHash near-duplicate grouping against brute-force pairwise comparison."""

from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    reference_fingerprint_groups,
    read_sample_documents,
    reference_simhash,
    with_conflicting_columns,
)
from tests.support import sort_rows, values
from touchline.llm import bit_planes, queries, simhash
from touchline.operators.components import find_connected_components
from touchline.sources.tables import create_small_dataframe


def generate_clustered_fingerprints(count: int, seed: int) -> list[int]:
    """Generate distinct signed fingerprints, most within a small Hamming distance of an earlier one."""
    rng = Random(seed)
    fingerprints = [0, 2**64 - 1, rng.getrandbits(64)]
    while len(set(fingerprints)) < count:
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        )
    return [(value + 2**63) % 2**64 - 2**63 for value in dict.fromkeys(fingerprints)]


def reference_components(
    docs: list[tuple], shingle_size: int = 3, radius: int = 2
) -> list[tuple]:
    rows = [(doc_id, reference_simhash(text, shingle_size)) for doc_id, text in docs]
    groups = reference_fingerprint_groups(
        (fingerprint for _, fingerprint in rows), radius
    )
    return sort_rows(
        (
            doc_id,
            fingerprint,
            min(
                (
                    key
                    for key, other in rows
                    if other in groups[fingerprint] and key is not None
                ),
                default=None,
            ),
        )
        for doc_id, fingerprint in rows
    )


@pytest.mark.parametrize(
    ("radius", "bits"), [(0, 64), (1, 64), (2, 64), (2, 43), (3, 64), (4, 21), (9, 64)]
)
def test_bit_sliced_hamming_pairs_match_brute_force(monkeypatch, radius, bits):
    monkeypatch.setattr(bit_planes, "BLOCKS_PER_STEP", 100)
    fingerprints = generate_clustered_fingerprints(400, radius)
    bucket_ends = np.repeat([1, 64, 129, 400], [1, 63, 65, 271])
    batches = bit_planes.find_hamming_pairs(
        np.array(fingerprints).view(np.uint64), bucket_ends, range(bits), radius
    )
    assert sorted(pair for batch in batches for pair in zip(*batch, strict=True)) == [
        (left, right)
        for left, right in combinations(range(400), 2)
        if right < bucket_ends[left]
        and ((fingerprints[left] ^ fingerprints[right]) % 2**bits).bit_count() <= radius
    ]


def test_sample_groups_match_reference(spark, medium_folder):
    expected = reference_components(read_sample_documents(medium_folder))
    assert len({row[2] for row in expected}) < len(expected)
    actual = values(queries.near_duplicate_documents(spark, medium_folder))
    assert actual == [
        (doc_id, f"{fingerprint:016x}", component)
        for doc_id, fingerprint, component in expected
    ]


def test_groups_near_duplicates_transitively(spark):
    docs = [
        (100 - edits, " ".join(map(str, range(edits, edits + 1500))))
        for edits in range(0, 80, 2)
    ]
    expected = reference_components(docs)
    assert any(
        left[2] == right[2] and (left[1] ^ right[1]).bit_count() > 2
        for left, right in combinations(expected, 2)
    )
    actual = values(
        simhash.find_near_duplicate_groups(create_documents_df(spark, docs)),
        "doc_id",
        "component_id",
    )
    assert actual == [(doc_id, component) for doc_id, _, component in expected]


@pytest.mark.parametrize("bucket_rows", [simhash.MAX_BUCKET_ROWS, 25])
def test_splitting_oversized_buckets_preserves_components(spark, bucket_rows):
    fingerprints = generate_clustered_fingerprints(900, 1)
    df = create_small_dataframe(
        spark, [(value,) for value in fingerprints], "fingerprint bigint"
    )
    assert max(
        values(
            simhash._assign_bounded_buckets(df, 2, bucket_rows)
            .groupBy("mask", "key")
            .count(),
            "count",
        )
    ) <= (bucket_rows,)
    expected = [
        (value, min(group))
        for value, group in reference_fingerprint_groups(fingerprints, 2).items()
        if value != min(group)
    ]
    assert values(
        find_connected_components(simhash.find_near_duplicate_edges(df, 2, bucket_rows))
    ) == sorted(expected)


def test_buckets_are_not_split_across_batches(monkeypatch):
    monkeypatch.setattr(simhash, "_ROWS_PER_STEP", 3)
    table = pa.table(
        {"mask": [1] * 8, "key": [1, 2, 2, 2, 2, 2, 3, 3], "fingerprint": range(8)}
    )
    batch_keys = [
        batch[1].tolist()
        for batch in simhash._rebatch_by_bucket(iter(table.to_batches(2)))
        if batch.size
    ]
    assert batch_keys == [[1], [2, 2, 2, 2, 2], [3, 3]]


@pytest.mark.parametrize(("size", "radius"), [(3, 2), (1, 0)])
def test_edge_case_documents_match_reference(spark, size, radius):
    docs = [
        *EDGE_CASE_DOCUMENTS,
        (8, "THE\vsame\fwords,  twice.\r\n"),
        (9, "two words"),
    ]
    groups = simhash.find_near_duplicate_groups(
        with_conflicting_columns(create_documents_df(spark, docs)), size, radius
    )
    actual = [
        (row.doc_id, row.fingerprint % 2**64, row.component_id)
        for row in groups.collect()
    ]
    assert sort_rows(actual) == reference_components(docs, size, radius)


def test_empty_input_returns_no_rows(spark):
    assert simhash.find_near_duplicate_groups(create_documents_df(spark, [])).isEmpty()
