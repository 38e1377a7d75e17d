"""Near-duplicate detection using SimHash with bit-sliced comparison.

Fingerprints are deduplicated first. Two fingerprints within Hamming distance r must match on at least
one of any r + 1 disjoint bit sets, so each is assigned to r + 1 buckets and compared only within them.
Buckets too large for one task are split recursively on their unmasked bits, which loses no edges. Tasks
emit one edge per matched fingerprint instead of all pairs, and connected components form the groups.
"""

from collections.abc import Iterator, Sequence
from functools import partial, reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from touchline.functions.columns import aliased_exprs
from touchline.llm.bit_planes import find_hamming_pairs
from touchline.llm.joins import broadcast_if_small, salted_lookup_join
from touchline.llm.tasks import map_text_batches, ship_package
from touchline.operators.components import find_connected_components
from touchline.plans.lineage import materialize
from touchline.plans.shaping import repartition_if_small

SEED = 42
MAX_BUCKET_ROWS = 2**15

_SHINGLES_PER_BATCH = 2**15
_ROWS_PER_STEP = 2**18


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    radius: int = 2,
    max_bucket_rows: int = MAX_BUCKET_ROWS,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Return `doc_id`, the `carried` columns, `fingerprint`, `group_key` and `component_id` for each input row.

    Fingerprints within Hamming distance `radius` are grouped transitively. `component_id` is the group's
    minimum id. `group_key` is its minimum fingerprint, which identifies the group even when ids are null
    or duplicated. `max_bucket_rows` limits the work per task and does not affect the result.

    Null or empty text has fingerprint 0 and is matched like any other. Long text is not truncated. Grouping
    depends only on text, so duplicate ids do not connect rows, and a group with only null ids has a null
    `component_id`. Other columns are ignored, and empty input produces empty output. Grouping shuffles no text.
    """
    if shingle_words < 1 or not 0 <= radius < 32:
        raise ValueError("shingle_words must be positive, and radius from 0 to 31.")
    texts = repartition_if_small(docs.select("doc_id", "text", *carried))
    doc_fingerprints = materialize(
        texts.select(
            "doc_id", *carried, fingerprint("text", shingle_words).alias("fingerprint")
        )
    )
    distinct_fingerprints = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(
            *aliased_exprs(first_id="min(doc_id)")
        )
    )
    components = find_connected_components(
        find_near_duplicate_edges(distinct_fingerprints, radius, max_bucket_rows)
    ).toDF("fingerprint", "lowest")
    with_group_key = distinct_fingerprints.join(
        components, "fingerprint", "left"
    ).withColumn("group_key", F.coalesce("lowest", "fingerprint"))
    members = materialize(with_group_key.drop("lowest"))
    component_ids = members.groupBy("group_key").agg(
        *aliased_exprs(component_id="min(first_id)")
    )
    groups = salted_lookup_join(
        members.drop("first_id"), component_ids, ["group_key"], "fingerprint"
    )
    return salted_lookup_join(
        doc_fingerprints, groups, ["fingerprint"], "doc_id"
    ).select(*doc_fingerprints.columns, "group_key", "component_id")


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Return the 64-bit SimHash of a text as a signed bigint.

    A bit is set if it is set in the XXH64 hashes of more than half of the shingles, so ties produce 0.
    Words are split on ASCII whitespace and A-Z is lowercased. Every occurrence of a shingle is counted,
    and a text with fewer than `shingle_words` words forms a single shingle.
    """
    return map_text_batches(
        text, partial(_compute_fingerprints, shingle_words), "bigint"
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame, radius: int, max_bucket_rows: int = MAX_BUCKET_ROWS
) -> DataFrame:
    """Return edges (`high`, `low`) forming the same components as all distinct fingerprint pairs within `radius`."""
    ship_package(fingerprints.sparkSession)
    buckets = _assign_bounded_buckets(
        fingerprints, radius, max(max_bucket_rows, 2**radius)
    )
    sorted_buckets = buckets.repartition("mask", "key").sortWithinPartitions(
        "mask", "key"
    )
    return materialize(
        sorted_buckets.mapInArrow(
            partial(_find_bucket_edges, radius), "high bigint, low bigint"
        )
    )


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> Iterator[int]:
    for text in texts.cast(pa.binary()).to_pylist():
        words = text.lower().split()
        shingles = zip(
            *(words[offset:] for offset in range(min(shingle_words, len(words)))),
            strict=False,
        )
        hashes = map(xxh64_intdigest, map(b" ".join, shingles), repeat(SEED))
        bit_counts = np.zeros(64, np.int64)
        shingle_count = 0
        while len(
            hash_batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), "<u8")
        ):
            bit_counts += (
                np.unpackbits(hash_batch.view(np.uint8))
                .reshape(-1, 64)
                .sum(axis=0, dtype=np.uint16)
            )
            shingle_count += len(hash_batch)
        yield int.from_bytes(
            np.packbits(2 * bit_counts > shingle_count).tobytes(), "little", signed=True
        )


def _assign_bounded_buckets(
    fingerprints: DataFrame, radius: int, max_bucket_rows: int
) -> DataFrame:
    """Return one row per fingerprint and bucket, where a bucket is a bit `mask` and the masked value, `key`."""
    pending, masks, assignments = (
        fingerprints.selectExpr("fingerprint", "0L AS mask"),
        [0],
        [],
    )
    while masks:
        refined_masks = [
            F.array(*map(_as_bigint, _refine_mask(mask, radius))) for mask in masks
        ]
        refinements_by_mask = F.map_from_arrays(
            F.array(*map(_as_bigint, masks)), F.array(*refined_masks)
        )
        bucketed = pending.select(
            "fingerprint", F.explode(refinements_by_mask[F.col("mask")]).alias("mask")
        )
        bucketed = bucketed.selectExpr(
            "mask", "fingerprint & mask AS key", "fingerprint"
        )
        if assignments:
            # Deduplicate, since two oversized buckets can split into the same sub-bucket.
            bucketed = materialize(bucketed.distinct())
        bucket_sizes = bucketed.groupBy("mask", "key").count()
        oversized_buckets = broadcast_if_small(
            bucket_sizes.where(F.col("count") > max_bucket_rows).drop("count")
        )
        masks = [
            mask for (mask,) in oversized_buckets.select("mask").distinct().collect()
        ]
        assignments.append(
            bucketed.join(oversized_buckets, ["mask", "key"], "left_anti")
            if masks
            else bucketed
        )
        pending = bucketed.join(oversized_buckets, ["mask", "key"], "left_semi")
    return reduce(DataFrame.unionByName, assignments)


def _get_unmasked_bits(mask: int) -> list[int]:
    return [bit for bit in range(64) if not mask >> bit & 1]


def _refine_mask(mask: int, radius: int) -> list[int]:
    bits = _get_unmasked_bits(mask)
    return [
        mask | sum(1 << bit for bit in bits[band :: radius + 1])
        for band in range(radius + 1)
    ]


def _as_bigint(bits: int) -> Column:
    return F.lit((bits + 2**63) % 2**64 - 2**63).cast("bigint")


def _find_bucket_edges(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for masks, keys, fingerprints in _rebatch_by_bucket(batches):
        for mask in np.unique(masks):
            bucket_keys = keys[masks == mask]
            vertices = fingerprints[masks == mask]
            bucket_ends = np.searchsorted(bucket_keys, bucket_keys, side="right")
            roots = np.arange(len(vertices))
            for left, right in find_hamming_pairs(
                vertices.view(np.uint64),
                bucket_ends,
                _get_unmasked_bits(int(mask)),
                radius,
            ):
                roots = _union_components(roots, left, right)
            edges = np.stack([vertices, vertices[roots]])[
                :, vertices != vertices[roots]
            ]
            yield pa.record_batch({"high": edges.max(axis=0), "low": edges.min(axis=0)})


def _rebatch_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch sorted (mask, key, fingerprint) rows so that no bucket is split across batches."""
    buffer = np.empty((3, 0), np.int64)
    for batch in batches:
        buffer = np.hstack([buffer, [column.to_numpy() for column in batch.columns]])
        if buffer.shape[1] >= _ROWS_PER_STEP:
            in_last_bucket = (buffer[:2] == buffer[:2, -1:]).all(axis=0)
            yield buffer[:, ~in_last_bucket]
            buffer = buffer[:, in_last_bucket]
    yield buffer


def _union_components(
    roots: np.ndarray, indices: np.ndarray, other: np.ndarray
) -> np.ndarray:
    """Union `indices` with `other` pairwise and return the minimum index in each element's component."""
    while (is_disjoint := roots[indices] != roots[other]).any():
        indices = roots[indices[is_disjoint]]
        other = roots[other[is_disjoint]]
        np.minimum.at(roots, np.maximum(indices, other), np.minimum(indices, other))
        while (roots != (compressed_roots := roots[roots])).any():
            roots = compressed_roots
    return roots
