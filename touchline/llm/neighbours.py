"""Approximate nearest neighbour search by cosine similarity, using an LSH forest.

The index is the LSH forest of Bawa, Condie and Ganesan (2005): each tree is a sorted array of long
random-hyperplane hashes. A query starts at its longest matching prefix, then moves to shorter prefixes
in all trees at once. As in Aumüller et al., "PUFFINN" (2019), it stops once a vector as close as its
current k-th neighbour would have been found with the target probability. Candidates are not capped, so
recall holds for any data: queries with close neighbours terminate early, while others search longer.

Vectors are hash-partitioned by id into shards and queries into blocks, both of bounded size. Each block
searches every shard's forest, and the results are merged. With multiple shards, a first pass probes only
the longest prefixes. This gives a lower bound on each query's k-th similarity, which lets the second
pass terminate early on the many shards that have no close neighbour.
"""

from dataclasses import dataclass, replace
from functools import partial
from math import acos, ceil, pi

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.columns import aliased_exprs
from touchline.llm.arrays import concat_ranges
from touchline.llm.tasks import ship_package, get_shuffle_partitions
from touchline.plans.lineage import materialize, materialize_with_metrics

HASH_BITS = 48

_VALUES_PER_BATCH = 2**15
# At deep levels a lookup costs more than scoring its few candidates, so several levels are probed at once.
_FEW_CANDIDATES, _SPARSE_LEVELS = 128, 3
_VALID_VECTOR_FILTER = """
    vec_id IS NOT NULL AND exists(embedding, x -> x != 0)
    AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) != double('inf'))
"""
_RESULT_TYPE = pa.struct(
    [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]
)


@dataclass(frozen=True)
class ForestSettings:
    """LSH forest settings. `recall` is the minimum probability of finding each true neighbour; 1 means exact search."""

    trees: int = 128
    recall: float = 0.97
    shard_rows: int = 20_000
    block_queries: int = 20_000
    seed: int = 0


def find_nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 5,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Return each query's approximate top `k`: `query_id`, 1-based `rank`, `vec_id` and the exact cosine `score`.

    Both inputs have `vec_id` and `embedding`. Ties are broken by the smaller id. A query never matches its
    own id or a vector of a different dimension, and gets all other vectors if there are fewer than `k`. Rows
    are dropped if the id is null, or the vector is null, empty, zero or has a null or non-finite component.
    Rows are deduplicated by id, keeping the greatest vector. Other columns are ignored, and an
    empty input yields no rows.
    """
    if k < 1 or not 1 <= settings.trees <= 2 ** (64 - HASH_BITS):
        raise ValueError(
            f"k must be positive, and trees from 1 to {2 ** (64 - HASH_BITS)}."
        )
    vectors, shards = _assign_partitions(vectors, "shard", settings.shard_rows)
    queries, blocks = _assign_partitions(queries, "block", settings.block_queries)
    search = partial(
        _search_all_shards, vectors=vectors, shards=shards, blocks=blocks, k=k
    )
    unbounded_queries = queries.withColumn("floor", F.lit(-1.0))
    if shards == 1:
        return _ranked(search(unbounded_queries, settings), k)
    first_pass = materialize(
        _ranked(search(unbounded_queries, replace(settings, recall=0.0)), k)
    )
    lower_bounds = first_pass.where(F.col("rank") == k).selectExpr(
        "query_id AS vec_id", "score AS floor"
    )
    second_pass = search(
        queries.join(lower_bounds, "vec_id", "left").fillna({"floor": -1.0}), settings
    )
    return _ranked(second_pass.unionByName(first_pass.drop("rank")).distinct(), k)


def _search_all_shards(
    queries: DataFrame,
    settings: ForestSettings,
    vectors: DataFrame,
    shards: int,
    blocks: int,
    k: int,
) -> DataFrame:
    def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
        results = []
        if block.num_rows and shard.num_rows:
            forest = PrefixForest(*_as_matrix(shard), settings)
            for query_id, query, floor in zip(
                *_as_matrix(block), block["floor"].to_pylist(), strict=True
            ):
                ids, scores = forest.search(query, query_id, k, floor)
                results += [
                    (query_id, *neighbour)
                    for neighbour in zip(ids, scores, strict=True)
                ]
        return pa.Table.from_struct_array(pa.array(results, _RESULT_TYPE))

    ship_package(vectors.sparkSession)
    keys = ["shard", "block", "dimensions"]
    num_partitions = max(
        get_shuffle_partitions(vectors.sparkSession), min(shards * blocks, 2**20)
    )
    replicated_queries = queries.withColumn(
        "shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))
    )
    replicated_vectors = vectors.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    )
    cogrouped = (
        replicated_queries.repartition(num_partitions, *keys)
        .groupBy(*keys)
        .cogroup(replicated_vectors.repartition(num_partitions, *keys).groupBy(*keys))
    )
    return cogrouped.applyInArrow(
        search_shard, "query_id bigint, vec_id bigint, score double"
    )


def _ranked(candidates: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


class PrefixForest:
    """LSH forest for one shard. All trees share one sorted array, with each hash prefixed by its tree index."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, settings: ForestSettings):
        self._ids = ids
        self._vectors = vectors
        self._settings = settings
        self._norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
        self._units = (vectors / self._norms[:, None]).astype(np.float32)
        self._rough_error = (vectors.shape[1] + 2) * float(np.finfo(np.float32).eps)
        self._planes = np.random.default_rng(settings.seed).normal(
            size=(settings.trees, HASH_BITS, vectors.shape[1])
        )
        self._tree_numbers = np.arange(settings.trees, dtype=np.uint64) << np.uint64(
            HASH_BITS
        )
        hashes = np.empty((settings.trees, len(ids)), np.uint64)
        row_indices = np.empty(hashes.shape, np.int32)
        for tree, planes in enumerate(self._planes):
            tree_hashes = _pack_sign_bits(vectors @ planes.T) | self._tree_numbers[tree]
            row_indices[tree] = np.argsort(tree_hashes)
            hashes[tree] = tree_hashes[row_indices[tree]]
        self._strings = hashes.ravel()
        self._rows = row_indices.ravel()
        self.compared = 0

    def search(
        self, query: np.ndarray, query_id: int, k: int, floor: float = -1.0
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and cosine similarities of the top `k` found, nearest first, excluding scores below `floor`.

        Increments `compared` by the number of candidates scored.
        """
        hashes = _pack_sign_bits(self._planes @ query) | self._tree_numbers
        low = high = np.searchsorted(self._strings, hashes)
        seen = self._ids == query_id
        norm = np.sqrt(np.einsum("i,i->", query, query))
        ids = self._ids[:0]
        scores = np.empty(0)
        unit_query = (query / norm).astype(np.float32)
        depth = HASH_BITS + 1
        while (depth := min(depth - 1, self._longest_prefix(hashes, low, high))) >= 0:
            if (
                depth < HASH_BITS
                and self._chance_to_miss(floor, depth + 1) < 1 - self._settings.recall
            ):
                break
            if np.count_nonzero(seen) < _FEW_CANDIDATES:
                depth = max(depth - _SPARSE_LEVELS, 0)
            suffix_mask = np.uint64(2 ** (HASH_BITS - depth) - 1)
            next_low = np.searchsorted(self._strings, hashes & ~suffix_mask)
            next_high = np.searchsorted(
                self._strings, hashes | suffix_mask, side="right"
            )
            matched = np.zeros_like(seen)
            matched[
                self._rows[
                    concat_ranges(
                        np.concatenate([next_low, high]),
                        np.concatenate([low, next_high]),
                    )
                ]
            ] = True
            candidates = np.flatnonzero(matched & ~seen)
            low, high, seen[candidates] = next_low, next_high, True
            self.compared += len(candidates)
            candidates = candidates[
                self._rough_cosines(candidates, unit_query) >= floor - self._rough_error
            ]
            # Unlike a matrix product, einsum sums every row in the same order, so equal vectors get identical scores.
            cosines = np.einsum("ij,j->i", self._vectors[candidates], query) / (
                self._norms[candidates] * norm
            )
            keep_mask = np.maximum(cosines, -1.0) >= floor
            ids = np.concatenate([ids, self._ids[candidates[keep_mask]]])
            scores = np.concatenate([scores, cosines[keep_mask]])
            top_k = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[top_k], scores[top_k]
            floor = scores[-1] if len(scores) == k else floor
        return ids, scores

    def _rough_cosines(self, rows: np.ndarray, unit_query: np.ndarray) -> np.ndarray:
        """Compute float32 cosine similarities in cache-sized batches, to prune most candidates cheaply."""
        batch_size = _VALUES_PER_BATCH // len(unit_query) + 1
        batch_scores = [
            self._units.take(rows[i : i + batch_size], axis=0) @ unit_query
            for i in range(0, len(rows) + 1, batch_size)
        ]
        return np.concatenate(batch_scores)

    def _longest_prefix(
        self, hashes: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> int:
        """Return the prefix length of the best unvisited match, which in a sorted array borders the visited range."""
        adjacent_hashes = self._strings.take([low - 1, high], mode="clip")
        return HASH_BITS - int((adjacent_hashes ^ hashes).min()).bit_length()

    def _chance_to_miss(self, cosine: float, depth: int) -> float:
        collision_probability = 1 - acos(max(-1.0, min(1.0, cosine))) / pi
        return (1 - collision_probability**depth) ** self._settings.trees


def _pack_sign_bits(projections: np.ndarray) -> np.ndarray:
    packed = np.zeros((len(projections), 8), np.uint8)
    packed[:, : HASH_BITS // 8] = np.packbits(projections > 0, axis=1)
    return packed.view("<u8").ravel()


def _assign_partitions(
    df: DataFrame, partition_col: str, target_rows: int
) -> tuple[DataFrame, int]:
    """Assign valid, deduplicated rows to partitions of about `target_rows`; return them and the partition count."""
    valid = df.selectExpr("bigint(vec_id) AS vec_id", "embedding").where(
        _VALID_VECTOR_FILTER
    )
    deduplicated, metrics = materialize_with_metrics(
        valid.groupBy("vec_id").agg(*aliased_exprs(embedding="max(embedding)")),
        n="count(*)",
    )
    num_partitions = max(1, ceil(metrics["n"] / target_rows))
    key_exprs = {
        partition_col: f"int(pmod(xxhash64(vec_id), {num_partitions}))",
        "dimensions": "size(embedding)",
    }
    return deduplicated.select("*", *aliased_exprs(**key_exprs)), num_partitions


def _as_matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return ids and vectors as arrays. Power-of-two scaling preserves cosines and avoids overflow when squaring."""
    vectors = (
        table["embedding"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(table.num_rows, -1)
    )
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    return table["vec_id"].to_numpy(), np.ldexp(vectors, -exponents)
