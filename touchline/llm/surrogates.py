"""Pseudonymization of personal data with keyed surrogates that preserve readability and referential integrity.

Mentions are detected in a single pass. A surrogate candidate is then generated for each distinct entity
and checked against the other candidates and all original values in the corpus. Collisions are retried.
Only documents with mentions are shuffled for the join with their surrogates.
"""

from collections.abc import Iterator
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.errors import NotConvergedError
from touchline.functions.columns import aliased_exprs
from touchline.llm.joins import salted_lookup_join
from touchline.llm.personal_data import find_mentions
from touchline.llm.surrogate_values import (
    generate_surrogate_candidate,
    match_original_format,
)
from touchline.llm.tasks import map_partitions, map_text_batches, iter_rows
from touchline.plans.lineage import materialize, materialize_with_metrics
from touchline.plans.shaping import repartition_if_small

MAX_ATTEMPTS = 60

_MENTIONS_TYPE = "array<struct<start: int, end: int, kind: string, value: string>>"
_CANDIDATE_SCHEMA = "kind string, value string, surrogate string"
_SPANS_TYPE = "array<struct<kind: string, start: int, end: int>>"


def replace_personal_data(docs: DataFrame, key: bytes) -> DataFrame:
    """Return `doc_id`, the pseudonymized `text` and the surrogate `spans` within it for each input row.

    Replaces email and IP addresses; phone, card, bank account and social security numbers; and names
    that start with a title or a known given name. Surrogates preserve type, script, case, separators,
    name gender and checksum validity. Each entity maps to one surrogate across the corpus regardless of
    formatting, and distinct entities get distinct surrogates. Keep `key` secret, as anyone who has it can
    verify guessed values. Scratch tables retain the original values until the application ends.

    Text without mentions, including null or empty text, is returned unchanged. Long text is not truncated.
    Null and duplicate ids are preserved, other columns are ignored, and empty input produces empty output.
    """
    if not key:
        raise ValueError("The key must not be empty.")
    mentions_col = map_text_batches("text", _find_batch_mentions, _MENTIONS_TYPE).alias(
        "mentions"
    )
    scanned_docs = repartition_if_small(docs.select("doc_id", "text")).select(
        "*", mentions_col
    )
    indexed_docs = materialize(
        scanned_docs.withColumn(
            "row", F.expr("IF(size(mentions) > 0, monotonically_increasing_id(), NULL)")
        )
    )
    docs_with_mentions = indexed_docs.where("row IS NOT NULL")

    mentions = docs_with_mentions.selectExpr("row", "inline(mentions)")
    replacements = salted_lookup_join(
        mentions, assign_surrogates(mentions, key), ["kind", "value"], "row"
    )
    edits = replacements.groupBy("row").agg(
        *aliased_exprs(
            edits="sort_array(collect_list(struct(start, end, kind, surrogate)))"
        )
    )
    docs_with_edits = docs_with_mentions.join(edits, "row").select(
        "doc_id", F.make_valid_utf8("text"), "edits"
    )
    output_schema = f"doc_id {indexed_docs.schema['doc_id'].dataType.simpleString()}, text string, spans {_SPANS_TYPE}"
    rewritten_docs = map_partitions(
        docs_with_edits, _apply_surrogates, output_schema, lambda row: len(row[1])
    )
    unchanged_docs = indexed_docs.where("row IS NULL").selectExpr(
        "doc_id", "text", f"CAST(array() AS {_SPANS_TYPE}) AS spans"
    )
    return unchanged_docs.unionByName(rewritten_docs)


def assign_surrogates(
    entities: DataFrame, key: bytes, max_attempts: int = MAX_ATTEMPTS
) -> DataFrame:
    """Assign one `surrogate` to each distinct (`kind`, `value`) pair.

    Within a kind, a surrogate never collides with another surrogate or an original value. If entities
    generate the same candidate in one attempt, it is assigned to the lowest value. Given names are the
    only exception: they are permuted within their list, so they are unique but may match an original value.
    """
    distinct_entities = materialize(entities.select("kind", "value").distinct())
    reserved_values = distinct_entities.where("kind != 'given_name'").withColumnRenamed(
        "value", "surrogate"
    )
    pending, assignments = distinct_entities, []
    for attempt in range(max_attempts):
        candidates = map_partitions(
            pending, partial(_generate_candidates, key, attempt), _CANDIDATE_SCHEMA
        )
        flagged_candidates = candidates.join(
            reserved_values.withColumn("is_taken", F.lit(True)),
            ["kind", "surrogate"],
            "left",
        )
        is_accepted_expr = "is_taken IS NULL AND row_number() OVER (PARTITION BY kind, surrogate ORDER BY value) = 1 AS won"
        attempt_results, metrics = materialize_with_metrics(
            flagged_candidates.selectExpr(*candidates.columns, is_accepted_expr),
            lost="count_if(NOT won)",
        )
        assignments.append(attempt_results.where("won").drop("won"))
        if not metrics["lost"]:
            return reduce(DataFrame.unionByName, assignments)
        reserved_values = reserved_values.unionByName(assignments[-1].drop("value"))
        pending = attempt_results.where("NOT won").select("kind", "value")
    raise NotConvergedError(
        f"Some entities found no free surrogate in {max_attempts} attempts."
    )


def _find_batch_mentions(texts: pa.Array) -> Iterator[list]:
    return map(find_mentions, texts.to_pylist())


def _generate_candidates(
    key: bytes, attempt: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    return (
        (kind, value, generate_surrogate_candidate(key, kind, value, attempt))
        for kind, value in iter_rows(batches)
    )


def _apply_surrogates(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for doc_id, text, edits in iter_rows(batches):
        segments = []
        spans = []
        cursor = 0
        offset_delta = 0
        for start, end, kind, surrogate in map(dict.values, edits):
            replacement = match_original_format(kind, text[start:end], surrogate)
            segments += [text[cursor:start], replacement]
            spans.append(
                (kind, start + offset_delta, start + offset_delta + len(replacement))
            )
            cursor = end
            offset_delta = offset_delta + len(replacement) - (end - start)
        yield doc_id, "".join(segments) + text[cursor:], spans
