"""Benchmark contamination detection for training documents, using winnowing and only built-in functions.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) selects the minimum k-gram hash in each sliding window.
Identical windows select the same k-gram, so there are no false negatives even though only a fraction of
the k-grams are looked up. Each hit is extended to the surrounding windows for which the benchmark selects
that k-gram, and those are verified by exact match. A phrase shared by many documents and many items
therefore produces a few rows per occurrence rather than one row per document-item pair.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.columns import aliased_exprs
from touchline.llm.joins import sparse_lookup_join
from touchline.llm.tasks import select_id_and_text, sanitise_text
from touchline.plans.lineage import materialize, materialize_with_metrics

# A word is a sequence of ASCII letters, ASCII digits and any non-ASCII characters.
_WORDS_SQL = r"regexp_extract_all(text, r'[0-9A-Za-z\x{80}-\x{10FFFF}]+', 0)"
# Merge intervals: with starts and ends sorted separately, a gap occurs wherever a start exceeds the previous end.
_MERGED_SPANS_SQL = """
    zip_with(filter(starts, (start, i) -> coalesce(start > get(ends, i - 1), true)),
             filter(ends, (end, i) -> coalesce(get(starts, i + 1) > end, true)),
             (start, end) -> named_struct('start', start, 'end', end))
"""


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window_size: int = 10, gram: int = 5
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_hit` and the matched `spans` and `item_ids` for each row of `docs`.

    A window is `window_size` consecutive words of a benchmark item (`item_id`, `text`), or all words of a
    shorter item. Matching is case-insensitive for A-Z only. Every document word inside an occurrence of a
    window counts as a hit; spans are the maximal runs of such words, zero-based and end-exclusive. Item IDs
    are distinct, sorted strings. The k-gram size `gram` affects performance but not the result.

    Null or empty text has no words, and long texts are not truncated. Ties for the minimum hash go to the
    leftmost k-gram. Documents with null or duplicate IDs are evaluated per row, and the ID may have any type.
    Items that share an ID count as one, and an item with a null ID produces hits but is not listed. Other
    columns are ignored. Empty `docs` returns no rows, and an empty benchmark produces no hits.

    Texts are read once and never shuffled. The benchmark is broadcast if its measured size allows. Otherwise,
    only the words around candidate hits are shuffled, salted so that common passages do not cause skew.
    """
    if not 1 <= gram <= window_size:
        raise ValueError("gram must be from 1 to window.")
    windows, metrics = materialize_with_metrics(
        _build_benchmark_windows(benchmark, window_size), shortest="min(length)"
    )
    # Items shorter than a window are looked up by a prefix as long as the shortest item.
    min_length = metrics["shortest"] or window_size
    benchmark_words = windows.selectExpr(
        "length",
        "split(phrase, ' ') AS words",
        f"IF(length = {window_size}, {window_size}, {min_length}) AS span",
    )
    benchmark_grams = _winnow(benchmark_words, gram).where("window_start = 0")
    fingerprints = benchmark_grams.groupBy("fingerprint").agg(
        *aliased_exprs(reaches="collect_set(struct(place AS back, length))")
    )

    doc_words = select_id_and_text(docs).selectExpr(
        "monotonically_increasing_id() AS row", "doc_id", f"{_WORDS_SQL} AS words"
    )
    doc_grams = _winnow(
        doc_words.withColumn(
            "span", F.explode(F.lit(sorted({min_length, window_size})))
        ),
        gram,
    )
    hits = _extend_hits(doc_grams, fingerprints, windows, window_size)
    # The generated row IDs could change on a task retry, so materialize this small result to keep them stable.
    return _aggregate_hits_by_document(materialize(hits))


def _build_benchmark_windows(benchmark: DataFrame, window_size: int) -> DataFrame:
    """Return each distinct window as a `phrase`, with its `length` in words and its `item_ids`."""
    items = benchmark.select(
        F.col("item_id").cast("string"), sanitise_text("text").alias("text")
    )
    item_words = items.selectExpr("item_id", f"{_WORDS_SQL} AS words").where(
        "size(words) > 0"
    )
    windows_sql = f"transform(sequence(1, greatest(size(words) - {window_size} + 1, 1)), i -> slice(words, i, {window_size}))"
    return (
        item_words.selectExpr("item_id", f"explode({windows_sql}) AS words")
        .groupBy(
            *aliased_exprs(phrase=_normalised_phrase_sql("words"), length="size(words)")
        )
        .agg(*aliased_exprs(item_ids="collect_set(item_id)"))
    )


def _winnow(texts: DataFrame, gram: int) -> DataFrame:
    """Return the `fingerprint` and position (`place`) of each k-gram selected by a window of `span` words.

    `window_start` identifies the first window that selects it. A text with no full window yields one row of nulls.
    Hashing is fully case-insensitive, which is faster than lowercasing just A-Z and can only add candidates.
    """
    hashed = texts.select(
        "*",
        *aliased_exprs(
            k=f"least({gram}, span)", hashes="transform(words, w -> xxhash64(lower(w)))"
        ),
    )
    grams_sql = "transform(sequence(1, size(hashes) - k + 1), i -> xxhash64(slice(hashes, i, k)))"
    windows = hashed.select(
        "*", *aliased_exprs(grams=f"IF(size(hashes) >= span, {grams_sql}, NULL)")
    ).select(
        "*",
        *aliased_exprs(
            window_start="explode_outer(IF(grams IS NULL, NULL, sequence(0, size(words) - span)))"
        ),
    )
    window_minima = (
        windows.select(
            "*", *aliased_exprs(run="slice(grams, window_start + 1, span - k + 1)")
        )
        .select("*", *aliased_exprs(fingerprint="array_min(run)"))
        .select(
            "*",
            *aliased_exprs(
                place="window_start + int(array_position(run, fingerprint)) - 1"
            ),
        )
    )
    # The selection changes when the previous minimum leaves the window or the incoming k-gram has a lower hash.
    is_new = "coalesce(get(grams, window_start - 1) <= fingerprint, true) OR place = window_start + span - k"
    return window_minima.where(is_new).select(
        *texts.columns, "window_start", "fingerprint", "place"
    )


def _extend_hits(
    doc_grams: DataFrame, fingerprints: DataFrame, windows: DataFrame, window_size: int
) -> DataFrame:
    """Extend fingerprint hits to exact window matches. Keep each document's first row so no document is dropped."""
    contexts = doc_grams.select(
        "row",
        "doc_id",
        "place",
        "fingerprint",
        *aliased_exprs(
            n_words="size(words)",
            is_first="coalesce(window_start, 0) = 0",
            context_start=f"greatest(place - {window_size}, 0)",
            context=f"slice(words, greatest(place - {window_size}, 0) + 1, {2 * window_size})",
        ),
    )
    candidates = sparse_lookup_join(
        contexts, fingerprints, "fingerprint", "row", "place", also="is_first"
    )
    extended = candidates.withColumn("reach", F.explode_outer("reaches")).withColumn(
        "start", F.expr("place - reach.back")
    )
    phrase_sql = _normalised_phrase_sql(
        "slice(context, start - context_start + 1, reach.length)"
    )
    phrases = extended.withColumn(
        "phrase", F.expr(f"IF(start >= 0, {phrase_sql}, NULL)")
    ).drop("context", "reaches")
    hits = sparse_lookup_join(
        phrases, windows, "phrase", "row", "start", also="is_first"
    )
    return hits.select("row", "doc_id", "n_words", "start", "length", "item_ids")


def _aggregate_hits_by_document(hits: DataFrame) -> DataFrame:
    hits_by_doc = hits.groupBy("row", "doc_id", "n_words").agg(
        *aliased_exprs(
            starts="sort_array(collect_list(start) FILTER (WHERE length IS NOT NULL))",
            ends="sort_array(collect_list(start + length))",
            item_ids="sort_array(array_distinct(flatten(collect_set(item_ids))))",
        )
    )
    return hits_by_doc.withColumn("spans", F.expr(_MERGED_SPANS_SQL)).select(
        "doc_id",
        *aliased_exprs(
            n_words="bigint(n_words)",
            n_hit="aggregate(spans, 0L, (hit, span) -> hit + span.end - span.start)",
        ),
        "spans",
        "item_ids",
    )


def _normalised_phrase_sql(words_sql: str) -> str:
    return f"translate(array_join({words_sql}, ' '), '{ascii_uppercase}', '{ascii_lowercase}')"
