"""Test corpora, helpers and pure-Python reference implementations of the corpus operators."""

import re
import string
from collections.abc import Iterable, Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from tests.support import read_rows
from touchline.llm.queries import PACKING_TOKENIZER_FILE
from touchline.llm.vocabularies import vocabulary_path
from touchline.sources.tables import create_small_dataframe

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "score",
    "spans",
    "fingerprint",
    "words",
    "digest",
    "licence",
    "ids",
    "mentions",
    "label",
    "payload",
    "content",
    "salt",
    "_salt",
    "shard",
    "rank",
    "document",
    "n_tokens",
)
EDGE_CASE_DOCUMENTS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, "one"),
    (5, "The same words, twice."),
    (5, "The same words, twice."),
    (5, "Another text under a used id"),
    (None, "A text without any id"),
    (None, None),
    (6, "Ünïcödé 文字 😀   İß ΟΔΟΣ. \x00 it's"),
    (7, " ".join(f"w{number % 1009}" for number in range(120_000))),
]

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def create_documents_df(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    return create_small_dataframe(spark, rows, "doc_id bigint, text string").coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit(f"extra {name}") for name in CONFLICTING_COLUMN_NAMES}
    )


def read_sample_documents(folder: str) -> list[tuple[int, str]]:
    return [(row["doc_id"], row["text"]) for row in read_rows(folder, "documents")]


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def encode_texts(texts: Iterable[str | None]) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(vocabulary_path(PACKING_TOKENIZER_FILE))
    tokenizer.encode_special_tokens = True
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


def reference_simhash(text: str | None, shingle_size: int = 3) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWERCASE_TABLE)
    )
    shingles = (
        [
            " ".join(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, 1))
        ]
        if words
        else []
    )
    bit_columns = zip(
        *(f"{xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles),
        strict=True,
    )
    return int(
        "0"
        + "".join(
            "01"[2 * column.count("1") > len(shingles)] for column in bit_columns
        ),
        2,
    )


def reference_fingerprint_groups(
    fingerprints: Iterable[int], radius: int
) -> dict[int, frozenset[int]]:
    """Map each fingerprint to its connected component, using brute-force pairwise Hamming distances."""
    groups = {fingerprint: frozenset([fingerprint]) for fingerprint in fingerprints}
    for left, right in combinations(list(groups), 2):
        if ((left ^ right) % 2**64).bit_count() <= radius and right not in groups[left]:
            merged = groups[left] | groups[right]
            groups |= dict.fromkeys(merged, merged)
    return groups


def reference_contamination(
    docs: Iterable[tuple], items: Iterable[tuple], window: int = 10
) -> list[tuple]:
    """Return each document's id, word count, matched word positions and matched benchmark item ids."""

    def tokenize(text: str | None) -> tuple[str, ...]:
        return tuple(
            re.findall(
                r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
                (text or "").translate(_ASCII_LOWERCASE_TABLE),
            )
        )

    item_ids_by_window: dict[tuple, set] = {}
    for item_id, text in items:
        words = tokenize(text)
        for i in range(max(len(words) - window + 1, 1) if words else 0):
            item_ids_by_window.setdefault(words[i : i + window], set()).update(
                [] if item_id is None else [str(item_id)]
            )
    results = []
    window_lengths = set(map(len, item_ids_by_window))
    for doc_id, text in docs:
        words = tokenize(text)
        hit_positions = set()
        matched_item_ids = set()
        for length in window_lengths:
            for i in range(len(words) - length + 1):
                if words[i : i + length] in item_ids_by_window:
                    hit_positions.update(range(i, i + length))
                    matched_item_ids |= item_ids_by_window[words[i : i + length]]
        results.append(
            (doc_id, len(words), sorted(hit_positions), sorted(matched_item_ids))
        )
    return results
