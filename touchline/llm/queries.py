"""Queries that run each corpus operator on its full input table in a data directory, with production settings."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.columns import aliased_exprs
from touchline.llm import (
    decontamination,
    neighbours,
    packing,
    quality,
    secret_scan,
    simhash,
    web_archives,
)
from touchline.llm.licence_catalogue import load_bundled_licences
from touchline.llm.licences import scan_licences
from touchline.llm.surrogates import replace_personal_data
from touchline.llm.token_counts import count_tokens
from touchline.llm.vocabularies import vocabulary_path
from touchline.plans.lineage import scratch_path
from touchline.sources.tables import table_path

PACKING_TOKENIZER_FILE = "byte_bpe_50k.json"
SECRET_SCAN_RANKS_FILE = "byte_bpe_50k.tiktoken"
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"

QUALITY_THRESHOLD = 0.7
HOLDOUT_FILTER = "coalesce(crc32(CAST(doc_id AS string)) % 4 = 2, false)"

# Pages have no capture timestamp; a fixed one keeps their archive records deterministic across runs.
CAPTURED_AT = datetime(2025, 1, 1, tzinfo=UTC)

# Spark config that holds the pseudonymization secret. The default is public and only suitable for sample data.
SURROGATE_KEY_SETTING = "spark.touchline.surrogates.secret"
SAMPLE_SURROGATE_KEY = "sample-data-only"


def read_corpus_table(spark: SparkSession, sf_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table, such as `documents`, from `sf_dir`."""
    return spark.read.parquet(table_path(sf_dir, table_name))


def train_corpus_quality_model(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> quality.QualityModel:
    """Train a classifier on the quality labels in `sf_dir`, excluding the 25% held out for evaluation."""
    labels = read_corpus_table(spark, sf_dir, "labels").selectExpr(
        "doc_id", "quality AS label"
    )
    return quality.train_quality_model(docs, labels.where(f"NOT {HOLDOUT_FILTER}"))


def archive_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all pages, storing duplicates as revisit records, then read each page's metadata from the ZIP files."""
    pages = read_corpus_table(spark, sf_dir, "pages")
    archives = web_archives.write_archives(
        pages, scratch_path(spark, "archives"), CAPTURED_AT
    )
    records = web_archives.read_records(web_archives.read_index_entries(archives))
    metadata = records.withColumn(
        "payload_bytes", F.length("payload").cast("bigint")
    ).drop("payload", "captured_at")
    resolved = web_archives.resolve_revisits(
        metadata, ["payload_bytes", "payload_digest"]
    )
    return resolved.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url",
        "error",
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    scores = quality.score_quality(
        docs, train_corpus_quality_model(spark, docs, sf_dir)
    )
    prediction_expr = f"int(score >= {QUALITY_THRESHOLD}) AS predicted"
    return scores.selectExpr(
        "doc_id", f"{HOLDOUT_FILTER} AS held_out", "score", prediction_expr
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack documents into 1024-token sequences and return each piece's position and token id checksum."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    pieces = packing.explode_sequence_pieces(
        packing.pack_sequences(docs, vocabulary_path(PACKING_TOKENIZER_FILE))
    )
    return pieces.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def document_licences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's normalised text digest, full-text licence match and licence notices."""
    return scan_licences(
        read_corpus_table(spark, sf_dir, "documents"), load_bundled_licences(spark)
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the words in each document covered by benchmark 10-grams, and summarise the matching items."""
    docs, benchmark = (
        read_corpus_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    summary_cols = aliased_exprs(
        n_items="bigint(size(item_ids))",
        items_sha256="sha2(array_join(item_ids, ','), 256)",
        contaminated="n_hit > 0",
    )
    return decontamination.find_contamination(docs, benchmark).select(
        "doc_id", "n_words", "n_hit", *summary_cols
    )


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the five nearest neighbours in the full table for each embedding whose id is divisible by 50."""
    vectors = read_corpus_table(spark, sf_dir, "embeddings")
    return neighbours.find_nearest_neighbours(
        vectors.where("vec_id % 50 = 0"), vectors, k=5
    )


def pseudonymized_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replace each document's PII with surrogates, returning the text, replacement count and spans."""
    key = spark.conf.get(SURROGATE_KEY_SETTING, SAMPLE_SURROGATE_KEY).encode()
    pseudonymized = replace_personal_data(
        read_corpus_table(spark, sf_dir, "documents"), key
    )
    return pseudonymized.select(
        "doc_id",
        "text",
        *aliased_exprs(n_replaced="bigint(size(spans))", spans=_listed("spans")),
    )


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scan each document for secrets, returning counts and a digest of pattern matches, plus all detected spans."""
    findings = secret_scan.find_secrets(
        read_corpus_table(spark, sf_dir, "documents"),
        vocabulary_path(SECRET_SCAN_RANKS_FILE),
    )
    kinds = secret_scan.PATTERN_KINDS
    count_exprs = {
        f"n_{kind}": f"bigint(size(filter(spans, span -> span.kind = '{kind}')))"
        for kind in kinds
    }
    pattern_spans_expr = _listed(f"filter(spans, span -> span.kind IN {kinds})")
    return findings.select(
        "doc_id",
        *aliased_exprs(
            **count_exprs,
            base_sha256=f"sha2({pattern_spans_expr}, 256)",
            spans=_listed("spans"),
        ),
    )


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the token count and score of each document's best unigram segmentation."""
    return count_tokens(
        read_corpus_table(spark, sf_dir, "documents"),
        vocabulary_path(SENTENCEPIECE_MODEL_FILE),
    )


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its connected component (Hamming distance <= 2)."""
    groups = simhash.find_near_duplicate_groups(
        read_corpus_table(spark, sf_dir, "documents")
    )
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def _listed(spans_expr: str) -> str:
    """Build a SQL expression that formats spans as comma-separated `kind:start:end` entries."""
    return f"array_join(transform({spans_expr}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"
