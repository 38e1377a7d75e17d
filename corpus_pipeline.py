"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` also contains `labels` and `benchmark`. All but
the last preserve the input columns, including extra columns of any name. Null text is treated as empty
and stays null, texts are never truncated, rows with a null or duplicate id are evaluated on their own
text, and empty input produces empty output.

    python corpus_pipeline.py TABLES_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm import decontamination, packing, queries, secret_scan, simhash
from touchline.llm.joins import anti_join
from touchline.llm.vocabularies import vocabulary_path
from touchline.plans.lineage import materialize
from touchline.session import build_session


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that score at or above the quality threshold. If none is labelled, keep them all."""
    model = queries.train_corpus_quality_model(spark, docs, sf_dir)
    return (
        docs.where(model.score("text") >= queries.QUALITY_THRESHOLD)
        if model.examples
        else docs
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash group, keeping the row with the smallest id.

    Null ids sort last and ties are broken by text hash. Among rows equal in both, an arbitrary one is kept.
    """
    groups = simhash.find_near_duplicate_groups(
        docs.select("doc_id", "text", _row_identity().alias("row")), carried=["row"]
    )
    retained_keys = (
        groups.groupBy("group_key").agg(F.min("row").alias("row")).select("row.*")
    )
    keyed_docs = docs.select(
        _row_identity().alias("row"), F.struct("*").alias("document")
    ).select("row.*", "document")
    # Top-level key columns and an inner join let the deduplication and the join share one shuffle of the texts.
    return (
        keyed_docs.dropDuplicates(retained_keys.columns)
        .join(retained_keys, retained_keys.columns)
        .select("document.*")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain any word window (n-gram) of a benchmark item."""
    benchmark = queries.read_corpus_table(spark, sf_dir, "benchmark")
    contamination = decontamination.find_contamination(
        docs.select(_row_identity().alias("doc_id"), "text"), benchmark
    )
    contaminated_keys = contamination.where("n_hit > 0").selectExpr("doc_id AS row")
    keyed_docs = docs.select(
        _row_identity().alias("row"), F.struct("*").alias("document")
    )
    return anti_join(keyed_docs, contaminated_keys, "row").select("document.*")


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and update `n_chars` where the text changes."""
    redacted_text = secret_scan.redaction(
        "text", vocabulary_path(queries.SECRET_SCAN_RANKS_FILE)
    )
    updates = {"text": redacted_text, "n_chars": F.length(redacted_text)}
    return docs.withColumns(
        {
            name: F.coalesce(expr, name)
            for name, expr in updates.items()
            if name in docs.columns
        }
    )


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token `ids` and its position in a 1024-token sequence."""
    sequences = packing.pack_sequences(
        docs, vocabulary_path(queries.PACKING_TOKENIZER_FILE)
    )
    return packing.explode_sequence_pieces(sequences).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


PIPELINE_STAGES = [
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("secret_scan", redact_secrets),
    ("packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the `documents` table in `sf_dir`, materializing each stage's output as Parquet."""
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    for _, stage in PIPELINE_STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _row_identity() -> Column:
    """Build a composite key that distinguishes rows with null or duplicate ids. It sorts by id, nulls last."""
    return F.expr(
        "struct(doc_id IS NULL AS has_no_id, coalesce(doc_id, 0) AS id, xxhash64(text) AS text_hash)"
    )


def main() -> None:
    parser = argparse.ArgumentParser(description="Prepare a corpus for training.")
    parser.add_argument(
        "tables",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
