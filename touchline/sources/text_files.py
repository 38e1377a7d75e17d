"""Convert between directories of text files and DataFrames with one row per line.

The columns are `line_id` (global order across files), `file_name`, `line_no` and `line_text`. LF is the
only line separator; a preceding CR stays in the text. The original bytes are preserved, even if they
are not valid UTF-8.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.functions.columns import aliased_exprs
from touchline.plans.lineage import materialize_lookup, materialize
from touchline.sources.files import Folder, plain_path
from touchline.sources.store import NO_SUCCESS_FILE
from touchline.sources.tables import create_small_dataframe

# Added to the chunk numbers in directory names so they have a fixed width and sort lexicographically.
_CHUNK_NUMBER_BASE = 10**18

# Layout of a restored directory: the file chunks, and a table mapping each chunk to its source file and lines.
_CHUNKS_DIR = "pieces"
_CHUNK_ORIGINS_FILE = "origins-of-pieces.parquet"


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read all files under a directory as numbered lines, with files ordered by path.

    Large files are read in parallel blocks. Line counts, one row per block, provide the offsets that
    convert positions within a block to line numbers. Lines restored by `write_csv_files` keep their
    archived file name and line number.
    """
    return read_folder(spark, folder)[0]


def read_folder(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Return the `read_lines` result, plus the `file_name` and `reason` for each file that yields no lines.

    The reason is 'empty_file', or 'hidden_file' if Spark skips the file: writers mark incomplete files with
    a `_` or `.` prefix.
    """
    is_restored = Folder(spark, folder).has(_CHUNK_ORIGINS_FILE)
    root = f"{folder}/{_CHUNKS_DIR}" if is_restored else folder
    raw_lines = spark.read.text(root, lineSep="\n", recursiveFileLookup=True)
    lines = materialize(
        raw_lines.selectExpr(
            "url_decode(replace(_metadata.file_path, '+', '%2B')) AS file_name",
            "_metadata.file_block_start AS block",
            "monotonically_increasing_id() AS serial",
            "value AS line_text",
        )
    )
    blocks = lines.groupBy("file_name", "block").agg(
        *aliased_exprs(size="count(*)", last="max(serial)")
    )
    global_offset = F.sum("size").over(Window.orderBy("file_name", "block")) - F.col(
        "last"
    )
    file_offset = F.sum("size").over(
        Window.partitionBy("file_name").orderBy("block")
    ) - F.col("last")
    offsets = materialize_lookup(
        blocks.withColumns({"in_folder": global_offset, "in_file": file_offset})
    )
    numbered = lines.join(offsets, ["file_name", "block"]).selectExpr(
        "serial + in_folder AS line_id",
        "file_name",
        "serial + in_file AS line_no",
        "line_text",
    )
    input_files = set(map(plain_path, raw_lines.inputFiles()))
    files = [(file, "empty_file") for file in input_files]
    files += [
        (file, "hidden_file")
        for file in Folder(spark, root).files_other_than(input_files)
    ]
    skipped_files = create_small_dataframe(
        spark, files, "file_name string, reason string"
    ).join(offsets, "file_name", "left_anti")
    return (
        _restore_line_metadata(
            numbered, spark.read.parquet(f"{folder}/{_CHUNK_ORIGINS_FILE}")
        )
        if is_restored
        else numbered
    ), skipped_files


def get_first_lines(lines: DataFrame) -> DataFrame:
    """Return each file's `first_line`, `first_line_no` and line count (`lines`).

    Line numbers are aggregated without the text, which is then read only for candidate first lines.
    """
    file_stats = lines.groupBy("file_name").agg(
        *aliased_exprs(first_line_no="min(line_no)", lines="count(*)")
    )
    candidates = lines.where(
        F.col("line_no") <= file_stats.selectExpr("max(first_line_no)").scalar()
    )
    return file_stats.join(
        candidates.groupBy("file_name").agg(
            *aliased_exprs(first_line="min_by(line_text, line_no)")
        ),
        "file_name",
    )


def write_csv_files(lines: DataFrame, folder: str) -> None:
    """Restore archived CSV lines to files in a new directory, with paths that sort in `line_id` order.

    Large files are split into chunks of consecutive lines so that no single task writes the whole file.
    Each chunk starts with the file's header.
    """
    range_window = Window.partitionBy("range").orderBy("serial")
    is_consecutive = (
        F.lag(F.expr("(file_name, line_no + 1)"))
        .over(range_window)
        .eqNullSafe(F.expr("(file_name, line_no + 0)"))
    )
    chunks = materialize(
        lines.join(materialize_lookup(get_first_lines(lines)), "file_name")
        .repartitionByRange("line_id")
        .sortWithinPartitions("line_id")
        .select(
            "*",
            *aliased_exprs(
                range="spark_partition_id()", serial="monotonically_increasing_id()"
            ),
        )
        .withColumn("opens_piece", ~is_consecutive)
        .withColumn(
            "piece",
            F.expr(f"max(IF(opens_piece, serial + {_CHUNK_NUMBER_BASE}, NULL))").over(
                range_window
            ),
        )
        .withColumn("first_line", F.expr("IF(opens_piece, first_line, NULL)"))
    )
    header_and_line = "array(first_line, IF(line_no > first_line_no, line_text, NULL))"
    (
        chunks.selectExpr(
            "piece", "serial", f"posexplode({header_and_line}) AS (slot, text)"
        )
        .where("text IS NOT NULL")
        .repartition("piece")
        .sortWithinPartitions("piece", "serial", "slot")
        .select("piece", "text")
        .write.options(**NO_SUCCESS_FILE)
        .partitionBy("piece")
        .text(f"{folder}/{_CHUNKS_DIR}", lineSep="\n")
    )
    second_line_expr = "greatest(line_no, first_line_no + 1) AS second_line_no"
    origins = chunks.where("opens_piece").selectExpr(
        "piece", "file_name", "first_line_no", second_line_expr
    )
    materialize(origins, f"{folder}/{_CHUNK_ORIGINS_FILE}")


def _restore_line_metadata(lines: DataFrame, origins: DataFrame) -> DataFrame:
    chunk_id_expr = (
        r"bigint(regexp_extract(file_name, r'/piece=(\d+)/[^/]*$', 1)) AS piece"
    )
    line_no_expr = (
        "IF(line_no = 1, first_line_no, second_line_no + line_no - 2) AS line_no"
    )
    chunk_lines = lines.selectExpr("* EXCEPT (file_name)", chunk_id_expr)
    return chunk_lines.join(materialize_lookup(origins), "piece").selectExpr(
        "line_id", "file_name", line_no_expr, "line_text"
    )
