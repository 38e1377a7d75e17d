"""CSV loading with a line-level audit trail, so no match is silently dropped."""

from datetime import date

from pyspark.sql import DataFrame

from touchline.feed import csv_records, quarantine
from touchline.plans.lineage import materialize_lookup
from touchline.schema import FACTS, MATCH_NATURAL_KEY
from touchline.sources.store import TableStore
from touchline.sources.tables import Star
from touchline.sources.text_files import get_first_lines, read_folder
from touchline.warehouse import facts, lifecycle
from touchline.warehouse.loading import load_feed, screen_files

_OUTCOME_SQL = """
    CASE WHEN is_refused THEN 'refused_file' WHEN fault = 'not_utf8' THEN 'not_utf8'
         WHEN is_empty THEN 'empty' WHEN fault IS NOT NULL THEN 'malformed'
         WHEN is_rejected THEN 'rejected' WHEN match_date IS NULL THEN 'repeat' ELSE 'inserted' END AS outcome
"""


def load_and_audit_lines(
    store: TableStore, csv_dir: str, fixes: DataFrame, as_of: date
) -> DataFrame:
    """Load a directory of CSV files and return the `outcome` of every line after each file's header.

    The outcome is the first applicable of 'refused_file', 'not_utf8', 'empty', 'malformed', 'rejected', 'repeat'
    and 'inserted'. Undecodable lines include their quarantined bytes as `line_hex`; inserted lines
    include the date and teams of the stored fact.
    """
    lifecycle.ensure_tables(store)
    is_new = facts.is_new_fact(store.read(FACTS))
    lines_df, unread_files = read_folder(store.spark, csv_dir)
    parsed = csv_records.parse_csv_lines(lines_df, unread_files)
    with store.transaction():
        validated_feed = screen_files(store, parsed, fixes, as_of)
        load_feed(store, validated_feed, quarantine.CSV_RECORDS_TABLE)

    rejected_files_df = parsed.refused_files.selectExpr(
        "file_name", "true AS is_refused"
    )
    files_df = materialize_lookup(
        get_first_lines(lines_df)
        .drop("first_line")
        .join(rejected_files_df, "file_name", "left")
    )
    quarantined_lines_df = store.read(quarantine.CSV_LINES_TABLE).selectExpr(
        "file_name",
        "line_no",
        "xxhash64(line_bytes) AS content",
        "reason AS fault",
        "IF(reason = 'not_utf8', hex(line_bytes), NULL) AS line_hex",
    )
    rejected_rows_df = validated_feed.rejected.selectExpr(
        "row_id AS line_id", "true AS is_rejected"
    )
    new_facts_df = facts.read_facts_in_date_range(
        store, validated_feed.extent.date_keys
    ).where(is_new)
    inserted_df = facts.denormalize_facts(
        Star(store.read).around(new_facts_df)
    ).selectExpr("source_row_id AS line_id", *MATCH_NATURAL_KEY)
    is_empty_sql = r"line_text IN ('', '\r') AS is_empty"
    hashed_lines_df = lines_df.selectExpr(
        "* EXCEPT (line_text)", "xxhash64(binary(line_text)) AS content", is_empty_sql
    )
    return (
        hashed_lines_df.join(files_df, "file_name")
        .where("line_no > first_line_no")
        .join(quarantined_lines_df, ["file_name", "line_no", "content"], "left")
        .join(rejected_rows_df, "line_id", "left")
        .join(inserted_df, "line_id", "left")
        .selectExpr(
            "file_name", "line_no", _OUTCOME_SQL, "line_hex", *MATCH_NATURAL_KEY
        )
    )
