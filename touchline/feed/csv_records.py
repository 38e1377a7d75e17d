"""Parse match records from CSV files with differing headers.

Spark's CSV reader applies one header to all files and parses malformed quoting permissively. This module
parses each line against its own file's header, so a malformed line affects no other line. The input has
one row per line: `line_id` (source order across all files), `file_name`, `line_no` and `line_text`.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions import cells, names
from touchline.functions.columns import aliased_exprs
from touchline.plans.lineage import materialize_lookup
from touchline.plans.shaping import filter_without_pushdown, repartition_if_small
from touchline.schema import SOURCE_COLUMNS
from touchline.sources.text_files import get_first_lines

# Header variants that don't match a source column after lower-casing alone.
COLUMN_ALIASES = {"hometeam": "home_team", "awayteam": "away_team"}

# Possessive quantifiers keep matching linear in the length of the line.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_VALID_LINE_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
_SOURCE_COLUMN_ARRAY = f"array({', '.join(repr(name) for name in SOURCE_COLUMNS)})"


@dataclass(frozen=True)
class CsvParseResult:
    """Parsed records, rejected files and malformed lines from a set of CSV files."""

    records: DataFrame
    """`row_id`, `file_name`, `line_no` and the source columns as strings, with missing values set to null."""
    refused_files: DataFrame
    """Rejected files, with the `reason` and the source columns missing from their header."""
    malformed_lines: DataFrame
    """Lines of accepted files with invalid UTF-8, malformed quoting or too many fields, including their raw bytes."""


def split_fields(line_col: str) -> Column:
    """Split a CSV line into unquoted fields. Return null if the line is null or its quoting is malformed."""
    unquote_expr = """IF(startswith(field, '"'), replace(substr(field, 2, length(field) - 2), '""', '"'), field)"""
    fields_expr = (
        f"regexp_extract_all(concat(',', {line_col}), r',({_FIELD_PATTERN})', 1)"
    )
    return F.expr(
        f"""CASE WHEN NOT contains({line_col}, '"') THEN split({line_col}, ',')
                 WHEN {line_col} RLIKE r'{_VALID_LINE_PATTERN}' THEN transform({fields_expr}, field -> {unquote_expr}) END"""
    )


def validate_headers(lines_df: DataFrame) -> DataFrame:
    """Return each file's normalised column names and whether all source columns are present."""
    return _extract_headers(lines_df).selectExpr(
        "file_name",
        "array_join(columns, ',') AS column_names",
        "missing_columns",
        f"array_join(sort_array(array_except(columns, {_SOURCE_COLUMN_ARRAY})), ',') AS extra_columns",
        "missing_columns = '' AS accepted",
        "lines - 1 AS data_lines",
    )


def parse_csv_lines(
    lines_df: DataFrame, unread_files_df: DataFrame | None = None
) -> CsvParseResult:
    """Parse lines into records, rejected files and malformed lines, without schema inference.

    Invalid UTF-8 bytes are never replaced or reinterpreted. Files in `unread_files_df` are also reported as rejected.
    """
    positions_expr = f"transform({_SOURCE_COLUMN_ARRAY}, name -> CAST(array_position(columns, name) - 1 AS INT))"
    headers_df = materialize_lookup(
        _extract_headers(lines_df).select(
            "file_name",
            "first_line_no",
            "missing_columns",
            *aliased_exprs(
                width="size(columns)",
                positions=positions_expr,
                header_is_utf8="is_valid_utf8(first_line)",
            ),
        )
    )
    parsed_df = (
        repartition_if_small(lines_df)
        .join(headers_df.where("missing_columns = ''"), "file_name")
        .where(r"line_no > first_line_no AND line_text NOT IN ('', '\r')")
        .withColumn("text", _decode_line("line_text"))
        .withColumn("fields", split_fields("text"))
    )
    valid_df = filter_without_pushdown(parsed_df, "size(fields) BETWEEN 1 AND width")
    column_exprs = {
        name: f"get(fields, positions[{index}])"
        for index, name in enumerate(SOURCE_COLUMNS)
    }
    records_df = valid_df.select(
        "line_id", "file_name", "line_no", *aliased_exprs(**column_exprs)
    ).selectExpr(
        "line_id AS row_id",
        "file_name",
        "line_no",
        *(f"{cells.as_text(name)} AS {name}" for name in column_exprs),
    )
    reason = """CASE WHEN text IS NULL THEN 'not_utf8' WHEN fields IS NULL THEN 'broken_quoting'
                     WHEN size(fields) > width THEN 'too_many_fields' END"""
    error_columns = aliased_exprs(
        line_bytes="binary(line_text)",
        line_text="try_validate_utf8(line_text)",
        reason=reason,
    )
    rejected_files_df = headers_df.where("missing_columns != ''").selectExpr(
        "file_name",
        "missing_columns",
        "IF(header_is_utf8, 'missing_columns', 'not_utf8') AS reason",
    )
    return CsvParseResult(
        records_df,
        (
            rejected_files_df
            if unread_files_df is None
            else rejected_files_df.unionByName(
                unread_files_df, allowMissingColumns=True
            )
        ),
        parsed_df.select("file_name", "line_no", *error_columns).where(
            "reason IS NOT NULL"
        ),
    )


def _extract_headers(lines_df: DataFrame) -> DataFrame:
    """Return each file's header line number, normalised `columns` and `missing_columns`."""
    fields = F.coalesce(F.when(F.col("text") != "", split_fields("text")), F.array())
    missing_columns_expr = (
        f"array_join(sort_array(array_except({_SOURCE_COLUMN_ARRAY}, columns)), ',')"
    )
    return (
        get_first_lines(lines_df)
        .withColumn(
            "text", F.regexp_replace(_decode_line("first_line"), r"\A\x{FEFF}", "")
        )
        .withColumn("columns", F.transform(fields, _normalise_column_name))
        .withColumn("missing_columns", F.expr(missing_columns_expr))
    )


def _normalise_column_name(field: Column) -> Column:
    name = F.translate(F.lower(names.strip(field)), " ", "_")
    return F.coalesce(
        *(F.when(name == alias, column) for alias, column in COLUMN_ALIASES.items()),
        name,
    )


def _decode_line(line_col: str) -> Column:
    """Return the line without its trailing carriage return, or null if it is not valid UTF-8."""
    trimmed_expr = rf"IF(endswith({line_col}, '\r'), left({line_col}, length({line_col}) - 1), {line_col})"
    return F.expr(f"IF(is_valid_utf8({line_col}), {trimmed_expr}, NULL)")
