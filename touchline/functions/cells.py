"""SQL expressions that detect missing values and parse numbers and dates in raw feed cells.

Every function takes a column name and returns a SQL string. The feed has 28 columns with several rules
each, and Spark parses one long expression far faster than Python can build it node by node.
"""

# Placeholders that spreadsheet and dataframe tools write for missing values.
NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)
EARLIEST_YEAR = 1678

_NULL_TOKEN_LIST = ", ".join(f"'{token}'" for token in NULL_TOKENS)
_NUMBER_PATTERN = r" *+[+-]?+[0-9]++(?:\.[0-9]++)?+ *+"
_NON_NEGATIVE_PATTERN = r"\A *(?:\+?[0-9]+(?:\.[0-9]+)?|-0+(?:\.0+)?) *\z"
_DATE_PATTERN = r"\A[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"


def is_missing(cell: str) -> str:
    """True for null, the empty string and exact null tokens; padded tokens are treated as ordinary text."""
    return f"({cell} IS NULL OR {cell} IN ({_NULL_TOKEN_LIST}))"


def is_number(cell: str) -> str:
    """True for plain decimal notation, with optional sign and surrounding spaces."""
    return rf"({cell} RLIKE r'\A{_NUMBER_PATTERN}\z')"


def are_numbers(cells: str) -> str:
    """True if an array of cells, joined by '|', parses as a list of one or more numbers."""
    return rf"(concat_ws('|', {cells}) RLIKE r'\A{_NUMBER_PATTERN}(?:\|{_NUMBER_PATTERN})*+\z')"


def is_non_negative_number(cell: str) -> str:
    """True for non-negative numbers. Matches on the text, so tiny negative values cannot round to zero and pass."""
    return f"({cell} RLIKE r'{_NON_NEGATIVE_PATTERN}')"


def as_text(cell: str) -> str:
    """Return the raw value, or null if it is missing."""
    return f"IF({is_missing(cell)}, NULL, {cell})"


def as_whole(cell: str) -> str:
    """Cast a number to an int, rounding half away from zero; null on overflow."""
    rounded_sql = f"try_cast(try_cast({cell} AS DECIMAL(10, 0)) AS INT)"
    return f"IF(contains({cell}, '.'), {rounded_sql}, try_cast({cell} AS INT))"


def as_elo(cell: str) -> str:
    """Cast a number to two decimal places, rounding half away from zero; null on overflow."""
    return f"try_cast({cell} AS DECIMAL(7, 2))"


def as_date(cell: str) -> str:
    """Parse a year-month-day date with no surrounding characters; null for anything else."""
    well_formed = f"{cell} RLIKE r'{_DATE_PATTERN}' AND {cell} >= '{EARLIEST_YEAR}'"
    return f"IF({well_formed}, try_cast({cell} AS DATE), NULL)"
