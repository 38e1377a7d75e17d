"""Date keys and season labels."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

CALENDAR = "CALENDAR"
AUG_MAY = "AUG_MAY"
SEASON_STYLES = (CALENDAR, AUG_MAY)

# Leagues that play from spring to autumn, within one calendar year.
CALENDAR_DIVISIONS = ("SWE", "NOR", "USA", "IRL", "FIN", "JAP", "CHN", "BRA", "ARG")

# SQL for the year of a date key and for a season's start year. Stored tables are
# partitioned by these, and each has at most 10,000 distinct values.
MATCH_YEAR = "CAST(date_key DIV 10000 AS INT)"
SEASON_YEAR = "IF(season RLIKE '^[0-9]{4}', CAST(left(season, 4) AS INT), 0)"


def to_date_key(date_col: str) -> Column:
    """Convert a date column to a YYYYMMDD integer key."""
    return F.expr(
        f"year({date_col}) * 10000L + month({date_col}) * 100 + day({date_col})"
    )


def from_date_key(key_col: str = "date_key") -> Column:
    """Convert a date key to a date. Analytics queries use this to avoid joining the date dimension."""
    return F.expr(from_date_key_sql(key_col))


def from_date_key_sql(key_col: str = "date_key") -> str:
    """Return the `from_date_key` expression as a SQL string."""
    return f"make_date({key_col} DIV 10000, {key_col} DIV 100 % 100, {key_col} % 100)"


def date_to_key(day: date) -> int:
    """Convert a Python date to a YYYYMMDD integer key, matching `to_date_key`."""
    return day.year * 10000 + day.month * 100 + day.day


def to_utc_date(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.expr(
        f"date_from_unix_date(CAST(floor(unix_seconds({timestamp_col}) / 86400) AS INT))"
    )


def default_season_style(division_col: str = "division_name") -> Column:
    """Return the default season style for a new division."""
    return F.when(F.col(division_col).isin(*CALENDAR_DIVISIONS), CALENDAR).otherwise(
        AUG_MAY
    )


def season_label(date_col: str, style_col: str = "season_style") -> Column:
    """Return a label like '2020' for calendar leagues, else '2019-20' (starting 1 July); null if the style is null.

    July 2020 belongs to 2019-20, because that season was suspended and finished late.
    """
    start_year = f"(year({date_col}) - IF(month({date_col}) < IF(year({date_col}) = 2020, 8, 7), 1, 0))"
    return F.expr(
        f"""CASE WHEN {style_col} = '{CALENDAR}' THEN lpad(year({date_col}), 4, '0')
                 WHEN {style_col} IS NOT NULL
                 THEN concat(lpad({start_year}, 4, '0'), '-', lpad(({start_year} + 1) % 100, 2, '0')) END"""
    )


def infer_season_style(season_col: str = "season") -> Column:
    """Infer the season style from a label; null unless it is formatted like '2020' or '2019-20'."""
    return F.expr(
        rf"""CASE WHEN {season_col} RLIKE r'\A[0-9]{{4}}\z' THEN '{CALENDAR}'
                  WHEN {season_col} NOT RLIKE r'\A[0-9]{{4}}-[0-9]{{2}}\z' THEN NULL
                  WHEN (int(left({season_col}, 4)) + 1) % 100 = int(right({season_col}, 2)) THEN '{AUG_MAY}' END"""
    )
