"""Column lists, constraints and declared schemas for the feed and the star schema."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Match measures, in source file column order.
MEASURES = (
    "home_elo",
    "away_elo",
    "home_form3",
    "home_form5",
    "away_form3",
    "away_form5",
    "ft_home_goals",
    "ft_away_goals",
    "ft_result",
    "ht_home_goals",
    "ht_away_goals",
    "ht_result",
    "home_shots",
    "away_shots",
    "home_target",
    "away_target",
    "home_fouls",
    "away_fouls",
    "home_corners",
    "away_corners",
    "home_yellow",
    "away_yellow",
    "home_red",
    "away_red",
)
SOURCE_COLUMNS = ("division_name", "match_date", "home_team", "away_team", *MEASURES)
# Columns common to every feed: a unique row ID in source order, and the source columns as strings.
FEED_COLUMNS = ("row_id", *SOURCE_COLUMNS)

SCORE_COLUMNS = ("ft_home_goals", "ft_away_goals", "ft_result")
ELO_MEASURES = ("home_elo", "away_elo")
RESULT_MEASURES = ("ft_result", "ht_result")
NUMERIC_MEASURES = tuple(name for name in MEASURES if name not in RESULT_MEASURES)
INTEGER_MEASURES = tuple(name for name in NUMERIC_MEASURES if name not in ELO_MEASURES)
STORED_MEASURES = (
    *SCORE_COLUMNS,
    *(name for name in MEASURES if name not in SCORE_COLUMNS),
)

# A match is identified by its date and two teams: natural keys in the feed, dimension keys in the warehouse.
MATCH_NATURAL_KEY = ("match_date", "home_team", "away_team")
MATCH_KEYS = ("date_key", "home_team_key", "away_team_key")
# The only feed columns needed to decide whether to load a row and to resolve its keys.
IDENTITY_COLUMNS = ("row_id", "division_name", *MATCH_NATURAL_KEY)

# Maximum string length per warehouse column, in code points.
MAX_LENGTH = {
    "division_name": 4,
    "home_team": 50,
    "away_team": 50,
    "season": 10,
    "ft_result": 1,
    "ht_result": 1,
}

TEAMS = "dim_team"
DIVISIONS = "dim_division"
DATES = "dim_date"
FACTS = "fact_matches"
STAR_TABLES = (TEAMS, DIVISIONS, DATES, FACTS)

# Table -> primary key, followed by any other unique keys.
UNIQUE_KEYS = {
    TEAMS: (("team_key",), ("team_name",)),
    DIVISIONS: (("division_key",), ("division_name",)),
    DATES: (("date_key",), ("full_date",)),
    FACTS: (("match_id",), MATCH_KEYS),
}

# Fact column -> referenced (dimension table, column).
FOREIGN_KEYS = {
    "date_key": (DATES, "date_key"),
    "division_key": (DIVISIONS, "division_key"),
    "home_team_key": (TEAMS, "team_key"),
    "away_team_key": (TEAMS, "team_key"),
}

ELO_TYPE = DecimalType(7, 2)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def _fact_columns(elo_type: DataType) -> dict[str, DataType]:
    type_overrides = dict.fromkeys(ELO_MEASURES, elo_type) | dict.fromkeys(
        RESULT_MEASURES, StringType()
    )
    return {
        "date_key": LongType(),
        "season": StringType(),
        "division_key": LongType(),
        "home_team_key": LongType(),
        "away_team_key": LongType(),
        **{name: type_overrides.get(name, IntegerType()) for name in STORED_MEASURES},
    }


SCHEMAS = {
    TEAMS: _build_schema(team_key=LongType(), team_name=StringType()),
    DIVISIONS: _build_schema(
        division_key=LongType(), division_name=StringType(), season_style=StringType()
    ),
    DATES: _build_schema(
        date_key=LongType(),
        full_date=DateType(),
        month=IntegerType(),
        quarter=IntegerType(),
    ),
    FACTS: _build_schema(match_id=LongType(), **_fact_columns(ELO_TYPE)),
    "staged_matches": _build_schema(stage_id=LongType(), **_fact_columns(DoubleType())),
    "raw_matches": _build_schema(
        row_id=LongType(),
        delivery_id=LongType(),
        received_at=TimestampType(),
        **dict.fromkeys(SOURCE_COLUMNS, StringType()),
    ),
    "match_csv_lines": _build_schema(
        line_id=LongType(),
        file_name=StringType(),
        line_no=LongType(),
        line_text=StringType(),
    ),
    "team_name_fixes": _build_schema(bad_name=StringType(), good_name=StringType()),
    "new_name_fixes": _build_schema(
        fix_id=LongType(), bad_name=StringType(), good_name=StringType()
    ),
    "corrected_rows": _build_schema(
        correction_id=LongType(),
        row_id=LongType(),
        **dict.fromkeys(SOURCE_COLUMNS, StringType()),
    ),
}

# Lineage stored with each fact inserted from a feed, so a delivery can be rolled back. Null for other facts.
FACT_LINEAGE_SCHEMA = _build_schema(
    source_row_id=LongType(), source_delivery_id=LongType()
)
