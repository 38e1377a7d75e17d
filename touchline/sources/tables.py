"""Parquet readers that apply the declared schemas, and a container for the star schema tables."""

from collections.abc import Callable, Collection, Sequence
from functools import cache, partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from touchline.errors import MissingColumnsError
from touchline.schema import DATES, DIVISIONS, FACTS, SCHEMAS, TEAMS


def table_path(folder: str, name: str) -> str:
    """Return a table's path under `folder`. It may be a single file or a directory of files."""
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named table from a folder.

    The feed is external input, so its columns are validated. Other tables are read with their declared
    schema, which avoids a schema inference job.
    """
    if name == "raw_matches":
        return read_parquet(spark, table_path(folder, name), name)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def read_parquet(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read Parquet with the named table's schema, failing on missing columns instead of reading them as nulls."""
    df = spark.read.parquet(path)
    require_columns(df, SCHEMAS[name].names)
    return df.to(SCHEMAS[name])


def require_columns(df: DataFrame, required_columns: Collection[str]) -> None:
    """Raise `MissingColumnsError` listing any required columns missing from `df`."""
    missing_columns = sorted(set(required_columns) - set(df.columns))
    if missing_columns:
        raise MissingColumnsError(
            f"The input lacks required columns: {', '.join(missing_columns)}."
        )


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema_or_ddl: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few rows, such as a job summary, using Arrow to avoid Python workers."""
    schema = (
        StructType.fromDDL(schema_or_ddl)
        if isinstance(schema_or_ddl, str)
        else schema_or_ddl
    )
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


class Star:
    """The fact table and its three dimensions, each loaded lazily.

    Name lookups have no broadcast hint because the team dimension grows with the data. Spark
    broadcasts a dimension while its measured size is below the session's threshold; above that it
    shuffles, and AQE splits partitions skewed by very frequent teams. Every key has a matching
    dimension row, so the left joins are equivalent to inner joins. They only stop Catalyst from
    adding null filters that would prevent shuffle reuse between two uses of the same aggregate.
    """

    def __init__(self, load_table: Callable[[str], DataFrame]):
        self.table = cache(load_table)

    @property
    def facts(self) -> DataFrame:
        return self.table(FACTS)

    @property
    def teams(self) -> DataFrame:
        return self.table(TEAMS)

    @property
    def divisions(self) -> DataFrame:
        return self.table(DIVISIONS)

    @property
    def dates(self) -> DataFrame:
        return self.table(DATES)

    def where(self, condition: Column | str) -> "Star":
        """Return a `Star` with the same dimensions and the facts filtered by `condition`."""
        return self.around(self.facts.where(condition))

    def around(self, facts_df: DataFrame) -> "Star":
        """Return a `Star` with the same dimensions and `facts_df` as its fact table."""
        return Star(lambda name: facts_df if name == FACTS else self.table(name))

    def with_team_name(
        self, df: DataFrame, join_key: str = "team_key", name: str = "team_name"
    ) -> DataFrame:
        """Join the team dimension on `join_key` and add the team name as column `name`."""
        return df.join(
            self.teams.selectExpr(f"team_key AS {join_key}", f"team_name AS {name}"),
            join_key,
            "left",
        )

    def with_both_team_names(self, df: DataFrame) -> DataFrame:
        """Add `home_team` and `away_team` by joining on the home and away team keys."""
        with_home_df = self.with_team_name(df, "home_team_key", "home_team")
        return self.with_team_name(with_home_df, "away_team_key", "away_team")

    def with_division_name(self, df: DataFrame) -> DataFrame:
        """Add `division_name` by joining on `division_key`."""
        return df.join(
            self.divisions.select("division_key", "division_name"),
            "division_key",
            "left",
        )


def read_star(spark: SparkSession, folder: str) -> Star:
    """Read the star schema from its four Parquet tables in a folder."""
    return Star(partial(read_table, spark, folder))
