"""Fact table helpers for reads, dimension key lookups, appends and denormalization."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.errors import UnmappedNamesError
from touchline.functions.dates import season_label, to_date_key
from touchline.operators.ranking import with_row_numbers
from touchline.plans.lineage import (
    MAX_BROADCAST_BYTES,
    materialize_with_size,
    materialize_with_metrics,
)
from touchline.schema import FACTS, TEAMS
from touchline.sources.store import TableStore
from touchline.sources.tables import Star

log = logging.getLogger(__name__)

# Store metadata key for the match ID high-water mark. Avoids scanning all IDs on each load.
ID_CEILING = "match_id_ceiling"

# IDs may be sparse up to this limit, which reserves half of the positive bigint range for consecutive IDs.
_LAST_SPARSE_ID = 2**62


def read_facts_in_date_range(
    store: TableStore, date_key_range: tuple[int | None, int | None]
) -> DataFrame:
    """Read facts and their file locations for an inclusive date key range; empty if the bounds are None.

    Year partitions outside the range are pruned, and the date filter is pushed down to the scan.
    """
    start_key, end_key = date_key_range
    if start_key is None:
        return store.read_located(FACTS, []).where("false")
    years = range(start_key // 10000, end_key // 10000 + 1)
    return store.read_located(FACTS, years).where(
        f"date_key BETWEEN {start_key} AND {end_key}"
    )


def with_broadcast_teams(star: Star) -> Star | None:
    """Return `star` with a broadcast hint on teams, or None if that table exceeds the broadcast size limit."""
    teams_df, size_bytes = materialize_with_size(star.teams)
    if size_bytes > MAX_BROADCAST_BYTES:
        return None
    return Star(
        lambda table: F.broadcast(teams_df) if table == TEAMS else star.table(table)
    )


def with_match_keys(matches_df: DataFrame, teams_df: DataFrame) -> DataFrame:
    """Add the date key and look up both team keys by name. Unmatched teams get a null key."""
    for side in ("home", "away"):
        team_keys_df = teams_df.selectExpr(
            f"team_name AS {side}_team", f"team_key AS {side}_team_key"
        )
        matches_df = matches_df.join(team_keys_df, f"{side}_team", "left")
    return matches_df.withColumn("date_key", to_date_key("match_date"))


def with_dimension_keys(matches_df: DataFrame, star: Star) -> DataFrame:
    """Add all four dimension keys and the season in the division's stored style; null for unmatched names."""
    keyed_df = with_match_keys(matches_df, star.teams).join(
        star.divisions, "division_name", "left"
    )
    return keyed_df.withColumn("season", season_label("match_date"))


def check_unmapped_keys(keyed_df: DataFrame, strict: bool) -> DataFrame:
    """Materialize the rows and count null home team, away team and division keys.

    Logs the three counts, or raises `UnmappedNamesError` if `strict` is set and any count is nonzero.
    """
    key_cols = {
        "home teams": "home_team_key",
        "away teams": "away_team_key",
        "divisions": "division_key",
    }
    null_count_exprs = {
        label: f"count_if({key_col} IS NULL)" for label, key_col in key_cols.items()
    }
    materialized_df, counts = materialize_with_metrics(keyed_df, **null_count_exprs)
    summary = ", ".join(f"{count} {label}" for label, count in counts.items())
    if strict and any(counts.values()):
        raise UnmappedNamesError(f"Rows with names that have no key: {summary}.")
    log.log(
        logging.WARNING if any(counts.values()) else logging.INFO,
        "Unmapped rows: %s.",
        summary,
    )
    return materialized_df


def append_facts(
    store: TableStore,
    matches_df: DataFrame,
    order_col: str,
    order_bounds: tuple[int, int],
) -> int:
    """Append new matches, assigning IDs above all existing ones in order of the unique column `order_col`.

    `order_bounds` are inclusive bounds on that column. Offsetting its values generates IDs without a shuffle;
    rows are sorted and numbered consecutively only when that would exceed the sparse ID range.
    """
    high_water_mark = store.mark(ID_CEILING)
    if high_water_mark is None:
        high_water_mark = (
            store.read(FACTS).selectExpr("coalesce(max(match_id), 0)").first()[0]
        )
    lower_bound, upper_bound = order_bounds
    range_size = upper_bound - lower_bound + 1
    use_sparse_ids = max(high_water_mark, 0) + range_size <= _LAST_SPARSE_ID
    if use_sparse_ids:
        numbered_df = matches_df.withColumn(
            "_number", F.col(order_col) - lower_bound + 1
        )
    else:
        numbered_df = with_row_numbers(matches_df, order_col, "_number")
    numbered_df = numbered_df.withColumnsRenamed(
        {"row_id": "source_row_id", "delivery_id": "source_delivery_id"}
    )
    with store.transaction():
        inserted_count = store.append(
            FACTS,
            numbered_df.withColumn("match_id", F.col("_number") + high_water_mark),
        )
        if inserted_count:
            store.set_mark(
                ID_CEILING,
                high_water_mark + (range_size if use_sparse_ids else inserted_count),
            )
    return inserted_count


def is_new_fact(previous_facts_df: DataFrame) -> Column:
    """Return a predicate for facts added since `previous_facts_df`, identified by their higher match IDs."""
    return F.coalesce(
        F.col("match_id") > previous_facts_df.selectExpr("max(match_id)").scalar(),
        F.lit(True),
    )


def denormalize_facts(star: Star) -> DataFrame:
    """Join facts to the dimensions to add `match_date`, team names, division name and season style."""
    dates_df = star.dates.selectExpr("date_key", "full_date AS match_date")
    return star.with_both_team_names(
        star.facts.join(dates_df, "date_key").join(star.divisions, "division_key")
    )
