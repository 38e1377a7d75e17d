"""The three most expensive views, materialized in the warehouse and refreshed after loads and corrections.

An incremental refresh compares the fact files with the previous snapshot. It recomputes only the groups
affected by changed facts, reading the dates and seasons that those groups span, and rewrites only the view
files that contain them. Large changes spread across the history affect most groups and files, so they
trigger a full refresh, which moves far less data than selecting the affected groups.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.columns import aliased_exprs
from touchline.functions.dates import SEASON_YEAR
from touchline.operators.sides import unpivot_appearances
from touchline.plans.concurrency import run_concurrently
from touchline.plans.lineage import materialize, materialize_with_metrics
from touchline.schema import FACTS, FOREIGN_KEYS, SCORE_COLUMNS
from touchline.sources.changes import delete_groups
from touchline.sources.files import all_exist
from touchline.sources.store import TableStore
from touchline.sources.tables import Star
from touchline.views import trends
from touchline.warehouse.facts import read_facts_in_date_range, with_broadcast_teams

log = logging.getLogger(__name__)

# Store metadata key for the fact folders as of the last refresh, and the min and max date key per season year.
# Season labels need not agree with match dates, so this is the only reliable source of a season's date range.
_FACTS_SNAPSHOT = "materialized_facts"

# One changed fact invalidates two teams' seasons, dozens of rows each, so the thresholds are low.
INCREMENTAL_ROW_THRESHOLD = 10_000
INCREMENTAL_RATIO_THRESHOLD = 0.02

# Size range partitions by row count: each is sorted twice, and the rows compress too well to go by shuffle bytes.
_MAX_FACTS_PER_RANGE = 500_000
_MIN_FACTS_PER_RANGE = 20_000

_USED_COLUMNS = ("match_id", "season", *FOREIGN_KEYS, *SCORE_COLUMNS)
_FACT_MONTH_INDEX = "int(date_key DIV 10000 * 12 + date_key DIV 100 % 100)"


@dataclass(frozen=True)
class FactChanges:
    """Inserted, deleted and updated facts, plus the stored facts that may belong to the same groups."""

    star: Star
    """Star schema over the changed facts, including both their old and new versions."""
    count: int
    of_their_seasons: DataFrame
    of_nearby_months: DataFrame


@dataclass(frozen=True)
class MaterializedView:
    """A materialized view's full and incremental refresh functions and its table layout."""

    compute: Callable[..., DataFrame]
    recompute: Callable[[FactChanges], tuple[DataFrame, DataFrame]]
    """Returns the stale group keys, as view columns, and their recomputed rows."""
    partition_by: str
    sort_by: str
    in_ranges: bool = False
    """Whether `compute` accepts `ranges`, so that its shuffle also partitions the rows into output files."""


def _recompute_rankings(changes: FactChanges) -> tuple[DataFrame, DataFrame]:
    star = changes.star
    join_keys = ["season", "division_key"]
    stale_groups = materialize(
        star.with_division_name(star.facts.select(*join_keys).distinct())
    )
    facts = changes.of_their_seasons.join(stale_groups, join_keys, "left_semi")
    return stale_groups.drop("division_key"), trends.team_season_ranking(
        star.around(facts)
    )


def _recompute_running_totals(changes: FactChanges) -> tuple[DataFrame, DataFrame]:
    star = changes.star
    join_keys = ["season", "team_key"]
    stale_groups = materialize(
        star.with_team_name(
            unpivot_appearances(star.facts).select(*join_keys).distinct()
        )
    )
    appearances = unpivot_appearances(changes.of_their_seasons).join(
        stale_groups, join_keys, "left_semi"
    )
    return stale_groups.drop("team_key"), trends.team_running_totals(star, appearances)


def _recompute_monthly_trends(changes: FactChanges) -> tuple[DataFrame, DataFrame]:
    """Recompute each changed month and the following month. The preceding month is also needed as input."""
    star = changes.star
    join_keys = ["team_key", "number"]
    month_offsets = unpivot_appearances(star.facts).selectExpr(
        "team_key", "date_key", "explode(array(-1, 0, 1)) AS step"
    )
    months = month_offsets.groupBy(
        "team_key", *aliased_exprs(number=f"{_FACT_MONTH_INDEX} + step")
    ).agg(*aliased_exprs(stale="max(step) >= 0"))
    calendar_cols = aliased_exprs(
        year="int((number - 1) DIV 12)", month="(number - 1) % 12 + 1"
    )
    months = materialize(star.with_team_name(months).select("*", *calendar_cols))
    appearances = unpivot_appearances(changes.of_nearby_months).withColumn(
        "number", F.expr(_FACT_MONTH_INDEX)
    )
    rows = trends.team_mom_goals(star, appearances.join(months, join_keys, "left_semi"))
    stale_groups = months.where("stale").select("team_name", "year", "month")
    return stale_groups, rows.join(stale_groups, stale_groups.columns, "left_semi")


MATERIALIZED_VIEWS = {
    "mv_team_season_ranking": MaterializedView(
        trends.team_season_ranking, _recompute_rankings, SEASON_YEAR, "division_name"
    ),
    "mv_team_running_totals": MaterializedView(
        trends.team_running_totals,
        _recompute_running_totals,
        SEASON_YEAR,
        "team_name",
        in_ranges=True,
    ),
    "mv_team_mom_goals": MaterializedView(
        trends.team_mom_goals,
        _recompute_monthly_trends,
        "year",
        "team_name",
        in_ranges=True,
    ),
}


def refresh(store: TableStore) -> None:
    """Refresh the materialized views in one transaction, creating them if needed.

    A full refresh runs the first time, after `mark_stale`, after large changes spread across the history, or
    if fact files from the previous snapshot no longer exist.
    """
    current_folders = store.folders(FACTS)
    snapshot = store.mark(_FACTS_SNAPSHOT)
    removed_folders = (
        sorted(set(snapshot["folders"]) - set(current_folders)) if snapshot else []
    )
    if snapshot and all_exist(store.spark, removed_folders):
        added = store.read_added(FACTS, snapshot["folders"])
        spans = _compute_season_spans(added, snapshot["spans"])
        changes = _detect_changes(
            store,
            added,
            store.read_folders(FACTS, removed_folders) if removed_folders else None,
            spans,
        )
        if changes and _needs_full_refresh(store, changes):
            tasks = _plan_full_refresh(store)
        else:
            tasks = {
                name: partial(_refresh_incrementally, store, name, changes)
                for name in MATERIALIZED_VIEWS
                if changes
            }
    else:
        spans = _compute_season_spans(store.read(FACTS), {})
        tasks = _plan_full_refresh(store)
    with store.transaction():
        run_concurrently(store.spark, tasks)
        store.set_mark(_FACTS_SNAPSHOT, {"folders": current_folders, "spans": spans})


def mark_stale(store: TableStore) -> None:
    """Force a full refresh on the next run. Required after names in the dimensions change."""
    store.set_mark(_FACTS_SNAPSHOT, None)


def with_change_status(
    after: DataFrame, before: DataFrame, key_cols: list[str]
) -> DataFrame:
    """Label each row of a refreshed table as 'new', 'changed' or 'same', comparing values null-safely.

    Rows are repartitioned by the first key column only, so its groups must be small. Adjacent rows in a table
    sorted by that column stay together and compress far better than they would in a join's shuffle.
    """
    values = F.struct(*(name for name in after.columns if name not in key_cols))
    old_values = F.col("_before")
    status = (
        F.when(old_values.isNull(), "new")
        .when(old_values == values, "same")
        .otherwise("changed")
    )
    combined = after.withColumn("_is_after", F.lit(True)).unionByName(
        before.dropna(subset=key_cols), allowMissingColumns=True
    )
    old_values_expr = F.first(
        F.when(F.isnull("_is_after"), values), ignorenulls=True
    ).over(Window.partitionBy(*key_cols))
    compared = (
        combined.repartition(key_cols[0])
        .withColumn("_before", old_values_expr)
        .where("_is_after")
    )
    return compared.select(*after.columns, status.alias("change"))


def _compute_season_spans(
    facts: DataFrame, existing_spans: dict[str, list[int]]
) -> dict[str, list[int]]:
    spans = dict(existing_spans)
    for year, *date_keys in (
        facts.groupBy(F.expr(SEASON_YEAR))
        .agg(F.min("date_key"), F.max("date_key"))
        .collect()
    ):
        date_keys += spans.get(str(year), [])
        spans[str(year)] = [min(date_keys), max(date_keys)]
    return spans


def _detect_changes(
    store: TableStore,
    added: DataFrame,
    removed: DataFrame | None,
    spans: dict[str, list[int]],
) -> FactChanges | None:
    changed = added.select(*_USED_COLUMNS)
    if removed is not None:
        # Drop facts copied unchanged by a file rewrite, which appear in both `added` and `removed`.
        changed = (
            changed.union(removed.select(*_USED_COLUMNS))
            .groupBy(*_USED_COLUMNS)
            .count()
            .where("count = 1")
        )
    changed, metrics = materialize_with_metrics(
        changed.to(store.schema(FACTS)),
        count="count(*)",
        years=f"collect_set({SEASON_YEAR})",
        seasons="array(min(season), max(season))",
        months=f"array(min({_FACT_MONTH_INDEX}) - 1, max({_FACT_MONTH_INDEX}) + 1)",
    )
    if not metrics["years"]:
        return None
    date_keys = [key for year in metrics["years"] for key in spans[str(year)]]
    first_month, last_month = (
        (index - 1) // 12 * 10000 + ((index - 1) % 12 + 1) * 100
        for index in metrics["months"]
    )
    return FactChanges(
        Star(store.read).around(changed),
        metrics["count"],
        read_facts_in_date_range(store, (min(date_keys), max(date_keys))).where(
            F.col("season").between(*metrics["seasons"])
        ),
        read_facts_in_date_range(store, (first_month + 1, last_month + 31)),
    )


def _needs_full_refresh(store: TableStore, changes: FactChanges) -> bool:
    if changes.count <= INCREMENTAL_ROW_THRESHOLD:
        return False
    fact_count = store.read(FACTS).count()
    return (
        changes.count > fact_count * INCREMENTAL_RATIO_THRESHOLD
        and changes.of_their_seasons.count() > fact_count / 2
    )


def _plan_full_refresh(store: TableStore) -> dict[str, Callable[[], None]]:
    """Build a full refresh task per view. Range partitioning holds only if the teams table is small enough to broadcast."""
    star = Star(store.read)
    broadcast_star = with_broadcast_teams(star)
    fact_count = star.facts.count()
    parallelism = store.spark.sparkContext.defaultParallelism
    num_ranges = max(
        fact_count // _MAX_FACTS_PER_RANGE + 1,
        min(parallelism, fact_count // _MIN_FACTS_PER_RANGE),
    )

    def rebuild_view(name: str) -> None:
        view = MATERIALIZED_VIEWS[name]
        is_range_partitioned = view.in_ranges and broadcast_star is not None
        rows = (
            view.compute(broadcast_star, ranges=num_ranges)
            if is_range_partitioned
            else view.compute(star)
        )
        store.create(name, rows.schema, view.partition_by, [view.sort_by])
        log.info(
            "%s: computed all %d rows.",
            name,
            store.replace(name, rows, arranged=is_range_partitioned),
        )

    return {name: partial(rebuild_view, name) for name in MATERIALIZED_VIEWS}


def _refresh_incrementally(store: TableStore, name: str, changes: FactChanges) -> None:
    stale_groups, rows = MATERIALIZED_VIEWS[name].recompute(changes)
    copied_count = delete_groups(
        store, name, stale_groups, store.partitions_of(name, stale_groups)
    )
    log.info(
        "%s: computed %d rows and copied %d that share their files.",
        name,
        store.append(name, rows),
        copied_count,
    )
