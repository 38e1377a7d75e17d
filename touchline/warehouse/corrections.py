"""Updates to existing facts: score corrections and season restatements.

Both jobs identify the affected rows from a narrow projection, then rewrite only the files that
contain them, without a shuffle. Match IDs and all other values are preserved.
"""

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.feed import quarantine
from touchline.feed.screening import Extent, ValidatedFeed
from touchline.functions.columns import aliased_exprs
from touchline.functions.dates import SEASON_STYLES, from_date_key, season_label
from touchline.operators.copies import deduplicate_keep_last, find_existing_rows
from touchline.operators.key_filters import bloom_prefilter
from touchline.plans.concurrency import run_concurrently
from touchline.plans.lineage import materialize, materialize_with_metrics
from touchline.schema import (
    DIVISIONS,
    FACTS,
    FOREIGN_KEYS,
    IDENTITY_COLUMNS,
    MATCH_KEYS,
    MATCH_NATURAL_KEY,
    SCORE_COLUMNS,
    TEAMS,
)
from touchline.sources.changes import list_source_files, update_rows
from touchline.sources.store import TableStore
from touchline.sources.tables import Star
from touchline.warehouse import suspects
from touchline.warehouse.dimensions import load_dimensions
from touchline.warehouse.facts import (
    append_facts,
    read_facts_in_date_range,
    with_dimension_keys,
    with_match_keys,
)

log = logging.getLogger(__name__)

# Structs compare field by field, and a null field differs from every non-null value.
_SCORE_STRUCT = f"struct({', '.join(SCORE_COLUMNS)})"


def find_ignored_corrections(star: Star, loadable_df: DataFrame) -> DataFrame:
    """Return feed rows that an insert-only load skips even though their score differs from the retained one.

    The retained score is the stored score if there is one, otherwise that of the match's first feed row.
    Rows are aggregated per match first, so only matches with conflicting scores are joined back to the feed.
    """
    incoming_df = materialize(
        loadable_df.selectExpr(
            "row_id", *MATCH_NATURAL_KEY, f"{_SCORE_STRUCT} AS offered"
        )
    )
    per_match_df = incoming_df.groupBy(*MATCH_NATURAL_KEY).agg(
        *aliased_exprs(
            first="min_by(offered, row_id)", unanimous="min(offered) = max(offered)"
        )
    )
    conflicts_df = materialize(
        _with_stored_score(per_match_df, star.teams, star.facts)
        .where("NOT unanimous OR stored != first")
        .select(
            *MATCH_NATURAL_KEY,
            *aliased_exprs(
                kept_from="nvl2(stored, 'warehouse', 'feed')", kept="nvl(stored, first)"
            ),
        )
    )
    return (
        incoming_df.join(conflicts_df, list(MATCH_NATURAL_KEY))
        .where("offered != kept")
        .selectExpr(
            "row_id",
            *MATCH_NATURAL_KEY,
            "kept_from",
            *_flatten_score("kept", "kept"),
            *_flatten_score("offered", "offered"),
        )
    )


def upsert_feed(store: TableStore, screened: ValidatedFeed) -> DataFrame:
    """Upsert the feed in one transaction, keeping the latest score for each match.

    New matches are inserted in full; existing matches have only their full-time goals and result updated.
    Returns the inserted and updated matches with their current and previous scores.
    """
    latest_df = deduplicate_keep_last(
        screened.loadable.select(*IDENTITY_COLUMNS, *SCORE_COLUMNS),
        MATCH_NATURAL_KEY,
        "row_id",
    )
    previous_teams_df = store.read(TEAMS)
    date_key_range = screened.extent.date_keys
    comparison_df = _with_stored_score(
        latest_df,
        previous_teams_df,
        read_facts_in_date_range(store, date_key_range),
        "file",
    )
    changes_df, metrics = materialize_with_metrics(
        comparison_df.where(f"NOT stored <=> {_SCORE_STRUCT}").drop(*MATCH_KEYS),
        **Extent.aggregates("match_id IS NULL"),
    )
    inserts_df = changes_df.where("match_id IS NULL")
    extent = Extent(**metrics)
    steps = {
        "quarantine": lambda: quarantine.set_aside(
            store, quarantine.FEED_ROWS_TABLE, screened.rejected
        ),
        "dimensions": lambda: load_dimensions(store, inserts_df, extent),
        "updates": lambda: update_rows(
            store,
            FACTS,
            changes_df.where("match_id IS NOT NULL"),
            "match_id",
            SCORE_COLUMNS,
        ),
    }
    with store.transaction():
        log.info(
            "Rewrote files with %d facts to correct scores.",
            run_concurrently(store.spark, steps)["updates"],
        )
        previous_fact_dirs = store.folders(FACTS)
        if extent.rows:
            keys_df = with_dimension_keys(inserts_df, Star(store.read)).select(
                "row_id", "season", *FOREIGN_KEYS
            )
            append_facts(
                store,
                screened.loadable.join(keys_df, "row_id"),
                "row_id",
                extent.row_ids,
            )
        suspects.record_team_key_watermark(store, screened, previous_teams_df)
        suspects.record_suspect_names(
            store, screened, store.read_added(FACTS, previous_fact_dirs)
        )

    keyed_changes_df = with_match_keys(
        changes_df.select(*MATCH_NATURAL_KEY, "row_id", "match_id", "stored"),
        store.read(TEAMS),
    )
    current_df = bloom_prefilter(
        read_facts_in_date_range(store, date_key_range).select(
            *MATCH_KEYS, *SCORE_COLUMNS
        ),
        keyed_changes_df,
        MATCH_KEYS,
    )
    return keyed_changes_df.join(current_df, list(MATCH_KEYS)).selectExpr(
        *MATCH_NATURAL_KEY,
        "IF(match_id IS NULL, 'inserted', 'updated') AS action",
        "row_id",
        *SCORE_COLUMNS,
        "match_id AS old_match_id",
        *_flatten_score("stored", "old"),
    )


def restate_seasons(
    store: TableStore, styles_by_division: Mapping[str, str]
) -> DataFrame:
    """Update the given divisions' season styles and recompute their season labels in one transaction.

    Division names must match exactly; unknown names are ignored. Returns the changed matches with old and new labels.
    """
    invalid_styles = sorted(set(styles_by_division.values()) - set(SEASON_STYLES))
    if invalid_styles:
        raise ValueError(
            f"Unknown season styles {invalid_styles}; choose from {SEASON_STYLES}."
        )
    division_col = F.col("division_name")
    style_expr = F.coalesce(
        *(
            F.when(division_col == name, style)
            for name, style in styles_by_division.items()
        ),
        "season_style",
    )
    updated_divisions_df = store.read(DIVISIONS).withColumn("season_style", style_expr)
    # Safe to collect: at most one row per entry in `styles_by_division`.
    target_divisions = updated_divisions_df.where(
        division_col.isin(*styles_by_division)
    ).collect()
    is_target_division = F.col("division_key").isin(
        [row.division_key for row in target_divisions]
    )

    def lookup_division_attribute(column: str) -> Column:
        cases = (
            F.when(F.col("division_key") == row.division_key, row[column])
            for row in target_divisions
        )
        return F.coalesce(*cases, F.lit(None).cast("string"))

    def relabel_seasons(facts_df: DataFrame) -> DataFrame:
        enriched_df = facts_df.withColumns(
            {
                "season_style": lookup_division_attribute("season_style"),
                "full_date": from_date_key(),
            }
        )
        season_expr = F.coalesce(season_label("full_date"), "season")
        return enriched_df.withColumns(
            {"old_season": F.col("season"), "season": season_expr}
        )

    relabelled_df = relabel_seasons(
        store.read_located(FACTS).where(is_target_division)
    ).where("season != old_season")
    division_name_expr = lookup_division_attribute("division_name").alias(
        "division_name"
    )
    changes_df = materialize(
        relabelled_df.select(
            "match_id", division_name_expr, "full_date", "old_season", "file"
        )
    )
    steps = {
        DIVISIONS: lambda: store.replace(DIVISIONS, updated_divisions_df),
        FACTS: lambda: store.rewrite(
            FACTS, list_source_files(changes_df), relabel_seasons
        ),
    }
    with store.transaction():
        log.info(
            "Rewrote files with %d facts to restate seasons.",
            run_concurrently(store.spark, steps)[FACTS],
        )
    current_df = (
        store.read(FACTS)
        .where(is_target_division)
        .selectExpr("match_id", "season AS new_season")
    )
    return changes_df.drop("file").join(current_df, "match_id")


def _with_stored_score(
    matches_df: DataFrame, teams_df: DataFrame, facts_df: DataFrame, *extra_cols: str
) -> DataFrame:
    """Add `match_id`, the `stored` score and `extra_cols` to matches unique by natural key; null for new matches."""
    keyed_df, date_bounds = materialize_with_metrics(
        with_match_keys(matches_df, teams_df),
        first="min(date_key)",
        last="max(date_key)",
    )
    facts_df = bloom_prefilter(
        facts_df.where(
            F.col("date_key").between(date_bounds["first"], date_bounds["last"])
        ),
        keyed_df,
        MATCH_KEYS,
    )
    existing_df = find_existing_rows(facts_df, keyed_df, MATCH_KEYS).selectExpr(
        *MATCH_KEYS, "match_id", f"{_SCORE_STRUCT} AS stored", *extra_cols
    )
    return keyed_df.join(existing_df, list(MATCH_KEYS), "left")


def _flatten_score(struct_col: str, prefix: str) -> list[str]:
    return [
        f"{struct_col}.{field} AS {prefix}_{field.removeprefix('ft_')}"
        for field in SCORE_COLUMNS
    ]
