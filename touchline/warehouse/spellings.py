"""Apply name fixes to already loaded data by merging teams and deduplicating the resulting matches."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.columns import aliased_exprs
from touchline.operators.key_filters import bloom_prefilter
from touchline.plans.concurrency import run_concurrently
from touchline.plans.lineage import materialize, materialize_with_metrics
from touchline.schema import FACTS, MATCH_KEYS, MATCH_NATURAL_KEY, MAX_LENGTH, TEAMS
from touchline.sources.changes import update_rows
from touchline.sources.store import TableStore
from touchline.sources.tables import Star
from touchline.views import materialized
from touchline.warehouse import integrity
from touchline.warehouse.facts import denormalize_facts

log = logging.getLogger(__name__)

PROCESSED_FIXES_TABLE = "handled_name_fixes"

_TEAM_KEYS = ("home_team_key", "away_team_key")


def merge_spellings(store: TableStore, fixes: DataFrame) -> DataFrame:
    """Apply unprocessed name fixes (`fix_id`, `bad_name`, `good_name`) in one transaction.

    The latest fix for each name is used, ignoring fixes whose new name exceeds the length limit. Fixes are
    not transitive. Merged teams keep the key of the team that already had the target name, or else their
    lowest key. Resulting duplicate matches are deduplicated by keeping the lowest id. `handled_name_fixes`
    records each fix's outcome. Nothing is committed unless all key constraints still hold.

    Returns every match that has a renamed team or a duplicate, with the current values of its surviving record.
    """
    classified_fixes = _classify_name_fixes(store, fixes)
    team_mapping = materialize(
        _build_team_merge_mapping(
            store.read(TEAMS), classified_fixes.where("outcome = 'applied'")
        )
    )
    affected_matches = materialize(
        _find_affected_matches(store, team_mapping.where("is_affected"))
    )
    if not classified_fixes.isEmpty():
        changes = affected_matches.where("has_new_key OR match_id != kept_match_id")
        write_tasks = {
            "facts": lambda: update_rows(
                store,
                FACTS,
                changes,
                "match_id",
                _TEAM_KEYS,
                "match_id != kept_match_id",
            ),
            "teams": lambda: store.replace(
                TEAMS, team_mapping.where("team_key = old_key")
            ),
            "entries": lambda: store.append(PROCESSED_FIXES_TABLE, classified_fixes),
        }
        with store.transaction():
            run_concurrently(store.spark, write_tasks)
            materialized.mark_stale(store)
            integrity.verify_integrity(Star(store.read))

    match_columns = (*MATCH_NATURAL_KEY, *_TEAM_KEYS, "ft_home_goals", "ft_away_goals")
    outcomes = affected_matches.selectExpr(
        "match_id",
        "IF(match_id = kept_match_id, 'kept', 'removed') AS action",
        "old_home_team",
        "old_away_team",
        "kept_match_id",
    )
    stored_facts = store.read(FACTS).withColumnRenamed("match_id", "kept_match_id")
    surviving_facts = outcomes.join(
        bloom_prefilter(stored_facts, outcomes, ["kept_match_id"]), "kept_match_id"
    )
    return denormalize_facts(Star(store.read).around(surviving_facts)).select(
        *outcomes.columns, *match_columns
    )


def _classify_name_fixes(store: TableStore, fixes: DataFrame) -> DataFrame:
    """Return unprocessed fixes with their `outcome`: 'too_long', 'superseded', 'no_such_team' or 'applied'."""
    fixes = fixes.select("fix_id", "bad_name", "good_name")
    if PROCESSED_FIXES_TABLE in store.tables():
        fixes = fixes.join(store.read(PROCESSED_FIXES_TABLE), "fix_id", "left_anti")
    is_too_long = f"length(good_name) > {MAX_LENGTH['home_team']}"
    latest_fix_ids = (
        fixes.where(f"NOT {is_too_long}")
        .groupBy("bad_name")
        .agg(*aliased_exprs(latest_id="max(fix_id)"))
    )
    teams = store.read(TEAMS).withColumnRenamed("team_name", "bad_name")
    outcome_expr = f"""CASE WHEN {is_too_long} THEN 'too_long' WHEN fix_id < latest_id THEN 'superseded'
                       WHEN team_key IS NULL THEN 'no_such_team' ELSE 'applied' END AS outcome"""
    enriched_fixes = fixes.join(latest_fix_ids, "bad_name", "left").join(
        teams, "bad_name", "left"
    )
    classified_fixes, counts = materialize_with_metrics(
        enriched_fixes.selectExpr(*fixes.columns, outcome_expr),
        new="count(*)",
        ignored="count_if(outcome != 'applied')",
    )
    level = logging.WARNING if counts["ignored"] else logging.INFO
    log.log(
        level,
        "Ignored %d of %d new repairs; %s says why.",
        counts["ignored"],
        counts["new"],
        PROCESSED_FIXES_TABLE,
    )
    return classified_fixes


def _build_team_merge_mapping(teams: DataFrame, fixes: DataFrame) -> DataFrame:
    """Map each team's old key and name to its new ones, flagging renamed teams and the teams they merge with."""
    renamed_teams = teams.join(
        fixes, F.expr("team_name = bad_name"), "left"
    ).selectExpr(
        "team_key AS old_key",
        "team_name AS old_name",
        "coalesce(good_name, team_name) AS team_name",
    )
    agg_exprs = aliased_exprs(
        team_key="coalesce(min(old_key) FILTER (WHERE old_name = team_name), min(old_key))",
        is_affected="bool_or(old_name != team_name)",
    )
    return renamed_teams.join(
        renamed_teams.groupBy("team_name").agg(*agg_exprs), "team_name"
    )


def _find_affected_matches(store: TableStore, affected_teams: DataFrame) -> DataFrame:
    """Return the matches that have a renamed team or a duplicate, with their new keys and `kept_match_id`."""
    matches = store.read_located(FACTS).select("match_id", "file", *MATCH_KEYS)
    for side in ("home", "away"):
        side_mapping = affected_teams.selectExpr(
            f"old_key AS {side}_team_key",
            f"struct(team_key, team_name, old_name) AS {side}",
        )
        matches = matches.join(side_mapping, f"{side}_team_key", "left")
    with_old_names = Star(store.read).with_both_team_names(
        matches.where("home IS NOT NULL OR away IS NOT NULL")
    )
    remap_exprs = aliased_exprs(
        old_home_team="home_team",
        old_away_team="away_team",
        home_team_key="coalesce(home.team_key, home_team_key)",
        away_team_key="coalesce(away.team_key, away_team_key)",
        has_new_key="home.team_key != home_team_key OR away.team_key != away_team_key",
        is_renamed="home.team_name != home.old_name OR away.team_name != away.old_name",
    )
    remapped_matches = materialize(
        with_old_names.select("match_id", "file", "date_key", *remap_exprs)
    )
    match_groups = remapped_matches.groupBy(*MATCH_KEYS).agg(
        *aliased_exprs(kept_match_id="min(match_id)", copies="count(*)")
    )
    return remapped_matches.join(match_groups, list(MATCH_KEYS)).where(
        "is_renamed OR copies > 1"
    )
