"""Audits that find gaps in the team name fixes table.

Each audit first aggregates the feed to distinct names, so a very frequent team costs no more than any other.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.feed import cleaning
from touchline.functions import cells, names
from touchline.functions.columns import aliased_exprs
from touchline.operators.ranking import with_row_numbers
from touchline.plans.lineage import materialize
from touchline.schema import MAX_LENGTH


def find_non_ascii_names(feed: DataFrame, fixes: DataFrame) -> DataFrame:
    """Return team names from complete rows that are still non-ASCII after repair, numbered in sort order."""
    name_counts = _count_feed_team_names(
        feed.where(f"NOT ({cleaning.MISSING_CRITICAL_VALUE_SQL})")
    )
    non_ascii_names = (
        cleaning.repair_name(name_counts, "team_name", fixes)
        .where(names.has_non_ascii("team_name"))
        .groupBy("team_name")
        .agg(*aliased_exprs(appearances="sum(appearances)"))
    )
    return with_row_numbers(non_ascii_names, "team_name", "sort_position")


def find_encoding_repairs(
    feed: DataFrame, fixes: DataFrame, teams: DataFrame
) -> DataFrame:
    """Propose repairs for names that look like UTF-8 decoded as Windows-1252, flagging known fixes and teams."""
    mojibake_names = (
        _count_feed_team_names(feed)
        .withColumnRenamed("team_name", "damaged_name")
        .withColumn("proposed_name", names.repair_mojibake("damaged_name"))
        .where("proposed_name IS NOT NULL")
    )
    existing_fixes = fixes.selectExpr("bad_name AS damaged_name", "good_name")
    existing_teams = teams.selectExpr("team_name AS proposed_name", "team_key")
    return (
        mojibake_names.join(existing_fixes, "damaged_name", "left")
        .join(existing_teams, "proposed_name", "left")
        .select(
            "damaged_name",
            "proposed_name",
            "appearances",
            *aliased_exprs(
                already_listed="good_name IS NOT NULL",
                proposal_stored="team_key IS NOT NULL",
            ),
        )
    )


def find_similar_names(
    feed: DataFrame, fixes: DataFrame, teams: DataFrame, as_of: date
) -> DataFrame:
    """Return all pairs of warehouse or feed team names within edit distance 1, ignoring case and accents."""
    name_counts = _count_feed_team_names(
        feed.where(cleaning.first_failed_rule(as_of).isNull())
    )
    spellings = materialize(
        cleaning.repair_name(name_counts, "team_name", fixes)
        .selectExpr("team_name AS name", "false AS stored")
        .unionByName(teams.selectExpr("team_name AS name", "true AS stored"))
        .where(f"length(name) BETWEEN 1 AND {MAX_LENGTH['home_team']}")
        .groupBy("name")
        .agg(*aliased_exprs(stored="bool_or(stored)"))
        .select(
            names.fold_case_and_accents("name").alias("form"),
            F.struct("name", "stored").alias("spelling"),
        )
    )
    pairs = (
        _find_pairs_within_one_edit(spellings.select("form").distinct())
        .join(spellings, "form")
        .join(spellings.toDF("other_form", "other"), "other_form")
        .where("distance = 1 OR spelling.name < other.name")
    )
    return pairs.selectExpr(
        "least(spelling, other) AS a", "greatest(spelling, other) AS b", "distance"
    ).selectExpr(
        "a.name AS name_a",
        "b.name AS name_b",
        "distance",
        "a.stored AS a_stored",
        "b.stored AS b_stored",
    )


def _count_feed_team_names(feed: DataFrame) -> DataFrame:
    """Count the `appearances` of each trimmed `team_name` across the home and away columns."""
    return (
        feed.select(F.explode(F.array(*cleaning.TEAM_COLUMNS)).alias("cell"))
        .where(f"NOT {cells.is_missing('cell')}")
        .groupBy(names.strip("cell").alias("team_name"))
        .agg(*aliased_exprs(appearances="count(*)"))
    )


def _find_pairs_within_one_edit(normalised_names: DataFrame) -> DataFrame:
    """Return each `form` paired with itself at distance 0, plus each pair at edit distance 1 exactly once.

    Two forms differ by one substitution iff deleting the same position makes them equal, and by one
    insertion iff a deletion turns one into the other. Both cases are equi-joins with no false
    positives, so candidate pairs need no verification step.
    """
    deletions = (
        normalised_names.where("form != ''")
        .selectExpr("form", "explode(sequence(1, length(form))) AS position")
        .withColumn(
            "rest",
            F.expr("concat(left(form, position - 1), substr(form, position + 1))"),
        )
        # Size estimates ignore `explode`, so Spark might otherwise broadcast fifty times the estimated size.
        .hint("merge")
    )
    substitutions = deletions.join(
        deletions.withColumnRenamed("form", "other_form"), ["position", "rest"]
    )
    deletion_variants = deletions.selectExpr("form", "rest AS other_form")
    insertions = deletion_variants.join(
        normalised_names.toDF("other_form"), "other_form", "left_semi"
    ).distinct()
    one_edit_pairs = (
        substitutions.where("form < other_form")
        .select("form", "other_form")
        .unionByName(insertions)
    )
    self_pairs = normalised_names.selectExpr(
        "form", "form AS other_form", "0 AS distance"
    )
    return one_edit_pairs.withColumn("distance", F.lit(1)).unionByName(self_pairs)
