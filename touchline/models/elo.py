"""Elo-style ratings computed from results alone, so teams with no rating in the source data also get one."""

from pyspark.sql import DataFrame

from touchline.functions.columns import aliased_exprs
from touchline.functions.dates import MATCH_YEAR
from touchline.functions.scores import expected_score
from touchline.operators.sides import unpivot_sides, filter_decided_matches
from touchline.plans.lineage import materialize, scratch_path, scratch_store
from touchline.sources.tables import Star

INITIAL_RATING = 1500
# The yearly rating change is YEAR_WEIGHT * (score - expected score) / (matches + DAMPING_MATCHES).
YEAR_WEIGHT = 400
DAMPING_MATCHES = 10

_RATING_DIFF = (
    f"nvl(own.rating, {INITIAL_RATING}) - nvl(other.rating, {INITIAL_RATING})"
)

# Applies one year of results, returning the new rating and that year's match count for every team seen so far.
_YEARLY_UPDATE_SQL = f"""
    WITH surprises AS (
        SELECT pair.*, score - pair.matches * {expected_score(_RATING_DIFF)} AS surprise
        FROM {{pairs}} pair
        LEFT JOIN {{ratings}} own ON own.team_key = pair.team_key
        LEFT JOIN {{ratings}} other ON other.team_key = pair.opponent_key
    ), terms AS (
        SELECT stack(2, team_key, surprise, opponent_key, -surprise) AS (team_key, surprise), matches, NULL AS rating
        FROM surprises
        UNION ALL
        SELECT team_key, 0, 0, rating FROM {{ratings}}
    )
    SELECT team_key, sum(matches) AS matches,
           nvl(max(rating), {INITIAL_RATING})
               + {YEAR_WEIGHT} * sum(surprise) / (sum(matches) + {DAMPING_MATCHES}) AS rating
    FROM terms
    GROUP BY team_key
"""


def elo_from_results(star: Star) -> DataFrame:
    """Return each team's decided match count and year-end rating for every year in which it has a decided match.

    Ratings are constant within a year, so the fact table is scanned once and aggregated by year and team
    pair. Each year then takes one job over that year's pairs and the previous year's ratings.
    """
    spark = star.facts.sparkSession
    pairs = (
        unpivot_sides(filter_decided_matches(star.facts))
        .where("team_key < opponent_key")
        .groupBy(*aliased_exprs(year=MATCH_YEAR), "team_key", "opponent_key")
        .agg(
            *aliased_exprs(
                matches="count(*)", score="count_if(won) + count_if(drawn) / 2"
            )
        )
    )
    store = scratch_store(spark, "pairs")
    with store.transaction():
        store.create("pairs", pairs.schema, partition_by="year")
        store.append("pairs", pairs)

    years = store.partitions("pairs")
    ratings_path = scratch_path(spark, "ratings")
    ratings = empty_ratings = pairs.selectExpr(
        "team_key", "matches", "score AS rating", "year"
    ).where("false")
    for year in years:
        updated_ratings = spark.sql(
            _YEARLY_UPDATE_SQL, pairs=store.read("pairs", [year]), ratings=ratings
        )
        ratings = materialize(updated_ratings, f"{ratings_path}/year={year}")
    history = (
        spark.read.schema(empty_ratings.schema).parquet(ratings_path)
        if years
        else empty_ratings
    )
    return star.with_team_name(history.where("matches > 0")).select(
        "team_name", "year", "matches", "rating"
    )
