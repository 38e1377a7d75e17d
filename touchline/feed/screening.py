"""Single-pass validation and parsing of the raw feed, the first step of every load."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.feed import cleaning
from touchline.functions import cells
from touchline.functions.columns import aliased_exprs
from touchline.functions.dates import date_to_key
from touchline.plans.lineage import materialize_with_metrics
from touchline.plans.shaping import repartition_if_small
from touchline.schema import FEED_COLUMNS, SOURCE_COLUMNS
from touchline.sources.tables import require_columns

log = logging.getLogger(__name__)

COLUMN_LIMIT_REASON = "column_limit"
REJECTION_REASONS = (*cleaning.VALIDATION_RULES, COLUMN_LIMIT_REASON)


@dataclass(frozen=True)
class Extent:
    """Row count, date range and source row ID range of the rows submitted to the warehouse."""

    rows: int
    first_day: date | None
    last_day: date | None
    first_row_id: int | None
    last_row_id: int | None

    @staticmethod
    def aggregates(condition: str = "true") -> dict[str, str]:
        """Return a SQL aggregate for each field, computed over the rows matching `condition`."""
        return {
            "rows": f"count_if({condition})",
            "first_day": f"min(IF({condition}, match_date, NULL))",
            "last_day": f"max(IF({condition}, match_date, NULL))",
            "first_row_id": f"min(IF({condition}, row_id, NULL))",
            "last_row_id": f"max(IF({condition}, row_id, NULL))",
        }

    @classmethod
    def of(cls, matches: DataFrame) -> "Extent":
        """Compute the extent of typed feed rows."""
        return cls(**matches.agg(*aliased_exprs(**cls.aggregates())).first().asDict())

    @property
    def row_ids(self) -> tuple[int, int]:
        return self.first_row_id, self.last_row_id

    @property
    def date_keys(self) -> tuple[int | None, int | None]:
        return (
            (date_to_key(self.first_day), date_to_key(self.last_day))
            if self.rows
            else (None, None)
        )


@dataclass(frozen=True)
class ValidatedFeed:
    """All feed rows, cleaned, typed and materialized to shared storage."""

    rows: DataFrame
    """`reason` is null for loadable rows, and `delivered` holds a rejected row's raw values."""
    dropped: dict[str, int]
    """The number of rejected rows for each reason."""
    extent: Extent
    """The extent of the loadable rows."""
    suspect_rows: int
    """The number of complete rows with a non-ASCII team name."""

    @property
    def received(self) -> int:
        return self.extent.rows + sum(self.dropped.values())

    @property
    def loadable(self) -> DataFrame:
        return self.rows.where("reason IS NULL").drop("reason", "delivered")

    @property
    def rejected(self) -> DataFrame:
        raw_columns = {
            name: F.expr(f"delivered[{index}]")
            for index, name in enumerate(SOURCE_COLUMNS)
        }
        return (
            self.rows.where("reason IS NOT NULL")
            .withColumns(raw_columns)
            .drop("delivered")
        )

    def missing_cells(self) -> dict[str, int]:
        """Count and log the missing values in each source column, including those in rejected rows."""
        null_counts_sql = ", ".join(
            f"count(*) - count({name})" for name in SOURCE_COLUMNS
        )
        loadable_counts = self.loadable.selectExpr(
            f"posexplode(array({null_counts_sql}))"
        )
        rejected_groups = (
            self.rows.selectExpr("posexplode(delivered)")
            .where(cells.is_missing("col"))
            .groupBy("pos")
        )
        counts = dict.fromkeys(SOURCE_COLUMNS, 0)
        for position, count in loadable_counts.union(rejected_groups.count()).collect():
            counts[SOURCE_COLUMNS[position]] += count
        for name, count in counts.items():
            log.info(
                "Missing cells in %-14s %5.1f%%",
                name,
                100 * count / max(self.received, 1),
            )
        return counts


def validate_feed(
    feed: DataFrame, fixes: DataFrame, as_of: date | None
) -> ValidatedFeed:
    """Validate and cast all rows, and log how many each rule drops.

    Parsing text is the expensive part of a load, so it happens once; downstream steps read typed columns.
    """
    require_columns(feed, FEED_COLUMNS)
    raw_values = F.expr(f"array({', '.join(SOURCE_COLUMNS)})")
    flagged = repartition_if_small(feed).withColumns(
        {"delivered": raw_values, "reason": cleaning.first_failed_rule(as_of)}
    )
    typed = (
        cleaning.with_typed_measures(
            cleaning.with_clean_names(
                cleaning.with_normalised_text_and_date(flagged), fixes
            )
        )
        .withColumn(
            "reason",
            F.expr(f"coalesce(reason, IF(fit, NULL, '{COLUMN_LIMIT_REASON}'))"),
        )
        .withColumn("delivered", F.expr("IF(reason IS NULL, NULL, delivered)"))
        .drop("fit")
    )
    count_exprs = {
        reason: f"count_if(reason = '{reason}')" for reason in REJECTION_REASONS
    }
    names_sql = "concat(home_team, away_team)"
    non_ascii_sql = f"count_if(NOT reason <=> 'null_critical' AND octet_length({names_sql}) > length({names_sql}))"
    rows, metrics = materialize_with_metrics(
        typed,
        **count_exprs,
        suspect=non_ascii_sql,
        **Extent.aggregates("reason IS NULL"),
    )
    dropped = {reason: metrics.pop(reason) for reason in REJECTION_REASONS}
    non_ascii_count = metrics.pop("suspect")
    validated = ValidatedFeed(rows, dropped, Extent(**metrics), non_ascii_count)

    remaining = validated.received
    for reason, count in dropped.items():
        log.info(
            "Rule %s: %d -> %d rows (dropped %d).",
            reason,
            remaining,
            remaining - count,
            count,
        )
        remaining -= count
    return validated
