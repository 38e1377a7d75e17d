"""Shorthand for building lists of aliased SQL expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def aliased_exprs(**expressions: str) -> list[Column]:
    """Build columns for `select` or `agg`: `aliased_exprs(wins="count_if(won)")` gives `count_if(won) AS wins`."""
    return [F.expr(f"{sql} AS `{alias}`") for alias, sql in expressions.items()]
