"""Split a table into contiguous ranges of roughly equal size."""

from pyspark.sql import DataFrame


def compute_slice_bounds(
    df: DataFrame, order_col: str, num_slices: int
) -> list[tuple[int, int]]:
    """Return up to `num_slices` ascending, inclusive ranges of an integer column that cover all rows."""
    percentiles_sql = ", ".join(
        f"{(index + 1) / num_slices}D" for index in range(num_slices)
    )
    min_value, max_value, quantiles = df.selectExpr(
        f"min({order_col})",
        f"max({order_col})",
        f"percentile_approx({order_col}, array({percentiles_sql}))",
    ).first()
    if min_value is None:
        return []
    upper_bounds = sorted(
        {bound for bound in quantiles[:-1] if min_value <= bound < max_value}
        | {max_value}
    )
    return list(
        zip(
            [min_value, *(bound + 1 for bound in upper_bounds[:-1])],
            upper_bounds,
            strict=True,
        )
    )
