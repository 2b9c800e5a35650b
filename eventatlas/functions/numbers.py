"""Numeric helpers for missing values, rounding, sums and rolling means."""

from pyspark.sql import Column, WindowSpec
from pyspark.sql.functions import avg, count, expr, when


def aliased_exprs(**expressions: str) -> list[Column]:
    """Convert named SQL expressions to aliased columns for use in `agg`."""
    return [
        expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def sums_or_zero(**values: str) -> list[Column]:
    """Build aliased sums that return 0 instead of null for empty or all-null input."""
    return aliased_exprs(
        **{name: f"coalesce(sum({value}), 0)" for name, value in values.items()}
    )


def nan_to_null(value: str) -> Column:
    """Replace NaN with null. Spark would otherwise count it and sort it above every number."""
    return expr(f"nanvl({value}, NULL)")


def round_half_even(value: str, decimals: int) -> Column:
    """Scale the double by a power of ten, round ties to even and scale back.

    Spark's `round` and `bround` use the decimal representation instead, so they differ from
    NumPy on values such as 1.015. Adding zero normalises -0.0 to 0.0.
    """
    return expr(f"rint(({value}) * 1e{decimals}) / 1e{decimals} + 0D")


def rolling_mean(
    value: str, window: WindowSpec, window_size: int, min_rows: int = 1
) -> Column:
    """Average the last `window_size` rows of an ordered window; null below `min_rows` values."""
    frame = window.rowsBetween(1 - window_size, 0)
    mean = avg(value).over(frame)
    return mean if min_rows <= 1 else when(count(value).over(frame) >= min_rows, mean)
