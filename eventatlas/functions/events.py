"""Column expressions for event family, location, intensity and trend."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import col, expr

from eventatlas.config import TREND_DOWN_THRESHOLD, TREND_UP_THRESHOLD, BoundingBox

LAT, LONG = "actiongeo_lat", "actiongeo_long"

# The first two characters of the event code.
FAMILY_SQL = "substring(eventcode, 1, 2)"

# Signed Goldstein scale, and mentions times its magnitude. Both are null if an input is missing.
GOLDSTEIN_SCALE_SQL = "nanvl(goldsteinscale, NULL)"
INTENSITY_SQL = f"(nummentions * abs({GOLDSTEIN_SCALE_SQL}))"


def in_families(families: Sequence[str]) -> Column:
    """Check whether the event is in any of `families`, using prefix filters to allow pushdown."""
    code = col("eventcode")
    return reduce(operator.or_, (code.startswith(prefix) for prefix in families))


def has_coordinates() -> Column:
    """Check that neither coordinate is null or NaN."""
    return expr(
        " AND ".join(
            f"{name} IS NOT NULL AND NOT isnan({name})" for name in (LAT, LONG)
        )
    )


def in_box(bbox: BoundingBox) -> Column:
    """Check whether the event is within the bounding box. Null or NaN coordinates never match."""
    return expr(
        f"{LAT} BETWEEN {bbox.south}D AND {bbox.north}D"
        f" AND {LONG} BETWEEN {bbox.west}D AND {bbox.east}D"
    )


def classify_trend(
    current: str,
    previous: str,
    up_threshold: float = TREND_UP_THRESHOLD,
    down_threshold: float = TREND_DOWN_THRESHOLD,
) -> Column:
    """Classify the ratio of two columns as 'up', 'down' or 'flat'. Any increase from zero is 'up'.

    Thresholds are compared with the ratio because of floating-point rounding: 115 / 100 does not
    exceed 1.15, but 115 does exceed 100 * 1.15.
    """
    return expr(f"""
        CASE WHEN {previous} = 0 THEN if({current} > 0, 'up', 'flat')
             WHEN {current} / {previous} > {up_threshold}D THEN 'up'
             WHEN {current} / {previous} < {down_threshold}D THEN 'down'
             ELSE 'flat' END
    """)
