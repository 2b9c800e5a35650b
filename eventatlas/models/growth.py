"""Estimate each area's long-run weekly growth by Poisson regression of weekly counts on time.

With mean exp(a + b * t), the likelihood is maximised when the mean time of the weeks, weighted by
exp(b * t), equals the area's mean event time. One aggregation therefore yields the sufficient
statistics, and b is found by bisection, since the weighted mean increases with b.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, exp, expr, lit, try_divide, when

from eventatlas.functions.dates import date_literal
from eventatlas.plans.scoring import load_scored_events
from eventatlas.plans.series import aggregate_by_week

# 64-bit counts cannot produce a steeper slope, and this many steps give a precision of 1e-13.
MAX_SLOPE = 64
BISECTION_STEPS = 50

_SLOPE_SQL = f"""
    aggregate(sequence(1, {BISECTION_STEPS}), 0D, (slope, halving) ->
        slope - {MAX_SLOPE} / pow(2, halving) * signum(aggregate(times, 0D, (moment, t) ->
            moment + (t - mean_time) * exp(slope * (t - mean_time)))))
"""


def fit_growth(scored_events: DataFrame) -> DataFrame:
    """Return each area's event count and `weekly_growth`, exp(b), over the observed weeks.

    Growth is null if no finite estimate exists: with no events, or all in the first or last week.
    """
    weekly, weeks = aggregate_by_week(scored_events, "pcode")
    first_week = date_literal(min(weeks, default=None))
    last_week = date_literal(max(weeks, default=None))
    elapsed_weeks = datediff("week", first_week) / 7
    active_week = when(col("events") > 0, col("week"))
    area_stats = weekly.groupBy("pcode").agg(
        F.sum("events").alias("event_count"),
        try_divide(F.sum(col("events") * elapsed_weeks), F.sum("events")).alias(
            "mean_time"
        ),
        ((F.max(active_week) > first_week) & (F.min(active_week) < last_week)).alias(
            "has_maximum"
        ),
    )
    week_offsets = lit([(week - weeks[0]).days / 7 for week in weeks]).cast(
        "array<double>"
    )
    growth = when(col("has_maximum"), exp(expr(_SLOPE_SQL))).alias("weekly_growth")
    return area_stats.withColumn("times", week_offsets).select(
        "pcode", "event_count", growth
    )


def district_growth_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each area's long-run weekly event growth, a less noisy signal than the 30-day trend."""
    return fit_growth(load_scored_events(spark, data_dir))
