"""Weekly event counts adjusted for reporting delay.

Recent weeks are always undercounted, because late reports are still missing. A plain histogram of
delays would underestimate this, since long delays are only observable for older dates. Completeness
after a given delay is therefore estimated for right-truncated data (Lawless, "Adjustments for
reporting delays and the prediction of occurred but not reported events", 1994).

Delays longer than the table's history are unobservable, so the adjustment is too small with less
than a year of events.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, datediff, desc, greatest, lit, product

from eventatlas.functions.dates import date_literal, utc_date
from eventatlas.functions.numbers import aliased_exprs, sums_or_zero
from eventatlas.plans.scoring import INDEX_KEYS, load_scored_events, sum_aggregates
from eventatlas.sources.workspace import materialise_with_metrics


def estimate_completeness(arrivals: DataFrame) -> DataFrame:
    """Estimate `completeness`, the share of a day's events reported by each `age` in days.

    `arrivals` counts `events` by `delay` and by the `age` of their date, where `age >= delay`. The
    result has one row per distinct delay or age, so its size is bounded by the date range.
    """
    counts = (
        arrivals.selectExpr(
            "stack(2, delay, events, 0L, age, 0L, events) AS (age, came, aged)"
        )
        .groupBy("age")
        .agg(*sums_or_zero(came="came", aged="aged"))
    )
    # Share that arrived earlier, among events at least this old with at most this delay.
    at_risk = F.sum(col("came") - col("aged")).over(Window.orderBy("age")) + col("aged")
    factors = counts.withColumn("sooner", 1 - col("came") / at_risk)
    longer_delays_window = Window.orderBy(desc("age")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    completeness = coalesce(product("sooner").over(longer_delays_window), lit(1.0))
    return factors.select("age", completeness.alias("completeness"))


def nowcast(scored_events: DataFrame) -> DataFrame:
    """Return the reported and expected final event counts per week and province.

    Age is measured up to the latest arrival date; events dated after it get an age of zero.
    The expected count is null if a day's completeness cannot be estimated from observed delays.
    """
    arrival_date = utc_date("added_at").alias("arrival_date")
    daily, metrics = materialise_with_metrics(
        sum_aggregates(
            scored_events.filter("events > 0"), *INDEX_KEYS, "event_date", arrival_date
        ),
        today="max(arrival_date)",
    )
    end_dates = {"delay": col("arrival_date"), "age": date_literal(metrics["today"])}
    arrivals = daily.withColumns(
        {
            name: greatest(datediff(end, "event_date"), lit(0))
            for name, end in end_dates.items()
        }
    )
    grouped = arrivals.join(estimate_completeness(arrivals), "age").groupBy(*INDEX_KEYS)
    expected_expr = (
        "if(min(completeness) > 0, sum(try_divide(events, completeness)), NULL)"
    )
    return grouped.agg(
        *aliased_exprs(reported_events="sum(events)", expected_events=expected_expr)
    )


def nowcast_weekly_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each province's final weekly event counts, including late-arriving reports."""
    return nowcast(load_scored_events(spark, data_dir))
