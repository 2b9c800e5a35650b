"""District comparisons, trends and rankings for the last 30 days versus the previous 30.

Periods are anchored to the latest date in the data rather than the current date, so a stalled
feed still shows its last known state.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    date_sub,
    datediff,
    desc,
    explode,
    lead,
    least,
    row_number,
    sequence,
    when,
)

from eventatlas.config import PERIOD_DAYS, RECENT_DAYS
from eventatlas.functions.dates import Day, date_literal
from eventatlas.functions.events import classify_trend
from eventatlas.functions.numbers import round_half_even, sums_or_zero
from eventatlas.operators.ranking import top_k
from eventatlas.parallel import repartition_by_keys
from eventatlas.plans.scoring import (
    load_scored_events,
    summarise_districts,
    sum_aggregates,
)
from eventatlas.sources import schemas
from eventatlas.sources.workspace import materialise_with_metrics

TOP_DISTRICTS = 25
PERIOD_METRICS = ("curr_intensity", "curr_events", "prev_intensity", "prev_events")
TIE_BREAK_COLUMNS = ("district_name", "pcode", "province_name")

DISTRICT_TABLE_SCHEMA = schemas.schema(
    district_name=schemas.TEXT,
    province_name=schemas.TEXT,
    event_count=schemas.LONG,
    total_intensity=schemas.DOUBLE,
    curr_events=schemas.LONG,
    curr_intensity=schemas.DOUBLE,
    prev_events=schemas.LONG,
    prev_intensity=schemas.DOUBLE,
    week_events=schemas.LONG,
    week_intensity=schemas.DOUBLE,
    trend=schemas.TEXT,
)


def get_latest_date(events: DataFrame) -> date | None:
    """Return the latest `event_date`, scored or not. As a literal, it lets scans prune old data."""
    return events.agg(F.max("event_date")).first()[0]


def aggregate_by_day(
    aggregates: DataFrame, key: str
) -> tuple[DataFrame, date | None, date | None]:
    """Return materialised totals per key and day, and the earliest and latest date, in one scan."""
    daily, metrics = materialise_with_metrics(
        sum_aggregates(aggregates, key, "event_date"),
        earliest="min(event_date)",
        latest="max(event_date)",
    )
    return daily, metrics["earliest"], metrics["latest"]


def aggregate_periods(
    aggregates: DataFrame,
    keys: Sequence[str],
    latest_date: Day,
    period_days: int = PERIOD_DAYS,
    recent_days: int = RECENT_DAYS,
) -> DataFrame:
    """Sum `intensity` and `events` per key and period in one aggregation, without rounding.

    Columns are prefixed by period: `curr` is the `period_days` ending on `latest_date`, `prev` the
    `period_days` before that, and `week` the last `recent_days`. Keys with no rows in any period
    are omitted.
    """
    period_predicates = {
        "curr": f"age < {period_days}",
        "prev": f"age >= {period_days} AND age < {2 * period_days}",
        "week": f"age < {recent_days}",
    }
    sum_exprs = {
        f"{period}_{measure}": f"if({in_period}, {measure}, NULL)"
        for period, in_period in period_predicates.items()
        for measure in ("intensity", "events")
    }
    event_date = col("event_date")
    end_date = date_literal(latest_date)
    recent = aggregates.filter(
        (event_date > date_sub(end_date, max(2 * period_days, recent_days)))
        & (event_date <= end_date)
    )
    return (
        recent.withColumn("age", datediff(end_date, event_date))
        .groupBy(*keys)
        .agg(*sums_or_zero(**sum_exprs))
    )


def with_change_and_trend(period_totals: DataFrame) -> DataFrame:
    """Round both periods' intensities, and add `intensity_change` and `trend`.

    The change uses the unrounded sums, while the trend uses the rounded values shown to users.
    """
    rounded = period_totals.withColumns(
        {
            "intensity_change": round_half_even("curr_intensity - prev_intensity", 2),
            "curr_intensity": round_half_even("curr_intensity", 2),
            "prev_intensity": round_half_even("prev_intensity", 2),
        }
    )
    return rounded.withColumn(
        "trend", classify_trend("curr_intensity", "prev_intensity")
    )


def compare_periods(
    aggregates: DataFrame,
    latest_date: Day,
    within: Sequence[str] = (),
    period_days: int = PERIOD_DAYS,
) -> DataFrame:
    """Compare the current and previous periods, grouped by area code and any `within` keys."""
    period_totals = aggregate_periods(
        aggregates, [*within, "pcode"], latest_date, period_days
    )
    return with_change_and_trend(period_totals).select(
        *within, *schemas.PERIOD_COMPARISON.names
    )


def build_district_table(
    summary: DataFrame, period_totals: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Left-join the district summary to `aggregate_periods` output by code and rank by intensity."""
    join_keys = [*within, "pcode"]
    metric_columns = [*PERIOD_METRICS, "week_intensity", "week_events"]
    joined = summary.join(
        period_totals.select(*join_keys, *metric_columns), join_keys, "left"
    ).fillna(0, metric_columns)
    # There is one row per district, so the window stays small regardless of event volume.
    by_intensity = Window.partitionBy(*within).orderBy(
        desc("total_intensity"), *TIE_BREAK_COLUMNS
    )
    rank = row_number().over(by_intensity)
    ranked = with_change_and_trend(joined).withColumns(
        {"rank": rank, "week_intensity": round_half_even("week_intensity", 2)}
    )
    intensity_columns = [
        name for name in DISTRICT_TABLE_SCHEMA.names if name.endswith("_intensity")
    ]
    rounded = ranked.withColumns(
        {name: round_half_even(name, 1) for name in intensity_columns}
    )
    return rounded.select(*within, "rank", *DISTRICT_TABLE_SCHEMA.names)


def rank_districts(
    summary: DataFrame, k: int = TOP_DISTRICTS, within: Sequence[str] = ()
) -> DataFrame:
    """Return the top `k` districts by event count and the top `k` by total intensity."""
    measures = summary.selectExpr(
        *within,
        *TIE_BREAK_COLUMNS,
        "stack(2, 'count', double(event_count), 'intensity', total_intensity) AS (measure, value)",
    )
    ranked = top_k(
        measures, k, [desc("value"), *TIE_BREAK_COLUMNS], [*within, "measure"]
    )
    return ranked.select(
        *within, "measure", "rank", "district_name", "province_name", "value"
    )


def find_rank_movers(comparison: DataFrame, k: int = TOP_DISTRICTS) -> DataFrame:
    """Return areas in either period's top `k`, with both ranks. Zero intensity has a null rank."""

    def rank_by(intensity_column: str) -> Column:
        position = row_number().over(Window.orderBy(desc(intensity_column), "pcode"))
        return when(col(intensity_column) > 0, position)

    ranked = comparison.select(
        "pcode",
        "curr_intensity",
        "prev_intensity",
        rank_by("curr_intensity").alias("curr_rank"),
        rank_by("prev_intensity").alias("prev_rank"),
    )
    is_top = col("curr_rank") <= k
    was_top = col("prev_rank") <= k
    movement = (
        when(is_top & was_top, "stayed").when(is_top, "entered").otherwise("left")
    )
    return ranked.filter(is_top | was_top).withColumns(
        {"movement": movement, "places_gained": col("prev_rank") - col("curr_rank")}
    )


def backfill_trends(aggregates: DataFrame, period_days: int = PERIOD_DAYS) -> DataFrame:
    """Compute each area's comparison and trend as of every date with two full periods of history.

    Date gaps are zero-filled up to the area's next event date, or until its last event falls
    outside both periods. Each period is summed over its own window frame, so an old outlier cannot
    reduce the precision of later sums.
    """
    daily, earliest_date, latest_date = aggregate_by_day(aggregates, "pcode")
    lookback_days = 2 * period_days - 1
    first_as_of = earliest_date and earliest_date + timedelta(days=lookback_days)

    next_event_date = lead("event_date").over(
        Window.partitionBy("pcode").orderBy("event_date")
    )
    fill_end_date = least(
        date_sub(next_event_date, 1),
        date_add("event_date", lookback_days),
        date_literal(latest_date),
    )
    gap_filled = (
        repartition_by_keys(daily, "pcode")
        .withColumn("until", fill_end_date)
        .withColumn("as_of", explode(sequence("event_date", "until")))
        .selectExpr(
            "pcode",
            "as_of",
            "unix_date(as_of) AS day_no",
            "if(as_of = event_date, intensity, 0) AS intensity",
            "if(as_of = event_date, events, 0) AS events",
        )
    )

    def build_rolling_sum_sql(measure: str, offset_days: int) -> str:
        frame = f"RANGE BETWEEN {offset_days + period_days - 1} PRECEDING AND {offset_days} PRECEDING"
        return (
            f"nvl(sum({measure}) OVER (PARTITION BY pcode ORDER BY day_no {frame}), 0)"
        )

    sum_exprs = [
        f"{build_rolling_sum_sql(measure, offset_days)} AS {period}_{measure}"
        for period, offset_days in (("curr", 0), ("prev", period_days))
        for measure in ("intensity", "events")
    ]
    period_totals = gap_filled.selectExpr("as_of", "pcode", *sum_exprs)
    complete_periods = period_totals.filter(col("as_of") >= date_literal(first_as_of))
    return with_change_and_trend(complete_periods).select(
        "as_of", "pcode", *PERIOD_METRICS, "trend"
    )


def period_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each area's last 30 days with the previous 30 days."""
    scored_events = load_scored_events(spark, data_dir)
    return compare_periods(scored_events, get_latest_date(scored_events))


def district_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each district's trend and its total, 30-day, previous-period and seven-day metrics."""
    scored_events = load_scored_events(spark, data_dir)
    period_totals = aggregate_periods(
        scored_events, ["pcode"], get_latest_date(scored_events)
    )
    return build_district_table(summarise_districts(scored_events), period_totals)


def top_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 25 districts by event count and the top 25 by total intensity."""
    return rank_districts(summarise_districts(load_scored_events(spark, data_dir)))


def district_rank_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find areas that entered, left or moved within the top 25 from one period to the next."""
    return find_rank_movers(period_comparison(spark, data_dir))


def backfill_trend_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the 30-day comparison and trend for every past day, to replay the map over time."""
    return backfill_trends(load_scored_events(spark, data_dir))
