"""Weekly time series at national, province and district level.

Series cover the *observed* weeks: those in which the table has at least one row. A week lost to
an outage is skipped rather than zero-filled, and rolling means span the gap. Unpartitioned windows
are only applied to data with one row per week.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    col,
    collect_set,
    desc,
    explode,
    lit,
    posexplode,
    row_number,
    try_element_at,
    when,
)

from eventatlas.config import FAMILIES, ROLLING_WEEKS
from eventatlas.functions.dates import Days, date_array
from eventatlas.functions.nesting import collect_sorted_map
from eventatlas.functions.numbers import rolling_mean, round_half_even
from eventatlas.operators.ranking import top_k
from eventatlas.plans.scoring import (
    build_province_index,
    load_scored_events,
    sum_aggregates,
)
from eventatlas.sources.workspace import materialise_with_metrics

TOP_PROVINCES = 8
TOP_DISTRICTS_PER_FAMILY = 20


def collect_observed_weeks(df: DataFrame) -> list[date]:
    """Collect the sorted distinct values of `week`. The date range bounds the result size."""
    return sorted(df.agg(collect_set("week")).first()[0])


def aggregate_by_week(
    aggregates: DataFrame, *keys: str
) -> tuple[DataFrame, list[date]]:
    """Return materialised aggregates per week and key, and the observed weeks, in one scan."""
    weekly, metrics = materialise_with_metrics(
        sum_aggregates(aggregates, "week", *keys), weeks="collect_set(week)"
    )
    return weekly, sorted(metrics["weeks"])


def fill_missing_weeks(
    weekly: DataFrame, keys: Sequence[str], weeks: Sequence[date]
) -> DataFrame:
    """Return `intensity` and `events` per key for each of `weeks`, zero-filling missing weeks.

    `weekly` must have one row per key and week. `week_no` is the zero-based index into `weeks`.
    """
    measures_by_week = collect_sorted_map("week", "struct(intensity, events)").alias(
        "seen"
    )
    histories = weekly.groupBy(*keys).agg(measures_by_week)
    return (
        histories.select(
            *keys, "seen", posexplode(date_array(weeks)).alias("week_no", "week")
        )
        .withColumn("figures", try_element_at("seen", "week"))
        .selectExpr(
            *keys,
            "week_no",
            "week",
            "coalesce(figures.intensity, 0) AS intensity",
            "coalesce(figures.events, 0) AS events",
        )
    )


def aggregate_national(
    province_index: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Sum the province index by week, so national totals match the published province values."""
    return province_index.groupBy(*within, "week").agg(
        round_half_even("sum(total_intensity)", 2).alias("intensity"),
        F.sum("event_count").alias("events"),
    )


def smooth_national_series(
    province_index: DataFrame,
    window_weeks: int = ROLLING_WEEKS,
    within: Sequence[str] = (),
) -> DataFrame:
    """Return national intensity with a rounded rolling mean that allows partial windows."""
    mean = rolling_mean(
        "intensity", Window.partitionBy(*within).orderBy("week"), window_weeks
    )
    smoothed = aggregate_national(province_index, within).withColumn("mean", mean)
    rounded = round_half_even("mean", 2).alias("rolling4")
    return smoothed.select(*within, "week", "intensity", rounded)


def build_national_trend(
    province_index: DataFrame, window_weeks: int = ROLLING_WEEKS
) -> DataFrame:
    """Return national intensity with a full-window rolling mean, overall mean and peak flag."""
    peak_window = Window.orderBy(desc("intensity"), "week")
    return aggregate_national(province_index).select(
        "week",
        "intensity",
        rolling_mean(
            "intensity", Window.orderBy("week"), window_weeks, min_rows=window_weeks
        ).alias("rolling4"),
        avg("intensity").over(Window.partitionBy()).alias("grand_mean"),
        (row_number().over(peak_window) == 1).alias("is_peak"),
    )


def select_distinct_keys(df: DataFrame, within: Sequence[str]) -> DataFrame:
    """Select the distinct `within` keys. With no keys, return one row even if `df` is empty."""
    if within:
        return df.select(*within).distinct()
    return df.sparkSession.range(1, numPartitions=1)


def smooth_family_series(
    aggregates: DataFrame,
    weeks: Days,
    families: Sequence[str] = FAMILIES,
    window_weeks: int = ROLLING_WEEKS,
    within: Sequence[str] = (),
) -> DataFrame:
    """Return zero-filled weekly events and intensity per family, with rolling means."""
    keys = [*within, "family"]
    zero_rows = (
        select_distinct_keys(aggregates, within)
        .select(*within, explode(lit(list(families))).alias("family"))
        .withColumn("week", explode(date_array(weeks)))
        .withColumns({"intensity": lit(0.0), "events": lit(0)})
    )
    family_rows = aggregates.filter(col("family").isin(*families)).select(
        *zero_rows.columns
    )
    family_window = Window.partitionBy(*keys).orderBy("week")
    rolling_measures = {"rolling4_count": "events", "rolling4_intens": "intensity"}
    smoothed = sum_aggregates(
        family_rows.unionByName(zero_rows), *keys, "week"
    ).withColumns(
        {
            name: rolling_mean(measure, family_window, window_weeks)
            for name, measure in rolling_measures.items()
        }
    )
    rounded = {
        name: round_half_even(name, 2) for name in ("intensity", *rolling_measures)
    }
    return smoothed.withColumns(rounded).select(*keys, "week", "events", *rounded)


def build_top_series(
    aggregates: DataFrame,
    label_col: str,
    measure: str,
    weeks: Days,
    k: int,
    within: Sequence[str] = (),
) -> DataFrame:
    """Return the top `k` labels by 'count' or 'intensity', with their weekly values in `data`.

    Only the top `k` are zero-filled across all weeks. Totals are rounded before ranking, so
    floating-point summation order cannot break a tie.
    """
    value = round_half_even({"count": "events", "intensity": "intensity"}[measure], 2)
    weekly = sum_aggregates(aggregates, *within, label_col, "week").withColumn(
        "value", value
    )
    histories = weekly.groupBy(*within, label_col).agg(
        round_half_even("sum(value)", 2).alias("total"),
        collect_sorted_map("week", "value").alias("seen"),
    )
    top_labels = top_k(histories, k, [desc("total"), label_col], within)
    return top_labels.withColumn("weeks", date_array(weeks)).selectExpr(
        *within,
        "rank",
        f"{label_col} AS label",
        "transform(weeks, week -> coalesce(try_element_at(seen, week), 0)) AS data",
    )


def aggregate_districts_weekly(
    aggregates: DataFrame, families: Sequence[str] = FAMILIES
) -> DataFrame:
    """Sum events and intensity by week and district name, per family and overall ('all')."""
    family_labels = array(
        lit("all"), when(col("family").isin(*families), col("family"))
    )
    keys = ("family", "week", "district_name")
    exploded = sum_aggregates(aggregates, *keys).withColumn(
        "family", explode(array_compact(family_labels))
    )
    return sum_aggregates(exploded, *keys).select(
        *keys, "events", round_half_even("intensity", 2).alias("intensity")
    )


def week_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observed weeks that every published series is aligned to, numbered from 1."""
    weeks = load_scored_events(spark, data_dir).select("week").distinct()
    return weeks.withColumn("week_no", row_number().over(Window.orderBy("week")))


def national_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return national weekly intensity with the dashboard's four-week rolling mean."""
    return smooth_national_series(
        build_province_index(load_scored_events(spark, data_dir))
    )


def national_series_by_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly events and intensity for protests, assaults and fights, with rolling means."""
    return smooth_family_series(
        *aggregate_by_week(load_scored_events(spark, data_dir), "family")
    )


def district_weekly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events and intensity by week and district name, overall and per family."""
    return aggregate_districts_weekly(load_scored_events(spark, data_dir))
