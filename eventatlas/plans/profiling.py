"""Exact profiling of the feed and index: missing values, codes, coverage, lag and validation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
    named_struct,
    when,
)

from eventatlas.config import Scope
from eventatlas.functions.dates import try_parse_date_key, utc_date, week_start
from eventatlas.functions.events import (
    INTENSITY_SQL,
    LAT,
    LONG,
    has_coordinates,
    in_box,
)
from eventatlas.functions.numbers import nan_to_null, round_half_even, sums_or_zero
from eventatlas.operators.ranking import rank_distinct_strings
from eventatlas.plans.scoring import build_province_index, load_scored_events
from eventatlas.sources import schemas
from eventatlas.sources.tables import load

STATISTICS = {
    "mean": "avg({})",
    "std": "stddev_samp({})",
    "minimum": "min({})",
    "q25": "percentile({}, 0.25)",
    "q50": "percentile({}, 0.5)",
    "q75": "percentile({}, 0.75)",
    "maximum": "max({})",
}


def missing_counts_agg(df: DataFrame) -> Column:
    """Build an aggregate that maps each lower-case column name to its count of nulls and NaNs."""
    counts = [
        count_if(isnull(nan_to_null(name) if dtype == "double" else name))
        for name, dtype in df.dtypes
    ]
    return map_from_arrays(lit([name.lower() for name in df.columns]), array(*counts))


def count_missing(df: DataFrame) -> DataFrame:
    """Count the missing values in every column in a single pass."""
    counts = df.agg(
        missing_counts_agg(df).alias("columns"), count("*").alias("total_rows")
    )
    return counts.select(
        explode("columns").alias("column_name", "missing"), "total_rows"
    )


def count_event_codes(events: DataFrame) -> DataFrame:
    """Count rows per event code and number the codes in lexicographic order."""
    by_code = events.filter(isnotnull("eventcode")).groupBy("eventcode")
    ranked = rank_distinct_strings(
        by_code.agg(count("*").alias("row_count")), "eventcode", "code_no"
    )
    return ranked.select("eventcode", "code_no", "row_count")


def summary_stats_agg(measures: Sequence[str]) -> Column:
    """Build an aggregate with one struct per measure: count, mean, stddev, min, max and quartiles.

    Exact interpolated quartiles hold all distinct values in memory, so use this on summary tables
    rather than raw events.
    """

    def describe(measure: str) -> Column:
        fields = [lit("measure"), lit(measure), lit("n"), count(measure)]
        for name, sql_template in STATISTICS.items():
            fields += [lit(name), round_half_even(sql_template.format(measure), 3)]
        return named_struct(*fields)

    return array(*map(describe, measures))


def measure_coverage(feed: DataFrame) -> DataFrame:
    """Compute row, event and invalid-date counts, date range and weeks covered per country.

    Each distinct count is a separate aggregation stage, so the largest country's rows are never
    shuffled to a single task.
    """
    country = col("actiongeo_countrycode").alias("country")
    events = feed.groupBy(country, "sqldate", "event_id").count()
    daily_counts = (
        events.groupBy("country", "sqldate")
        .agg(F.sum("count").alias("deliveries"), count("*").alias("events"))
        .withColumn("day", try_parse_date_key("sqldate"))
    )
    return daily_counts.groupBy("country").agg(
        F.sum("deliveries").alias("row_count"),
        F.sum("events").alias("distinct_events"),
        *sums_or_zero(invalid_dates="if(day IS NULL, deliveries, 0)"),
        F.min("day").alias("earliest"),
        F.max("day").alias("latest"),
        datediff(F.max("day"), F.min("day")).alias("span_days"),
        count_distinct(week_start("day")).alias("weeks"),
    )


def profile_lag(feed: DataFrame) -> DataFrame:
    """Count events per country and arrival lag in days, with the cumulative share at each lag."""
    lag = datediff(utc_date("added_at"), try_parse_date_key("sqldate"))
    counts = (
        feed.select(
            "event_id",
            col("actiongeo_countrycode").alias("country"),
            lag.alias("lag_days"),
        )
        .distinct()
        .groupBy("country", "lag_days")
        .agg(count("lag_days").alias("events"))
        .filter("events > 0")
    )
    country_window = Window.partitionBy("country")
    cumulative_events = F.sum("events").over(country_window.orderBy("lag_days"))
    return counts.withColumn(
        "cumulative_share", cumulative_events / F.sum("events").over(country_window)
    )


def validation_errors(scope: Scope) -> Column:
    """List the reasons a feed row would fail a run, be dropped or go unscored; empty if valid."""
    is_geolocated = has_coordinates()
    in_scope_country = col("actiongeo_countrycode") == scope.country
    checks = {
        "bad_date": try_parse_date_key("sqldate").isNull(),
        "bad_code": isnull("eventcode") | ~col("eventcode").rlike(r"\A[0-9]{2,4}\z"),
        "no_coordinates": ~is_geolocated,
        "off_globe": is_geolocated & ((F.abs(LAT) > 90) | (F.abs(LONG) > 180)),
        "outside_box": is_geolocated & in_scope_country & ~in_box(scope.box),
        "unscored": expr(INTENSITY_SQL).isNull(),
    }
    error_codes = [when(failed, name).otherwise("") for name, failed in checks.items()]
    return array_remove(array(*error_codes), "")


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values in every column of the feed."""
    return count_missing(load(spark, data_dir, "news_events"))


def distinct_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's event codes, numbered in lexicographic order, with their frequencies."""
    return count_event_codes(load(spark, data_dir, "news_events"))


def describe_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics, including exact quartiles, for the four weekly index measures."""
    weekly_index = build_province_index(load_scored_events(spark, data_dir))
    stats = weekly_index.agg(
        summary_stats_agg(schemas.INDEX_MEASURES.names).alias("measures")
    )
    return stats.select(inline("measures"))


def feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the feed's event count, date range and weeks covered per country."""
    return measure_coverage(load(spark, data_dir, "news_events"))


def arrival_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile event arrival lag, which determines the lookback window a refresh needs."""
    return profile_lag(load(spark, data_dir, "news_events"))
