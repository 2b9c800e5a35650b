"""Score district-tagged events and build the aggregates behind every published metric.

An *aggregate* is a row with the additive columns of `schemas.TALLY`. A scored event is a
single-event aggregate, so transforms that take aggregates accept both scored events and
pre-aggregated tables.
"""

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from eventatlas.config import UNKNOWN_CODE, UNKNOWN_NAME
from eventatlas.functions.dates import date_key, format_display_date
from eventatlas.functions.events import FAMILY_SQL, INTENSITY_SQL, GOLDSTEIN_SCALE_SQL
from eventatlas.functions.numbers import round_half_even, sums_or_zero
from eventatlas.sources import schemas
from eventatlas.sources.tables import load
from eventatlas.sources.workspace import materialise_with_metrics

DISTRICT_KEYS = ("pcode", "district_name", "province_name")
INDEX_KEYS = ("week", "province_name")


def score(events: DataFrame) -> DataFrame:
    """Add week, family, non-null area labels and the additive columns to district-tagged events.

    An event with missing mentions or Goldstein scale has null intensity and is not counted, but
    its week and area still appear in results.
    """
    return events.selectExpr(
        "*",
        "trunc(event_date, 'week') AS week",
        f"{FAMILY_SQL} AS family",
        f"coalesce(adm2_pcode, '{UNKNOWN_CODE}') AS pcode",
        f"coalesce(adm2_en, '{UNKNOWN_NAME}') AS district_name",
        f"coalesce(adm1_en, '{UNKNOWN_NAME}') AS province_name",
        f"{INTENSITY_SQL} AS intensity",
        f"bigint({INTENSITY_SQL} IS NOT NULL) AS events",
        f"{GOLDSTEIN_SCALE_SQL} AS scale_sum",
        f"bigint({GOLDSTEIN_SCALE_SQL} IS NOT NULL) AS scale_count",
    )


def sum_aggregates(aggregates: DataFrame, *keys: Column | str) -> DataFrame:
    """Sum the additive columns present in the input, per key. Spark prunes any unused sums."""
    additive_columns = {
        name: name for name in schemas.TALLY.names if name in aggregates.columns
    }
    return aggregates.groupBy(*keys).agg(*sums_or_zero(**additive_columns))


class DailyAggregates(NamedTuple):
    """Materialised aggregates per day, family and district, used for every dashboard metric."""

    rows: DataFrame
    latest: date | None


def build_daily_aggregates(
    scored_events: DataFrame, *extra_keys: str
) -> DailyAggregates:
    """Aggregate scored events in one scan into a table that grows only with days and districts."""
    daily = sum_aggregates(
        scored_events, *extra_keys, "event_date", "week", "family", *DISTRICT_KEYS
    )
    materialised, metrics = materialise_with_metrics(daily, latest="max(event_date)")
    return DailyAggregates(materialised, metrics["latest"])


def with_index_measures(aggregates: DataFrame) -> DataFrame:
    """Add the four rounded index measures. The ratios use the unrounded sums."""
    return aggregates.withColumns(
        {
            "total_intensity": round_half_even("intensity", 2),
            "event_count": col("events"),
            "mean_goldstein": round_half_even("try_divide(scale_sum, scale_count)", 3),
            "intensity_per_event": round_half_even("try_divide(intensity, events)", 3),
        }
    )


def build_province_index(
    aggregates: DataFrame, group_keys: Sequence[str] = ()
) -> DataFrame:
    """Compute the index measures per week, province and any additional `group_keys`."""
    measures = with_index_measures(sum_aggregates(aggregates, *group_keys, *INDEX_KEYS))
    return measures.select(*group_keys, *schemas.WEEKLY_INDEX.names)


def summarise_districts(
    aggregates: DataFrame, group_keys: Sequence[str] = ()
) -> DataFrame:
    """Compute the index measures over all dates, per district code, name and province."""
    measures = with_index_measures(
        sum_aggregates(aggregates, *group_keys, *DISTRICT_KEYS)
    )
    return measures.select(*group_keys, *schemas.DISTRICT_SUMMARY.names)


def load_scored_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and score the district events in a data directory."""
    return score(load(spark, data_dir, "district_events"))


def score_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every stored event with its intensity, week, family, date labels and area labels."""
    return load_scored_events(spark, data_dir).select(
        "incident_id",
        date_key("event_date").alias("date_key"),
        format_display_date("event_date").alias("date_label"),
        "week",
        "family",
        "intensity",
        *DISTRICT_KEYS,
    )


def district_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each district's event count and intensity over all dates."""
    return summarise_districts(load_scored_events(spark, data_dir))
