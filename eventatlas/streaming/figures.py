"""Streaming aggregates of district events: weekly index, sliding totals, trends and episodes."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    flatten,
    inline,
    isnotnull,
    size,
    struct,
)
from pyspark.sql.types import ArrayType

from eventatlas.config import PERIOD_DAYS, ROLLING_WEEKS
from eventatlas.functions.dates import date_literal
from eventatlas.plans.periods import (
    PERIOD_METRICS,
    aggregate_periods,
    aggregate_by_day,
    with_change_and_trend,
)
from eventatlas.plans.scoring import (
    INDEX_KEYS,
    build_province_index,
    score,
    sum_aggregates,
)
from eventatlas.sources import schemas
from eventatlas.sources.schemas import DATE, DOUBLE, INT, LONG, TEXT
from eventatlas.sources.tables import table_path
from eventatlas.sources.versioned import VersionedTable
from eventatlas.sources.workspace import new_work_folder
from eventatlas.streaming.runner import LiveTable, upsert_aggregates, replay_table

EPISODE_GAP_DAYS = 2

# Additive merges record the last batch id under this key so that a replayed batch is skipped.
LAST_BATCH_KEY = "last_batch"

# Both tables store per-day state in `days` so that later batches can recompute their metrics.
TRENDS_SCHEMA = schemas.schema(
    schemas.PERIOD_COMPARISON,
    trend=TEXT,
    days=ArrayType(schemas.schema(event_date=DATE, intensity=DOUBLE, events=LONG)),
)
EPISODES_SCHEMA = schemas.schema(
    adm2_pcode=TEXT,
    first_date=DATE,
    last_date=DATE,
    active_days=INT,
    event_count=LONG,
    total_intensity=DOUBLE,
    days=ArrayType(DATE),
)


def keep_weekly_index(events: DataFrame, path: str) -> LiveTable:
    """Maintain the weekly province index, updating past weeks when late events arrive."""
    table = VersionedTable(
        events.sparkSession, path, schemas.WEEKLY_INDEX, F.year("week")
    )
    return upsert_aggregates(build_province_index(score(events)), table, INDEX_KEYS)


def keep_sliding_totals(
    events: DataFrame, path: str, weeks: int = ROLLING_WEEKS
) -> LiveTable:
    """Maintain totals per province and family over `weeks`-week windows starting every Monday."""
    keys = ["window_start", "province_name", "family"]
    window_starts = array(*(date_sub("week", 7 * offset) for offset in range(weeks)))
    totals_df = sum_aggregates(
        score(events).withColumn("window_start", explode(window_starts)), *keys
    ).select(
        *keys,
        date_add("window_start", 7 * weeks - 1).alias("window_end"),
        col("events").alias("event_count"),
        col("intensity").alias("total_intensity"),
    )
    table = VersionedTable(
        events.sparkSession, path, totals_df.schema, F.year("window_start")
    )
    return upsert_aggregates(totals_df, table, keys)


def keep_trends(events: DataFrame, path: str, days: int = PERIOD_DAYS) -> LiveTable:
    """Maintain each area's period-over-period comparison and trend as of the latest event date.

    That date never decreases, so days before the previous period are permanently dropped. The
    table retains at most two periods of daily totals per area.
    """
    table = VersionedTable(events.sparkSession, path, TRENDS_SCHEMA)
    day_columns = ["event_date", "intensity", "events"]

    def update_trends(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= table.marks.get(LAST_BATCH_KEY, -1):
            return
        existing_df = table.read().select("pcode", inline("days"))
        daily_df, _, latest_date = aggregate_by_day(
            existing_df.unionByName(batch_df), "pcode"
        )
        is_retained = datediff(date_literal(latest_date), "event_date") < 2 * days
        history = collect_list(struct(*day_columns)).alias("days")
        comparison_df = with_change_and_trend(
            aggregate_periods(daily_df, ["pcode"], latest_date, days)
        )
        trends_df = comparison_df.join(
            daily_df.filter(is_retained).groupBy("pcode").agg(history), "pcode"
        )
        table.commit(trends_df, table.partitions, {LAST_BATCH_KEY: batch_id})

    return LiveTable(score(events).select("pcode", *day_columns), table, update_trends)


def merge_episodes(
    episodes_df: DataFrame, gap_days: int = EPISODE_GAP_DAYS
) -> DataFrame:
    """Merge episodes within each district that overlap or are at most `gap_days` apart."""
    window = Window.partitionBy("adm2_pcode").orderBy("first_date")
    max_previous_end = F.max("last_date").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = episodes_df.withColumn(
        "opens", datediff("first_date", max_previous_end) > gap_days
    )
    numbered_df = flagged_df.withColumn("episode", count_if("opens").over(window))
    merged_df = numbered_df.groupBy("adm2_pcode", "episode").agg(
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.sum("event_count").alias("event_count"),
        F.sum("total_intensity").alias("total_intensity"),
        array_distinct(flatten(collect_list("days"))).alias("days"),
    )
    return merged_df.withColumn("active_days", size("days")).select(
        *EPISODES_SCHEMA.names
    )


def keep_episodes(
    events: DataFrame, path: str, gap_days: int = EPISODE_GAP_DAYS
) -> LiveTable:
    """Sessionise each district's event days into episodes; a late event may merge two episodes.

    Each batch is converted to single-day episodes before merging. Year partitions that end more
    than `gap_days` before the batch's earliest date are skipped.
    """
    table = VersionedTable(
        events.sparkSession, path, EPISODES_SCHEMA, F.year("last_date")
    )

    def update_episodes(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= table.marks.get(LAST_BATCH_KEY, -1):
            return
        daily_df, earliest_date, _ = aggregate_by_day(batch_df, "adm2_pcode")
        if earliest_date is None:
            return
        first_year = (earliest_date - timedelta(days=gap_days)).year
        affected_years = [year for year in table.partitions if year >= first_year]
        new_episodes_df = daily_df.selectExpr(
            "adm2_pcode",
            "event_date AS first_date",
            "event_date AS last_date",
            "events AS event_count",
            "intensity AS total_intensity",
            "array(event_date) AS days",
        )
        episodes_df = (
            table.read(affected_years).drop("active_days").unionByName(new_episodes_df)
        )
        table.commit(
            merge_episodes(episodes_df, gap_days),
            affected_years,
            {LAST_BATCH_KEY: batch_id},
        )

    scored_df = score(events.filter(isnotnull("adm2_pcode")))
    stream_df = scored_df.select("adm2_pcode", "event_date", "intensity", "events")
    return LiveTable(stream_df, table, update_episodes)


def _replay_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return replay_table(
        spark, table_path(data_dir, "district_events"), schemas.ARRIVING_EVENT
    )


def stream_weekly_province_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all district events and return the weekly province index."""
    events = _replay_events(spark, data_dir)
    return keep_weekly_index(events, new_work_folder(spark, "index")).catch_up()


def stream_sliding_family_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all district events and return four-week sliding totals per province and family."""
    events = _replay_events(spark, data_dir)
    return keep_sliding_totals(events, new_work_folder(spark, "sliding")).catch_up()


def stream_district_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all district events and return each area's 30-day comparison and trend."""
    events = _replay_events(spark, data_dir)
    trends_df = keep_trends(events, new_work_folder(spark, "trends")).catch_up()
    return trends_df.select("pcode", *PERIOD_METRICS, "trend")


def stream_district_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all district events and return each district's episodes of sustained unrest."""
    events = _replay_events(spark, data_dir)
    return (
        keep_episodes(events, new_work_folder(spark, "episodes"))
        .catch_up()
        .drop("days")
    )
