"""Streaming tables built from the source feed: raw events, clean events and feed health metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, datediff, expr, year

from eventatlas.config import SNAPSHOT_SCOPE, Scope
from eventatlas.functions.dates import try_parse_date_key, utc_date
from eventatlas.functions.events import INTENSITY_SQL, has_coordinates
from eventatlas.jobs.updates import (
    open_clean_table,
    find_matching_stored_rows,
    upsert_reports,
    open_raw_table,
)
from eventatlas.operators.containment import ShapeIndex
from eventatlas.plans.cleaning import extract, load_district_index
from eventatlas.sources import schemas
from eventatlas.sources.tables import table_path
from eventatlas.sources.versioned import VersionedTable
from eventatlas.sources.workspace import new_work_folder
from eventatlas.streaming.runner import LiveTable, upsert_aggregates, replay_table

LATE_AFTER_DAYS = 7


def keep_raw_events(feed: DataFrame, path: str, scope: Scope) -> LiveTable:
    """Append in-scope events to a raw table, deduplicating redelivered events.

    A redelivered event has the same date, so only ids stored for the batch's dates are looked up.
    """
    table = open_raw_table(feed.sparkSession, path)

    def append_new_events(raw_df: DataFrame, _: int) -> None:
        batch_df, existing_df = find_matching_stored_rows(
            table, raw_df.distinct(), ["event_id"]
        )
        table.commit(batch_df.join(existing_df, "event_id", "anti"))

    return LiveTable(extract(feed, scope), table, append_new_events)


def keep_clean_events(
    feed: DataFrame, path: str, scope: Scope, districts: ShapeIndex
) -> LiveTable:
    """Upsert events into a clean table, replacing an event whenever a better report arrives."""
    table = open_clean_table(feed.sparkSession, path)

    def upsert_batch(raw_df: DataFrame, _: int) -> None:
        upsert_reports(table, raw_df, districts, scope.box)

    return LiveTable(extract(feed, scope), table, upsert_batch)


def keep_feed_health(feed: DataFrame, path: str) -> LiveTable:
    """Maintain counts of total, invalid and late rows per arrival date."""
    arrival_date = utc_date("added_at")
    event_date = try_parse_date_key("sqldate")
    daily_df = feed.groupBy(arrival_date.alias("arrival_date")).agg(
        count("*").alias("row_count"),
        count_if(~has_coordinates()).alias("no_coordinates"),
        count_if(expr(INTENSITY_SQL).isNull()).alias("unscored"),
        count_if(event_date.isNull()).alias("invalid_dates"),
        count_if(datediff(arrival_date, event_date) > LATE_AFTER_DAYS).alias(
            "late_rows"
        ),
    )
    table = VersionedTable(
        feed.sparkSession, path, daily_df.schema, year("arrival_date")
    )
    return upsert_aggregates(daily_df, table, ["arrival_date"])


def _replay_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return replay_table(
        spark, table_path(data_dir, "news_events"), schemas.ARRIVING_REPORT
    )


def stream_extract_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full feed as a stream and return the resulting raw table."""
    feed = _replay_feed(spark, data_dir)
    return keep_raw_events(
        feed, new_work_folder(spark, "raw"), SNAPSHOT_SCOPE
    ).catch_up()


def stream_clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full feed as a stream and return the resulting clean table."""
    feed = _replay_feed(spark, data_dir)
    districts = load_district_index(spark, data_dir)
    return keep_clean_events(
        feed, new_work_folder(spark, "clean"), SNAPSHOT_SCOPE, districts
    ).catch_up()


def stream_feed_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full feed as a stream and return daily counts of total, invalid and late rows."""
    feed = _replay_feed(spark, data_dir)
    return keep_feed_health(feed, new_work_folder(spark, "health")).catch_up()
