"""Incremental jobs that merge new data into stored tables instead of rebuilding them.

Each job reads and rewrites only the partitions affected by its batch, commits atomically, and is
idempotent, so it can be rerun or restarted without double counting.
"""

from collections.abc import Sequence
from datetime import UTC, date, datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_if,
    isnotnull,
    isnull,
    lit,
    pmod,
    unix_micros,
    when,
    year,
)

from eventatlas.config import SNAPSHOT_SCOPE, BoundingBox, Scope
from eventatlas.functions.dates import date_to_int_key, month_key
from eventatlas.jobs.outputs import Report, report
from eventatlas.operators.containment import ShapeIndex
from eventatlas.operators.lookup import LookupTable
from eventatlas.plans.cleaning import (
    DEDUP_KEYS,
    assign_districts,
    best_reports,
    extract,
    build_district_index,
    load_district_index,
    report_priority,
)
from eventatlas.plans.scoring import (
    INDEX_KEYS,
    score,
    sum_aggregates,
    with_index_measures,
)
from eventatlas.sources import schemas
from eventatlas.sources.archives import (
    decode_archives,
    select_latest_releases,
    read_archives,
    read_boundaries,
    select_rejected_archives,
)
from eventatlas.sources.tables import load, read_table, table_path
from eventatlas.sources.versioned import VersionedTable
from eventatlas.sources.workspace import new_work_folder

# The index stores unrounded sums and the number of batches that contributed to each group.
STORED_INDEX_SCHEMA = schemas.schema(
    schemas.WEEKLY_INDEX, schemas.TALLY, revisions=schemas.LONG
)

# Territories are hash-partitioned. The hash width must not change once a table exists.
TERRITORY_BITS = 16
TERRITORY_FOLDERS = 16

# Cutoffs that split the input of the named queries into an initial load and an incremental batch.
FIRST_EXTRACT_SCOPE = Scope(run_date=date(2026, 5, 11))
FIRST_EXTRACT_END = datetime(2026, 5, 12, tzinfo=UTC)
FIRST_EVENTS_END = datetime(2025, 7, 1, tzinfo=UTC)
FIRST_RELEASES_END = date(2023, 1, 1)

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def open_raw_table(spark: SparkSession, path: str) -> VersionedTable:
    """Open a raw event table, partitioned by day with one directory per month."""
    return VersionedTable(
        spark, path, schemas.RAW_EVENTS, col("sqldate"), per_folder=100
    )


def open_clean_table(spark: SparkSession, path: str) -> VersionedTable:
    """Open a clean event table, partitioned by day with one directory per month."""
    return VersionedTable(
        spark, path, schemas.CLEAN_EVENTS, col("sqldate"), per_folder=100
    )


def open_index_table(spark: SparkSession, path: str) -> VersionedTable:
    """Open a weekly province index table, partitioned by year."""
    return VersionedTable(spark, path, STORED_INDEX_SCHEMA, year("week"))


def open_boundary_table(spark: SparkSession, path: str) -> VersionedTable:
    """Open a table of current boundary records, their headers and rejected archive headers."""
    territory_hash = pmod(F.hash("territory"), lit(2**TERRITORY_BITS))
    per_folder = 2**TERRITORY_BITS // TERRITORY_FOLDERS
    return VersionedTable(
        spark, path, schemas.BOUNDARY_RECORDS, territory_hash, per_folder
    )


def find_matching_stored_rows(
    table: VersionedTable, batch_df: DataFrame, join_keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the materialized batch and the stored rows in its partitions with a matching key.

    If the batch is small enough to broadcast, the stored table is scanned without a shuffle.
    """
    lookup = LookupTable(batch_df, join_keys, touched=collect_set(table.partition))
    return lookup.table, lookup.join(
        table.read(lookup.figures["touched"]), "semi", hot_keys=False
    )


def _get_latest_arrival_time(feed: DataFrame) -> datetime | None:
    micros = feed.agg(unix_micros(F.max("added_at"))).first()[0]
    return None if micros is None else _EPOCH + timedelta(microseconds=micros)


def advance_window(
    table: VersionedTable,
    feed: DataFrame,
    scope: Scope,
    arrived_before: datetime | None = None,
) -> DataFrame:
    """Append in-scope rows that arrived since the last run and drop expired day partitions.

    `arrived_before` is the time up to which the feed is complete; by default the whole feed is
    read. More rows may still arrive at the watermark timestamp, so the next run rereads it and
    appends any missing rows. Expired partitions are dropped without being read, and no stored row
    is rewritten. Returns a lazily evaluated DataFrame of row count changes per month.
    """
    selection = [scope.country, *sorted(scope.families)]
    first_key = date_to_int_key(scope.first_day)
    state = {"selection": selection, "first_key": first_key, **table.marks}
    if state["selection"] != selection or state["first_key"] > first_key:
        raise ValueError(
            f"{table.path} lacks rows of this scope; extract into a new table instead"
        )

    added_at, increments = col("added_at"), []
    if arrived_before:
        feed = feed.filter(added_at < arrived_before)
    watermark = (
        datetime.fromisoformat(state["read_until"]) if "read_until" in state else None
    )
    if watermark:
        overlap = extract(feed.filter(added_at == watermark), scope)
        incoming, stored = find_matching_stored_rows(table, overlap, ["event_id"])
        increments.append(incoming.exceptAll(stored))
        feed = feed.filter(added_at > watermark)
    new_watermark = arrived_before or _get_latest_arrival_time(feed)
    increments.append(extract(feed.filter(added_at <= lit(new_watermark)), scope))
    if new_watermark:
        state["read_until"] = max(new_watermark, watermark or new_watermark).isoformat()

    before = table.read()
    added = reduce(DataFrame.union, increments)
    expired_partitions = [day for day in table.partitions if day < first_key]
    table.commit(added, expired_partitions, state | {"first_key": first_key})

    expired = before.filter(col("sqldate") < first_key)
    parts = {
        "before": before,
        "added": added,
        "expired": expired,
        "after": table.read(),
    }
    tagged = [
        df.select("sqldate", lit(name).alias("part")) for name, df in parts.items()
    ]
    by_month = reduce(DataFrame.union, tagged).groupBy(
        month_key("sqldate").alias("event_month")
    )
    return by_month.agg(
        *(count_if(col("part") == name).alias(f"rows_{name}") for name in parts)
    )


def upsert_reports(
    table: VersionedTable, raw_df: DataFrame, districts: ShapeIndex, bbox: BoundingBox
) -> None:
    """Upsert raw reports into a clean table, keeping the highest-priority report per event.

    New events are appended. A day partition is rewritten only if one of its events is replaced,
    and districts are assigned only to the upserted reports.
    """
    deduplicated = best_reports(raw_df, bbox)
    if not table.partitions:
        table.commit(assign_districts(deduplicated, districts))
        return

    batch, stored = find_matching_stored_rows(table, deduplicated, DEDUP_KEYS)
    stored_priorities = stored.select(
        *DEDUP_KEYS,
        col("event_id").alias("rival_id"),
        report_priority().alias("rival_merit"),
    )
    joined = batch.join(stored_priorities.distinct(), list(DEDUP_KEYS), "left")
    upserts = LookupTable(
        joined.filter(isnull("rival_id") | (report_priority() > col("rival_merit"))),
        ["rival_id"],
        beaten_days=collect_set(when(isnotnull("rival_id"), table.partition)),
    )
    if upserts.size:
        partitions_to_rewrite = upserts.figures["beaten_days"]
        existing = table.read(partitions_to_rewrite).withColumn(
            "rival_id", col("event_id")
        )
        unchanged = upserts.join(existing, "anti", hot_keys=False)
        incoming = assign_districts(
            upserts.table.drop("rival_merit"), districts, stored=True
        )
        table.commit(unchanged.unionByName(incoming), partitions_to_rewrite)


def merge_index(table: VersionedTable, events: DataFrame, batch_name: str) -> None:
    """Merge district-tagged events into a stored index, unless `batch_name` was already merged."""
    batch_marker = f"batch {batch_name}"
    if batch_marker in table.marks:
        return
    sum_columns = [*schemas.TALLY.names, "revisions"]
    aggregates = sum_aggregates(score(events), *INDEX_KEYS)
    batch, affected_partitions = table.stage(aggregates.withColumn("revisions", lit(1)))
    combined = table.read(affected_partitions).select(*batch.columns).unionByName(batch)
    merged = combined.groupBy(*INDEX_KEYS).agg(
        *(F.sum(name).alias(name) for name in sum_columns)
    )
    table.commit(with_index_measures(merged), affected_partitions, {batch_marker: True})


def upsert_releases(table: VersionedTable, archives: DataFrame) -> DataFrame:
    """Upsert archives into a boundary table. A newer release replaces its entire territory.

    Returns the batch's rejected archives with their rejection reasons. Rejected archives never
    replace stored data, but their headers are recorded in the table.
    """
    batch, affected_partitions = table.stage(decode_archives(archives))
    stored = table.read(affected_partitions)
    stored_ids = stored.filter("feature_no = 0").select("archive_id")
    combined = stored.unionByName(batch.join(stored_ids, "archive_id", "anti"))
    latest = select_latest_releases(combined).drop("recency")
    table.commit(
        latest.unionByName(combined.filter("status != 'ok'")), affected_partitions
    )
    return select_rejected_archives(batch)


def run_update_raw(
    spark: SparkSession,
    source_path: str,
    path: str,
    scope: Scope,
    arrived_before: datetime | None = None,
) -> Report:
    """Run `advance_window` on the raw table at `path` and report the changes per month."""
    feed = read_table(spark, source_path, schemas.ARRIVING_REPORT)
    monthly_counts = advance_window(
        open_raw_table(spark, path), feed, scope, arrived_before
    )
    changed = monthly_counts.filter("rows_added > 0 OR rows_expired > 0").orderBy(
        "event_month"
    )
    return report("update-raw", months=[row.asDict() for row in changed.collect()])


def run_update_clean(
    spark: SparkSession,
    raw_path: str,
    boundaries_path: str,
    path: str,
    bbox: BoundingBox,
    layer: str | None = None,
) -> Report:
    """Run `upsert_reports` on the clean table at `path`."""
    table = open_clean_table(spark, path)
    districts = build_district_index(read_boundaries(spark, boundaries_path, layer))
    upsert_reports(
        table, read_table(spark, raw_path, schemas.RAW_EVENTS), districts, bbox
    )
    return report("update-clean", version=table.version)


def run_update_index(
    spark: SparkSession, events_path: str, path: str, batch_name: str
) -> Report:
    """Run `merge_index` on the index table at `path`."""
    table = open_index_table(spark, path)
    merge_index(
        table, read_table(spark, events_path, schemas.TAGGED_EVENTS), batch_name
    )
    return report("update-index", version=table.version)


def run_update_boundaries(
    spark: SparkSession, archives_path: str, path: str, layer: str | None = None
) -> Report:
    """Run `upsert_releases` on the boundary table at `path` and count rejections by reason."""
    table = open_boundary_table(spark, path)
    rejected = upsert_releases(table, read_archives(spark, archives_path, layer))
    rejection_counts = dict(rejected.groupBy("status").count().collect())
    return report("update-boundaries", version=table.version, rejected=rejection_counts)


def incremental_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows added and expired per month when the 24-month window advances a month."""
    table = open_raw_table(spark, new_work_folder(spark, "raw"))
    feed = load(spark, data_dir, "news_events")
    advance_window(table, feed, FIRST_EXTRACT_SCOPE, arrived_before=FIRST_EXTRACT_END)
    return advance_window(table, feed, SNAPSHOT_SCOPE)


def upsert_clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean table after an initial load and an upsert, with each row's outcome."""
    table = open_clean_table(spark, new_work_folder(spark, "clean"))
    feed = load(spark, data_dir, "news_events")
    districts = load_district_index(spark, data_dir)
    is_initial = col("added_at") < FIRST_EVENTS_END
    upsert_reports(
        table,
        extract(feed.filter(is_initial), SNAPSHOT_SCOPE),
        districts,
        SNAPSHOT_SCOPE.box,
    )
    initial_load = (
        table.read().select(*DEDUP_KEYS, col("event_id").alias("first_id")).distinct()
    )
    upsert_reports(
        table,
        extract(feed.filter(~is_initial), SNAPSHOT_SCOPE),
        districts,
        SNAPSHOT_SCOPE.box,
    )
    outcome = (
        when(isnull("first_id"), "inserted")
        .when(col("first_id") == col("event_id"), "kept")
        .otherwise("replaced")
    )
    return (
        table.read()
        .join(initial_load, list(DEDUP_KEYS), "left")
        .select(
            "event_id",
            *DEDUP_KEYS,
            "goldsteinscale",
            "nummentions",
            "numsources",
            "adm2_pcode",
            outcome.alias("outcome"),
        )
    )


def restate_weekly_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly index after merging late-arriving events, with the original values."""
    table = open_index_table(spark, new_work_folder(spark, "index"))
    events = load(spark, data_dir, "district_events")
    is_initial = col("added_at") < FIRST_EVENTS_END
    merge_index(table, events.filter(is_initial), "first")
    published = table.read().selectExpr(
        *INDEX_KEYS, "total_intensity AS old_intensity", "event_count AS old_count"
    )
    merge_index(table, events.filter(~is_initial), "later")
    outcome = (
        when(isnull("old_count"), "inserted")
        .when(col("revisions") > 1, "restated")
        .otherwise("kept")
    )
    return (
        table.read()
        .join(published, list(INDEX_KEYS), "left")
        .select(
            *schemas.WEEKLY_INDEX.names,
            "old_intensity",
            "old_count",
            outcome.alias("outcome"),
        )
    )


def upsert_boundary_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each territory's current records after upserting older and then newer releases."""
    table = open_boundary_table(spark, new_work_folder(spark, "boundaries"))
    archives = read_archives(spark, table_path(data_dir, "boundary_archives"))
    is_initial = col("released_on") < FIRST_RELEASES_END
    upsert_releases(table, archives.filter(is_initial))
    upsert_releases(table, archives.filter(~is_initial))
    records = table.read().filter("feature_no > 0")
    return records.select(
        "territory",
        "feature_no",
        "archive_id",
        "released_on",
        "adm2_pcode",
        "adm2_en",
        "vertices",
    )
