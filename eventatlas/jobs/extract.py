"""Jobs that validate and sample the source feed and extract the raw event table from it."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_set,
    count,
    count_if,
    datediff,
    explode,
    sort_array,
    when,
)
from pyspark.sql.types import ArrayType

from eventatlas.config import SNAPSHOT_SCOPE, Scope
from eventatlas.jobs import outputs
from eventatlas.jobs.outputs import Report, report
from eventatlas.plans.cleaning import extract, in_scope, select_report_columns
from eventatlas.plans.profiling import validation_errors, missing_counts_agg
from eventatlas.sources import schemas
from eventatlas.sources.files import join
from eventatlas.sources.tables import (
    read_validated_table,
    read_table,
    table_path,
    write_table,
)
from eventatlas.sources.workspace import (
    materialise_with_metrics,
    new_work_folder,
    observe,
)

SAMPLE_DAYS = 7
SAMPLE_SIZE = 500
PREVIEW_ROWS = 5

QUARANTINE_SCHEMA = schemas.schema(
    schemas.NEWS_EVENTS, reasons=ArrayType(schemas.TEXT), verdict=schemas.TEXT
)


def run_extract(
    spark: SparkSession, source_path: str, output_dir: str, scope: Scope
) -> Report:
    """Overwrite the raw event table with the in-scope feed rows, partitioned by month.

    A missing column or an invalid date fails the job and leaves the previous extract intact.
    """
    raw_df = extract(read_table(spark, source_path, schemas.WORLD_REPORT), scope)
    earliest = F.min("event_date")
    latest = F.max("event_date")
    metrics = write_table(
        raw_df,
        join(output_dir, outputs.RAW_EVENTS),
        by_month=True,
        earliest=earliest,
        latest=latest,
        span_days=datediff(latest, earliest),
    )
    return report("extract", columns=raw_df.columns, **metrics)


def run_sample(
    spark: SparkSession,
    source_path: str,
    scope: Scope,
    days: int = SAMPLE_DAYS,
    size: int = SAMPLE_SIZE,
) -> tuple[DataFrame, Report]:
    """Return up to `size` arbitrary in-scope rows from the last `days` days, and their profile."""
    feed_df = read_table(spark, source_path, schemas.WORLD_REPORT)
    recent_df = select_report_columns(
        feed_df.filter(in_scope(scope, scope.today - timedelta(days=days)))
    )
    sample_df, profile = materialise_with_metrics(
        recent_df.limit(size),
        row_count=count("*"),
        missing=missing_counts_agg(recent_df),
        codes=sort_array(collect_set("eventcode")),
    )
    preview = [row.asDict() for row in sample_df.take(PREVIEW_ROWS)]
    return sample_df, report("sample", preview=preview, **profile)


def run_validate(
    spark: SparkSession, source_path: str, output_dir: str, scope: Scope
) -> Report:
    """Split the feed into accepted and quarantined rows, preserving all columns.

    A single write produces the `verdict=accepted` and `verdict=quarantined` partitions, so the feed
    is read once and every row lands in exactly one of them.
    """
    feed_df = read_validated_table(spark, source_path, schemas.NEWS_EVENTS)
    is_invalid = F.size("reasons") > 0
    validated_df, observation = observe(
        feed_df.withColumn("reasons", validation_errors(scope)).withColumn(
            "verdict", when(is_invalid, "quarantined").otherwise("accepted")
        ),
        accepted=count_if(~is_invalid),
        quarantined=count_if(is_invalid),
    )
    writer = validated_df.write.mode("overwrite").option(
        "partitionOverwriteMode", "static"
    )
    writer.partitionBy("verdict").parquet(join(output_dir, outputs.CHECKED_EVENTS))
    return report("validate", **observation.get)


def extract_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract 24 months of raw protest, assault and fight events for the monitored country."""
    output_dir = new_work_folder(spark, "extract")
    run_extract(spark, table_path(data_dir, "news_events"), output_dir, SNAPSHOT_SCOPE)
    return read_table(spark, join(output_dir, outputs.RAW_EVENTS), schemas.RAW_EVENTS)


def sample_recent_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to 500 in-scope events from the last seven days of the feed."""
    sample_df, _ = run_sample(
        spark, table_path(data_dir, "news_events"), SNAPSHOT_SCOPE
    )
    return sample_df


def validate_source_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the feed and count quarantined deliveries per event and failure reason."""
    output_dir = new_work_folder(spark, "validate")
    run_validate(spark, table_path(data_dir, "news_events"), output_dir, SNAPSHOT_SCOPE)
    validated_df = read_table(
        spark, join(output_dir, outputs.CHECKED_EVENTS), QUARANTINE_SCHEMA
    )
    return (
        validated_df.filter("verdict = 'quarantined'")
        .select("event_id", explode("reasons").alias("reason"))
        .groupBy("event_id", "reason")
        .agg(count("*").alias("deliveries"))
    )
