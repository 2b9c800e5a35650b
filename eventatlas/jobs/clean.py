"""Job that deduplicates and filters raw events and assigns them to districts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, nvl, when

from eventatlas.config import SNAPSHOT_SCOPE, BoundingBox
from eventatlas.functions.events import has_coordinates, in_box
from eventatlas.jobs import outputs
from eventatlas.jobs.extract import run_extract
from eventatlas.jobs.outputs import Report, report
from eventatlas.operators.ranking import keep_best_per_key
from eventatlas.parallel import run_concurrently
from eventatlas.plans.cleaning import (
    DEDUP_KEYS,
    assign_districts,
    build_district_index,
    report_priority,
)
from eventatlas.sources import schemas
from eventatlas.sources.archives import read_boundaries
from eventatlas.sources.files import join
from eventatlas.sources.tables import read_table, table_path, write_table
from eventatlas.sources.workspace import materialise_with_metrics, new_work_folder


def run_clean(
    spark: SparkSession,
    raw_path: str,
    boundaries_path: str,
    output_dir: str,
    bbox: BoundingBox,
    layer: str | None = None,
) -> Report:
    """Overwrite the clean table and report the row count after each step.

    The raw table is scanned once: the aggregation that deduplicates reports also counts them.
    See `read_boundaries` for `boundaries_path` and `layer`.
    """
    raw_events = read_table(spark, raw_path, schemas.RAW_EVENTS)
    deduplicated = keep_best_per_key(
        raw_events, DEDUP_KEYS, report_priority(), count_as="reports"
    )
    step_filters = {
        "raw": lit(True),
        "with_coordinates": has_coordinates(),
        "in_box": in_box(bbox),
    }
    count_exprs = {
        step: nvl(F.sum(when(condition, col("reports"))), lit(0))
        for step, condition in step_filters.items()
    }
    (events, step_counts), district_index = run_concurrently(
        spark,
        [
            lambda: materialise_with_metrics(
                deduplicated, **count_exprs, deduplicated=count_if(in_box(bbox))
            ),
            lambda: build_district_index(
                read_boundaries(spark, boundaries_path, layer)
            ),
        ],
    )
    write_metrics = write_table(
        assign_districts(
            events.filter(in_box(bbox)).drop("reports"), district_index, stored=True
        ),
        join(output_dir, outputs.CLEAN_EVENTS),
        by_month=True,
        matched=count("adm2_pcode"),
        unmatched=count_if(isnull("adm2_pcode")),
    )
    return report("clean", **step_counts, **write_metrics)


def clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest-priority report for each valid event, with its assigned districts."""
    output_dir = new_work_folder(spark, "clean")
    run_extract(spark, table_path(data_dir, "news_events"), output_dir, SNAPSHOT_SCOPE)
    boundaries_path = table_path(data_dir, "district_boundaries")
    run_clean(
        spark,
        join(output_dir, outputs.RAW_EVENTS),
        boundaries_path,
        output_dir,
        SNAPSHOT_SCOPE.box,
    )
    return read_table(
        spark, join(output_dir, outputs.CLEAN_EVENTS), schemas.CLEAN_EVENTS
    )
