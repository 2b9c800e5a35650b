"""Job that writes the summary tables and district map to the dashboard's data folder."""

from datetime import timedelta

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from eventatlas.config import MAP_TOLERANCE, PERIOD_DAYS
from eventatlas.jobs import outputs
from eventatlas.jobs.index import read_daily_tally, run_index
from eventatlas.jobs.outputs import Report, report
from eventatlas.operators.simplify import simplify_shapes
from eventatlas.parallel import repartition_by_keys
from eventatlas.plans.periods import compare_periods
from eventatlas.plans.scoring import (
    DISTRICT_KEYS,
    INDEX_KEYS,
    DailyAggregates,
    summarise_districts,
)
from eventatlas.sources import schemas
from eventatlas.sources.archives import read_boundaries
from eventatlas.sources.csv_files import (
    csv_writer,
    sort_into_single_partition,
    read_csv,
)
from eventatlas.sources.documents import write_files
from eventatlas.sources.files import join
from eventatlas.sources.geojson import (
    collection_writer,
    district_feature,
    read_features,
)
from eventatlas.sources.tables import table_path
from eventatlas.sources.workspace import new_work_folder

# Sort keys for each summary file.
SUMMARY_SORT_KEYS = {
    outputs.WEEKLY_INDEX: INDEX_KEYS,
    outputs.DISTRICT_SUMMARY: DISTRICT_KEYS,
    outputs.MAP_COMPARISON: ("pcode",),
}


def build_district_map_writer(
    boundaries_df: DataFrame, tolerance: float = MAP_TOLERANCE
) -> DataFrameWriter:
    """Simplify district geometries in parallel and return a writer for one FeatureCollection."""
    simplified_df = simplify_shapes(
        repartition_by_keys(boundaries_df, "adm2_pcode"), tolerance
    )
    return collection_writer(simplified_df, district_feature(), by="adm2_pcode")


def run_prepare(
    spark: SparkSession,
    events: str | DailyAggregates,
    index_path: str,
    boundaries_path: str | None,
    output_dir: str,
    layer: str | None = None,
) -> Report:
    """Overwrite the weekly index, district summary, period comparison and map in `output_dir`.

    The events are read once. `boundaries_path` and `layer` are passed to `read_boundaries`; if no
    boundaries are given, the map is left unchanged.
    """
    daily_df, latest_date = read_daily_tally(spark, events)
    tables = {
        outputs.WEEKLY_INDEX: read_csv(spark, index_path, schemas.WEEKLY_INDEX),
        outputs.DISTRICT_SUMMARY: summarise_districts(daily_df),
        outputs.MAP_COMPARISON: compare_periods(daily_df, latest_date),
    }
    writers = {
        name: csv_writer(sort_into_single_partition(df, *SUMMARY_SORT_KEYS[name]))
        for name, df in tables.items()
    }
    if boundaries_path:
        writers[outputs.DISTRICT_MAP] = build_district_map_writer(
            read_boundaries(spark, boundaries_path, layer)
        )
    write_files(spark, writers, output_dir)

    def get_period_bounds(days_ago: int) -> list | None:
        return latest_date and [
            latest_date - timedelta(days_ago + PERIOD_DAYS - 1),
            latest_date - timedelta(days_ago),
        ]

    return report(
        "prepare",
        current_period=get_period_bounds(0),
        previous_period=get_period_bounds(PERIOD_DAYS),
    )


def prepare_dashboard_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dashboard data files, then join the map, summary and comparison on area code."""
    output_dir = new_work_folder(spark, "prepare")
    daily_aggregates = read_daily_tally(spark, table_path(data_dir, "district_events"))
    run_index(spark, daily_aggregates, output_dir)
    boundaries_path = table_path(data_dir, "district_boundaries")
    run_prepare(
        spark,
        daily_aggregates,
        join(output_dir, outputs.WEEKLY_INDEX),
        boundaries_path,
        output_dir,
    )
    features_df = read_features(spark, join(output_dir, outputs.DISTRICT_MAP))
    summary_df = read_csv(
        spark, join(output_dir, outputs.DISTRICT_SUMMARY), schemas.DISTRICT_SUMMARY
    )
    comparison_df = read_csv(
        spark, join(output_dir, outputs.MAP_COMPARISON), schemas.PERIOD_COMPARISON
    )
    totals_df = summary_df.groupBy("pcode").agg(
        F.sum("event_count").alias("event_count"),
        F.sum("total_intensity").alias("total_intensity"),
    )
    return (
        features_df.select("pcode", "district", "province")
        .join(totals_df, "pcode", "full")
        .join(comparison_df.drop("curr_events", "prev_events"), "pcode", "full")
    )
