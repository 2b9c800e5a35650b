"""Jobs that write the weekly province index and its derived tables as CSV."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrays_zip,
    col,
    collect_set,
    count,
    inline,
    lit,
    size,
    sort_array,
    when,
)

from eventatlas.jobs import outputs
from eventatlas.jobs.outputs import Report, report
from eventatlas.plans.profiling import summary_stats_agg
from eventatlas.plans.scoring import (
    INDEX_KEYS,
    DailyAggregates,
    build_province_index,
    score,
    build_daily_aggregates,
)
from eventatlas.plans.series import build_national_trend
from eventatlas.sources import schemas
from eventatlas.sources.csv_files import (
    sort_into_single_partition,
    read_csv,
    read_header,
    write_csv,
)
from eventatlas.sources.files import join
from eventatlas.sources.tables import read_table, table_path
from eventatlas.sources.workspace import (
    materialise_with_metrics,
    new_work_folder,
    observe,
)

PREVIEW_ROWS = 10


def read_daily_tally(
    spark: SparkSession, events: str | DailyAggregates
) -> DailyAggregates:
    """Aggregate district-tagged events by day, or return precomputed aggregates unchanged.

    Passing the result to other jobs avoids rereading the events.
    """
    if isinstance(events, DailyAggregates):
        return events
    return build_daily_aggregates(
        score(read_table(spark, events, schemas.TAGGED_EVENTS))
    )


def run_index(
    spark: SparkSession, events: str | DailyAggregates, output_dir: str
) -> Report:
    """Overwrite the weekly province index, sorted by week and province."""
    if isinstance(events, DailyAggregates):
        scored_df = events.rows
    else:
        scored_df = score(read_table(spark, events, schemas.TAGGED_EVENTS))
    sorted_df, observation = observe(
        sort_into_single_partition(build_province_index(scored_df), *INDEX_KEYS),
        row_count=count("*"),
        weeks=size(collect_set("week")),
        provinces=size(collect_set("province_name")),
        statistics=summary_stats_agg(schemas.INDEX_MEASURES.names),
    )
    path = join(output_dir, outputs.WEEKLY_INDEX)
    write_csv(sorted_df, path)
    metrics = observation.get
    metrics["statistics"] = [measure.asDict() for measure in metrics["statistics"]]
    preview_rows = (
        read_csv(spark, path, schemas.WEEKLY_INDEX)
        .orderBy(*INDEX_KEYS)
        .take(PREVIEW_ROWS)
    )
    return report("index", preview=[row.asDict() for row in preview_rows], **metrics)


def run_trend(spark: SparkSession, index_path: str, output_dir: str) -> Report:
    """Overwrite the national trend chart's table, derived from the weekly index CSV."""
    trend_df, observation = observe(
        sort_into_single_partition(
            build_national_trend(read_csv(spark, index_path, schemas.WEEKLY_INDEX)),
            "week",
        ),
        weeks=count("*"),
        mean=F.max("grand_mean"),
        peak_week=F.max(when(col("is_peak"), col("week"))),
        peak_intensity=F.max("intensity"),
    )
    write_csv(trend_df, join(output_dir, outputs.NATIONAL_TREND))
    return report("trend", **observation.get)


def run_matrix(spark: SparkSession, events_path: str, output_dir: str) -> Report:
    """Overwrite the zero-filled intensity matrix: one row per week, one column per province."""
    index_df, metrics = materialise_with_metrics(
        build_province_index(
            score(read_table(spark, events_path, schemas.TAGGED_EVENTS))
        ),
        provinces=sort_array(collect_set("province_name")),
    )
    provinces = metrics["provinces"]
    # Pivot on position and rename last, since names may contain dots or differ only in case.
    position = array_position(
        lit(provinces).cast("array<string>"), col("province_name")
    )
    by_week = index_df.withColumn("position", position).groupBy("week")
    matrix_df = by_week.pivot("position", range(1, len(provinces) + 1)).sum(
        "total_intensity"
    )
    write_csv(
        sort_into_single_partition(matrix_df.fillna(0), "week").toDF(
            "week", *provinces
        ),
        join(output_dir, outputs.WEEKLY_MATRIX),
    )
    return report("matrix", provinces=provinces)


def read_matrix(spark: SparkSession, path: str) -> DataFrame:
    """Read a matrix CSV and unpivot it to one row per week and province."""
    provinces = read_header(spark, path)[1:]
    columns = {
        f"column_{position}": schemas.DOUBLE for position in range(len(provinces))
    }
    matrix_df = read_csv(
        spark, path, schemas.schema(week=schemas.DATE, **columns), by_position=True
    )
    cells = arrays_zip(
        lit(provinces).cast("array<string>").alias("province_name"),
        array(*columns).cast("array<double>").alias("intensity"),
    )
    return matrix_df.select("week", inline(cells))


def write_index(spark: SparkSession, data_dir: str) -> str:
    """Write the weekly index of district events to a new work folder and return the CSV path."""
    output_dir = new_work_folder(spark, "index")
    run_index(spark, table_path(data_dir, "district_events"), output_dir)
    return join(output_dir, outputs.WEEKLY_INDEX)


def weekly_province_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the weekly intensity index per province to CSV and read it back."""
    return read_csv(spark, write_index(spark, data_dir), schemas.WEEKLY_INDEX)


def national_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly national intensity with its four-week mean, overall baseline and peak week."""
    output_dir = new_work_folder(spark, "trend")
    run_trend(spark, write_index(spark, data_dir), output_dir)
    return read_csv(
        spark, join(output_dir, outputs.NATIONAL_TREND), schemas.NATIONAL_TREND
    )


def pivot_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the week-by-province matrix to CSV and read it back in long format."""
    output_dir = new_work_folder(spark, "matrix")
    run_matrix(spark, table_path(data_dir, "district_events"), output_dir)
    return read_matrix(spark, join(output_dir, outputs.WEEKLY_MATRIX))
