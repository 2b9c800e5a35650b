"""Build the dashboard's JSON documents and parse their serialised form back into rows.

A document is a DataFrame with one row and one column, `body`. If grouping keys are passed as
`within`, it has one such row per group. Its size depends on the number of weeks and areas, never
on the number of events.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    arrays_zip,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    explode,
    expr,
    from_json,
    inline,
    json_array_length,
    json_object_keys,
    lit,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from eventatlas.config import PERIOD_DAYS
from eventatlas.functions.dates import (
    Day,
    Days,
    date_array,
    format_display_date,
    date_literal,
    format_iso_date,
)
from eventatlas.functions.nesting import collect_sorted_map, collect_ordered_array
from eventatlas.functions.numbers import round_half_even, sums_or_zero
from eventatlas.plans.scoring import (
    build_province_index,
    load_scored_events,
    summarise_districts,
    build_daily_aggregates,
)
from eventatlas.plans.series import select_distinct_keys, aggregate_national
from eventatlas.sources import schemas

# A chart line: its label, values and colour, plus the styling shared by all lines.
CHART_LINE_SQL = """struct(label, data, border_color AS borderColor, 'transparent' AS backgroundColor,
                 1.5D AS borderWidth, 0 AS pointRadius, 0.3D AS tension)"""

# The map lookup entry for one area.
LOOKUP_ENTRY_SQL = """struct(curr_intensity AS curr, prev_intensity AS prev, intensity_change AS change,
                         curr_events AS currEv, prev_events AS prevEv)"""

SERIES_SCHEMA = schemas.schema(
    label=schemas.TEXT, data=ArrayType(schemas.DOUBLE), borderColor=schemas.TEXT
)
_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_JSON_NUMBER_PATTERN = r"-?\d+(?:\.\d+)?(?:[eE][-+]?\d+)?"


def summarise_headlines(
    weekly_index: DataFrame,
    district_summary: DataFrame,
    latest_date: Day,
    period_days: int = PERIOD_DAYS,
    within: Sequence[str] = (),
) -> DataFrame:
    """Compute the dashboard's headline metrics and period labels as one row.

    A period's start label is the day before its first day, so the current period's start label
    equals the previous period's end label.
    """
    provinces = weekly_index.groupBy(*within, "province_name").agg(
        expr("sum(total_intensity) > 0 AS is_active_province")
    )
    combined = (
        aggregate_national(weekly_index, within)
        .unionByName(provinces, allowMissingColumns=True)
        .unionByName(
            district_summary.selectExpr(*within, "true AS is_district"),
            allowMissingColumns=True,
        )
    )
    metrics = combined.groupBy(*within).agg(
        *sums_or_zero(total_events="events"),
        # Round before casting so that a sum such as 41.999999999 is not truncated to 41.
        round_half_even("nvl(sum(intensity), 0)", 2)
        .cast("long")
        .alias("total_intensity"),
        round_half_even("avg(intensity)", 2).alias("grand_mean"),
        count("week").alias("week_count"),
        format_iso_date(F.min("week")).alias("date_min"),
        format_iso_date(F.max("week")).alias("date_max"),
        count_if("is_active_province").alias("province_count"),
        count_if("is_district").alias("district_count"),
    )
    day_offsets = {
        "curr_start": period_days,
        "curr_end": 0,
        "prev_start": 2 * period_days,
        "prev_end": period_days,
    }
    return metrics.withColumns(
        {
            f"map_{name}": format_display_date(date_sub(date_literal(latest_date), n))
            for name, n in day_offsets.items()
        }
    )


def build_headline_document(
    headlines: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Convert the headline row to a single object with camelCase field names."""

    def to_camel_case(name: str) -> str:
        first, *rest = name.split("_")
        return first + "".join(word.title() for word in rest)

    fields = (
        f"{name} AS {to_camel_case(name)}" for name in headlines.drop(*within).columns
    )
    return headlines.selectExpr(*within, f"struct({', '.join(fields)}) AS body")


def build_weeks_document(
    weekly_index: DataFrame, weeks: Days, within: Sequence[str] = ()
) -> DataFrame:
    """Build the array of weeks that all series are aligned to."""
    return select_distinct_keys(weekly_index, within).select(
        *within, date_array(weeks).alias("body")
    )


def build_array_document(
    df: DataFrame,
    element_sql: str,
    order_by: str,
    families: Sequence[str] = (),
    within: Sequence[str] = (),
) -> DataFrame:
    """Build an array sorted by `order_by`, or an object of such arrays if `families` is given."""
    if not families:
        return df.groupBy(*within).agg(
            collect_ordered_array(element_sql, order_by).alias("body")
        )
    family_columns = {
        family: f"slot_{position}" for position, family in enumerate(families)
    }
    wide_df = df.withColumns(
        {
            column: when(col("family") == family, expr(element_sql))
            for family, column in family_columns.items()
        }
    )
    arrays = (
        collect_ordered_array(column, order_by).alias(family)
        for family, column in family_columns.items()
    )
    return wide_df.groupBy(*within).agg(struct(*arrays).alias("body"))


def build_series_document(
    series: DataFrame,
    palette: Sequence[str],
    families: Sequence[str] = (),
    within: Sequence[str] = (),
) -> DataFrame:
    """Convert `build_top_series` output to chart lines in rank order, cycling through the palette."""
    if not palette:
        raise ValueError("the palette has no colours")
    colour = lit(list(palette))[(col("rank") - 1) % len(palette)]
    return build_array_document(
        series.withColumn("border_color", colour),
        CHART_LINE_SQL,
        "rank",
        families,
        within,
    )


def build_lookup_document(
    comparison: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Convert a period comparison to a single object keyed by area code."""
    return comparison.groupBy(*within).agg(
        collect_sorted_map("pcode", LOOKUP_ENTRY_SQL).alias("body")
    )


def parse_records(documents: DataFrame, record_schema: StructType) -> DataFrame:
    """Parse array documents into one row per element, with its 1-based position as `rank`."""
    elements = posexplode(
        from_json("json", ArrayType(record_schema), {"mode": "FAILFAST"})
    )
    return documents.select("document", elements.alias("position", "record")).select(
        "document", (col("position") + 1).alias("rank"), "record.*"
    )


def explode_families(documents: DataFrame) -> DataFrame:
    """Explode documents into one row per family key, with `document` as a (name, family) struct."""
    arrays = explode(from_json("json", "map<string, string>")).alias("family", "json")
    return documents.select(col("document").alias("name"), arrays).select(
        struct("name", "family").alias("document"), "json"
    )


def parse_series(documents: DataFrame, weeks: Sequence[date]) -> DataFrame:
    """Parse series documents into one row per rank and week."""
    points = arrays_zip(date_array(weeks).alias("week"), col("data").alias("value"))
    lines = parse_records(documents, SERIES_SCHEMA).select("*", inline(points))
    return lines.selectExpr(
        "document", "rank", "week", "label", "value", "borderColor AS border_color"
    )


def parse_lookups(documents: DataFrame) -> DataFrame:
    """Parse map lookup documents into one row per area code."""
    entry_schema = (
        "curr: double, prev: double, change: double, currEv: bigint, prevEv: bigint"
    )
    entries = explode(
        from_json("json", f"map<string, struct<{entry_schema}>>", {"mode": "FAILFAST"})
    )
    return (
        documents.select("document", entries.alias("pcode", "entry"))
        .select("document", "pcode", "entry.*")
        .withColumnsRenamed({"currEv": "curr_ev", "prevEv": "prev_ev"})
    )


def fingerprint_documents(documents: DataFrame) -> DataFrame:
    """Fingerprint each document by its top-level entry count and the count and sum of its numbers."""
    entry_count = coalesce(
        json_array_length("json"), array_size(json_object_keys("json"))
    )
    without_strings = regexp_replace("json", _JSON_STRING_PATTERN, "")
    numbers = regexp_extract_all(without_strings, lit(_JSON_NUMBER_PATTERN), 0).cast(
        "array<double>"
    )
    return documents.select(
        "document",
        entry_count.cast("long").alias("entries"),
        array_size(numbers).cast("long").alias("numbers"),
        aggregate(numbers, lit(0.0), lambda acc, x: acc + x).alias("number_sum"),
    )


def summary_meta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dashboard's twelve headline metrics and period labels."""
    daily, latest_date = build_daily_aggregates(load_scored_events(spark, data_dir))
    return summarise_headlines(
        build_province_index(daily), summarise_districts(daily), latest_date
    )
