"""Aggregate functions that collect rows into ordered arrays and maps.

Each collects an entire group into a single value. Use them only for groups bounded by the date
range, the number of areas or a top-k limit, never for event-level data.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def collect_ordered_array(value: str, order_by: str) -> Column:
    """Collect the group's non-null values into an array sorted by column `order_by`."""
    return expr(f"""
        array_sort(
            collect_list(struct({order_by} AS place, {value} AS value))
                FILTER (WHERE {value} IS NOT NULL),
            (a, b) -> CASE WHEN a.place < b.place THEN -1 WHEN a.place > b.place THEN 1 ELSE 0 END
        ).value
    """)


def collect_sorted_map(key: str, value: str) -> Column:
    """Collect the group's values into a map sorted by key. Keys must be unique within the group."""
    return expr(f"map_from_entries(sort_array(collect_list(struct({key}, {value}))))")
