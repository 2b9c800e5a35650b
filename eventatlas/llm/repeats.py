"""Find rows with duplicate keys, even when the keys are heavily skewed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count

from eventatlas.operators.lookup import find_hot_keys, salted_join
from eventatlas.sources.workspace import write_intermediate_table


def find_duplicate_rows(
    df: DataFrame, keys: Sequence[str], how: str = "inner", **aggregations: Column
) -> DataFrame:
    """Return the rows with duplicate keys, along with each key's `count` and `aggregations`.

    With `how="left"`, rows with unique keys are also kept, with null aggregates. The input is
    scanned twice. Groups are partially aggregated before the shuffle, and hot keys are salted when
    the aggregates are joined back, so no single task has to process an entire hot key.
    """
    agg_exprs = [
        expr.alias(name) for name, expr in {"count": count("*"), **aggregations}.items()
    ]
    aggregated_df = df.groupBy(*keys).agg(*agg_exprs).filter("count > 1")
    duplicate_keys_df, metrics = write_intermediate_table(
        aggregated_df, total="sum(count)"
    )
    hot_keys = find_hot_keys(duplicate_keys_df, keys, metrics["total"] or 0)
    return salted_join(df, duplicate_keys_df, keys, hot_keys, how)
