"""Deduplication, top-k and ranking operators that do not depend on input order."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, max_by, row_number, substring


def keep_best_per_key(
    df: DataFrame,
    keys: Sequence[str],
    priority: Column,
    count_as: str | None = None,
    choose: Callable[[Column, Column], Column] = max_by,
) -> DataFrame:
    """Deduplicate on `keys`, keeping the highest-`priority` row and optionally the group size.

    Partial aggregation means each task shuffles at most one row per key, regardless of the
    number of duplicates. Pass `choose=F.min_by` to keep the lowest-priority row instead.
    """
    value_cols = ", ".join(f"`{name}`" for name in df.columns if name not in keys)
    # Structs use sort-based aggregation, which is fastest with a high-cardinality leading key.
    best = df.groupBy(F.hash(*keys), *keys).agg(
        choose(expr(f"struct({value_cols})"), priority).alias("_best"),
        expr("count(*) AS _size"),
    )
    columns = [
        f"`{name}`" if name in keys else f"_best.`{name}`" for name in df.columns
    ]
    return best.selectExpr(*columns, *([f"_size AS {count_as}"] if count_as else []))


def top_k(
    df: DataFrame, k: int, order_by: Sequence[Column | str], within: Sequence[str] = ()
) -> DataFrame:
    """Return the first `k` rows of each group with their `rank`. `order_by` must break all ties.

    Spark keeps only `k` rows per group in each task before the shuffle.
    """
    rank = row_number().over(Window.partitionBy(*within).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(f"rank <= {k}")


def rank_distinct_strings(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Rank distinct strings from 1 in code point order, avoiding a single-partition sort.

    Strings are ranked within buckets that share a three-character prefix, then offset by the
    total size of the preceding buckets.
    """
    bucketed = df.withColumn("_block", substring(input_col, 1, 3))
    preceding_count = F.sum("count").over(Window.orderBy("_block")) - col("count")
    offsets = (
        bucketed.groupBy("_block")
        .count()
        .select("_block", preceding_count.alias("_offset"))
    )
    local_rank = row_number().over(Window.partitionBy("_block").orderBy(input_col))
    global_rank = (col("_offset") + local_rank).cast("int")
    return bucketed.join(offsets, "_block").select(
        *df.columns, global_rank.alias(output_col)
    )
