import pytest
from pyspark.sql import functions as F

from eventatlas.operators.lookup import (
    BROADCAST_LIMIT_KEY,
    LookupTable,
    find_hot_keys,
    salt_hot_keys,
)
from eventatlas.operators.ranking import keep_best_per_key, rank_distinct_strings
from eventatlas.plans.cleaning import report_priority
from tests.support.rows import assert_same_rows


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows have key 0 and another third a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 50 END AS key"
    return spark.range(3000).selectExpr("id", key_expr)


@pytest.fixture
def labels(spark):
    return spark.range(80).selectExpr("id % 40 AS key", "string(id) AS label")


@pytest.mark.parametrize("how", ["inner", "left", "anti"])
def test_lookup_join_matches_dataframe_join(skewed, labels, how, any_size):
    joined_df = LookupTable(labels, ["key"]).join(skewed, how)
    assert_same_rows(
        joined_df, skewed.join(labels, "key", how).select(*joined_df.columns).collect()
    )


def test_only_hot_keys_are_salted_and_replicated(skewed, labels):
    hot_keys = find_hot_keys(skewed.groupBy("key").count(), ["key"], total=3000)
    salted_df, lookup_df = salt_hot_keys(skewed, labels, ["key"], hot_keys)
    max_group_size = (
        salted_df.groupBy("key", "_salt").count().agg(F.max("count")).first()[0]
    )
    assert max_group_size < 1.2 * 3000 / 8
    assert lookup_df.filter("key != 0").count() == labels.filter("key != 0").count()


def test_salting_distributes_identical_rows(spark, labels):
    duplicates_df = spark.range(10_000, numPartitions=40).selectExpr("0L AS key")
    hot_keys = find_hot_keys(
        duplicates_df.groupBy("key").count(), ["key"], total=10_000
    )
    salted_df, _ = salt_hot_keys(duplicates_df, labels, ["key"], hot_keys)
    assert (
        salted_df.groupBy("_salt").count().agg(F.max("count")).first()[0] < 10_000 / 3
    )


def test_broadcast_depends_on_measured_table_size(spark, configure):
    configure({BROADCAST_LIMIT_KEY: "100000"})
    keys_df = spark.range(100).withColumnRenamed("id", "key")
    assert LookupTable(keys_df, ["key"]).fits_broadcast
    for wide_expr in [
        "repeat('x', 2000)",
        "sequence(1L, 200L)",
        "array(struct(repeat('x', 2000)))",
    ]:
        assert not LookupTable(
            keys_df.selectExpr("key", f"{wide_expr} AS wide"), ["key"]
        ).fits_broadcast


@pytest.mark.parametrize("partitions", [1, 3])
def test_deduplication_prefers_most_sources_then_lowest_id(spark, partitions):
    reports = [("a", 1, 2), ("a", 3, 5), ("a", 2, 5), ("a", 0, None)]
    reports += [("b", 9, None), ("b", 8, None)]
    reports_df = spark.createDataFrame(
        reports, "key string, event_id long, numsources long"
    )
    result_df = keep_best_per_key(
        reports_df.repartition(partitions),
        ["key"],
        report_priority(),
        count_as="reports",
    )
    assert_same_rows(result_df, [("a", 2, 5, 4), ("b", 8, None, 2)])


def test_strings_are_ranked_in_code_point_order(spark):
    texts = [
        "",
        " 190",
        "1",
        "18",
        "182",
        "1821",
        "1822",
        "190",
        "Z",
        "a",
        "é",
        "～",
        "😀",
    ]
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    expected = [(text, rank) for rank, text in enumerate(sorted(texts), start=1)]
    assert_same_rows(rank_distinct_strings(df, "text", "number"), expected)
