import json
from types import SimpleNamespace

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventatlas.sources import schemas, versioned
from eventatlas.sources.csv_files import read_csv, write_csv
from eventatlas.sources.documents import write_documents
from eventatlas.sources.tables import (
    SchemaMismatchError,
    load,
    read_validated_table,
    read_table,
)
from eventatlas.sources.versioned import VersionedTable
from eventatlas.sources.workspace import (
    CHECKPOINT_DIR_KEY,
    new_work_folder,
    get_shared_folder,
)
from tests.support.odd_tables import EDGE_CASE_NAMES
from tests.support.rows import assert_same_rows

NAME_VALUE_SCHEMA = schemas.schema(name=schemas.TEXT, value=schemas.DOUBLE)
ID_SCHEMA = schemas.schema(id=schemas.LONG)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    names=st.lists(
        st.text(" \t\r\n,\"'\\#aé岛😀", max_size=6), min_size=40, max_size=60
    )
)
@example(names=[*EDGE_CASE_NAMES, None, "NULL", "NaN"])
def test_csv_round_trip_preserves_names(spark, names):
    rows = [(name, None if n % 3 else n * 1e7 + 0.01) for n, name in enumerate(names)]
    path = new_work_folder(spark, "csv")
    write_csv(spark.createDataFrame(rows, NAME_VALUE_SCHEMA), path)
    assert_same_rows(read_csv(spark, path, NAME_VALUE_SCHEMA), rows)


@pytest.mark.parametrize("text", ["value,name\n1.0,2.0\n", "name,value\nPort,many\n"])
def test_csv_read_fails_on_schema_mismatch(spark, tmp_path, text):
    (tmp_path / "table.csv").write_text(text)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path / "table.csv"), NAME_VALUE_SCHEMA).collect()


def test_failed_publish_preserves_previous_documents(spark, tmp_path):
    def make_document(expr):
        return spark.range(1).selectExpr(f"array({expr})")

    write_documents(
        spark,
        {"a.json": make_document("1"), "b.json": make_document("2")},
        str(tmp_path),
    )
    failing_documents = {
        "a.json": make_document("3"),
        "b.json": make_document("assert_true(id > 0)"),
    }
    with pytest.raises(Exception, match="is not true"):
        write_documents(spark, failing_documents, str(tmp_path))
    published = {
        file.name: json.loads(file.read_text()) for file in tmp_path.glob("[!.]*")
    }
    assert published == {"a.json": [1], "b.json": [2]}


def test_catalog_table_columns_are_case_insensitive(spark, odd_dir):
    feed_df = load(spark, odd_dir, "news_events")
    feed_df.toDF(*map(str.upper, feed_df.columns)).createOrReplaceTempView(
        "shouting_feed"
    )
    result_df = read_table(spark, "table:shouting_feed", schemas.REPORT)
    assert (result_df.columns, result_df.count()) == (
        schemas.REPORT.names,
        feed_df.count(),
    )


def test_schema_mismatch_error_lists_invalid_columns(spark, tmp_path):
    spark.range(1).selectExpr("1 AS name").write.parquet(str(tmp_path / "table"))
    with pytest.raises(
        SchemaMismatchError, match="name should be string but is int; value .* absent"
    ):
        read_validated_table(spark, str(tmp_path / "table"), NAME_VALUE_SCHEMA)


def test_work_folders_are_under_configured_checkpoint_dir(spark):
    assert spark.conf.get(CHECKPOINT_DIR_KEY) in new_work_folder(spark, "test")


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def make_partitioned_table(spark, path):
    return VersionedTable(spark, str(path), ID_SCHEMA, F.expr("id div 10"))


def test_commits_append_and_replace_with_snapshot_isolation(spark, tmp_path):
    table = make_partitioned_table(spark, tmp_path)
    table.commit(spark.range(25), marks={"first": 1})
    snapshot_df = table.read()
    table.commit(
        spark.createDataFrame([(3,), (29,)], ID_SCHEMA),
        replacing=[0, 1],
        marks={"next": 2},
    )

    assert_same_rows(snapshot_df, [(n,) for n in range(25)])
    current_df = read_table(spark, str(tmp_path), ID_SCHEMA)
    assert_same_rows(current_df, [(n,) for n in [3, *range(20, 25), 29]])
    reopened = make_partitioned_table(spark, tmp_path)
    assert (reopened.marks, sorted(reopened.partitions)) == (
        {"first": 1, "next": 2},
        [0, 2],
    )


def test_concurrent_writer_cannot_overwrite_commit(spark, tmp_path):
    first_writer = make_partitioned_table(spark, tmp_path)
    second_writer = make_partitioned_table(spark, tmp_path)
    first_writer.commit(spark.range(1))
    with pytest.raises(Exception, match="already exists"):
        second_writer.commit(spark.range(5))
    assert make_partitioned_table(spark, tmp_path).read().count() == 1


def test_partitions_exceeding_folder_limit_are_compacted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versioned, "MAX_FOLDERS_PER_PARTITION", 3)
    table = make_partitioned_table(spark, tmp_path)
    for n in range(5):
        table.commit(spark.range(n, n + 1))
    assert len(table.partitions[0]) <= 3
    assert_same_rows(table.read(), [(n,) for n in range(5)])
