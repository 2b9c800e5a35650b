"""Helpers for building small document DataFrames in tests. All text is synthetic."""

import random

from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = "doc_id long, text string"


def prose(seed, num_words=60, vocabulary=50_000):
    """Generate random text with almost no n-gram overlap between different seeds."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def edge_case_documents():
    """Return rows with nulls, blanks, a very long text, a duplicate row and a duplicate id."""
    return [
        (900, None),
        (901, ""),
        (902, " \n\t "),
        (None, prose("no id")),
        (None, None),
        (903, prose("long", 120_000)),
        (904, prose("repeated")),
        (904, prose("repeated")),
        (904, prose("same id")),
        (905, "\x00 😀 漢字 ß"),
    ]


def make_documents_df(spark, rows):
    """Create a DataFrame from (doc_id, text) rows."""
    return spark.createDataFrame(list(rows), DOCUMENTS_SCHEMA).coalesce(2)


def with_conflicting_columns(df, *names):
    """Add the named columns, plus some that commonly cause name collisions or quoting errors."""
    return df.withColumns(
        {name: lit("extra") for name in (*names, "count", "_0", "a.b")}
    )


def sorted_rows(rows):
    """Return rows as tuples in a deterministic, null-safe order."""
    return sorted(map(tuple, rows), key=repr)
