"""Deduplication of runs of consecutive lines by winnowing, using only DataFrame functions.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) keeps the minimum line hash of every window as a
fingerprint. Two identical runs that are at least a window long select the same line, so only
fingerprints need to be joined, and only the matches are extended to the surrounding lines.
Each occurrence is compared with the first occurrence, which avoids pairwise comparisons.
"""

from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_join,
    array_min,
    btrim,
    coalesce,
    col,
    collect_set,
    flatten,
    get,
    inline,
    length,
    lit,
    nvl,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from eventatlas.llm.repeats import find_duplicate_rows
from eventatlas.llm.tables import (
    bind_once,
    document_key,
    load,
    unique_column_name,
    with_text,
)
from eventatlas.sources.workspace import write_intermediate_table

_WHITESPACE_CHARS = " \t\r\f\v"


@dataclass(frozen=True)
class RunThreshold:
    """Minimum run size for deduplication: either `min_lines` lines or `min_chars` characters.

    `min_lines=1` removes every duplicate line.
    """

    min_lines: int = 3
    min_chars: int = 200

    def __post_init__(self) -> None:
        if self.min_lines < 1:
            raise ValueError("min_lines must be at least 1")

    def holds(self, lines: Column, start: Column, count: int) -> Column:
        """Check that `count` lines exist from index `start` and meet the threshold."""
        if count == self.min_lines:
            return (start >= 0) & (start + count <= size(lines))
        sizes = (get(lines, start + n)["size"] for n in range(count))
        return reduce(add, sizes) >= self.min_chars


def _hash_lines(text: Column) -> Column:
    """Return the `hash`, `size` and line `number` of each non-blank line."""
    trimmed = transform(
        split(text, "\n"), lambda line: btrim(line, lit(_WHITESPACE_CHARS))
    )
    hashed_lines = transform(
        trimmed,
        lambda line, line_number: struct(
            xxhash64(line).alias("hash"),
            length(line).alias("size"),
            line_number.alias("number"),
        ),
    )
    return F.filter(hashed_lines, lambda line: line["size"] > 0)


def _winnow(lines: Column, threshold: RunThreshold) -> Column:
    """Return each window's minimum hash as `fingerprint`, with its `position`.

    The window at each line is the shortest run that starts there and meets the threshold.
    """

    def window_minimum(_: Column, start: Column) -> Column:
        candidates = [
            struct(get(lines, i)["hash"].alias("fingerprint"), i.alias("position"))
            for i in (start + n for n in range(threshold.min_lines))
        ]
        windows = [
            when(
                threshold.holds(lines, start, count),
                array_min(array(*candidates[:count])),
            )
            for count in range(1, threshold.min_lines + 1)
        ]
        return coalesce(*windows)

    minima = array_compact(transform(lines, window_minimum))
    return bind_once(
        minima,
        lambda values: F.filter(values, lambda x, i: ~x.eqNullSafe(get(values, i - 1))),
    )


def _extend_runs(lines: Column, position: Column, threshold: RunThreshold) -> Column:
    """Extend the fingerprint at `position` in both directions into runs that meet the threshold.

    Extending by at most one window is enough: the next fingerprint covers the lines beyond it, and
    the overlapping extensions together cover the full match.
    """
    extensions = []
    for count in range(1, threshold.min_lines + 1):
        for offset in range(count):
            *run_lines, next_line = (
                get(lines, position - offset + n) for n in range(count + 1)
            )
            content_hash = xxhash64(lit(offset), *(line["hash"] for line in run_lines))
            run = struct(
                content_hash.alias("content"),
                run_lines[0]["number"].alias("first_line"),
                nvl(next_line["number"] - 1, run_lines[-1]["number"]).alias(
                    "last_line"
                ),
            )
            extensions.append(
                when(threshold.holds(lines, position - offset, count), run)
            )
    return array_compact(array(*extensions))


def find_repeated_lines(
    documents: DataFrame, threshold: RunThreshold = RunThreshold()
) -> DataFrame:
    """Return the sorted line `numbers` of duplicate runs for each `document` key that has any."""
    hashed, _ = write_intermediate_table(
        documents.select(
            document_key().alias("document"), _hash_lines(col("text")).alias("lines")
        )
    )
    lines = col("lines")
    fingerprints = hashed.select("document", inline(_winnow(lines, threshold)))
    matched = find_duplicate_rows(fingerprints, ["fingerprint"])
    anchors = matched.groupBy("document").agg(
        collect_set("position").alias("positions")
    )
    extensions = flatten(
        transform(
            "positions", lambda position: _extend_runs(lines, position, threshold)
        )
    )
    candidate_runs, _ = write_intermediate_table(
        hashed.join(anchors, "document").select("document", inline(extensions))
    )

    location = struct("document", "first_line")
    duplicate_runs = find_duplicate_rows(
        candidate_runs, ["content"], earliest=F.min(location)
    ).filter(location != col("earliest"))
    duplicate_lines = duplicate_runs.selectExpr(
        "document", "explode(sequence(first_line, last_line)) AS number"
    )
    return duplicate_lines.groupBy("document").agg(
        sort_array(collect_set("number")).alias("numbers")
    )


def _drop_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(lines) - 1), line_numbers
        )
        return array_join(transform(remaining_indices, lambda i: lines[i]), "\n")

    return when(line_numbers.isNull(), text).otherwise(
        bind_once(split(text, "\n"), join_remaining_lines)
    )


def remove_repeated_lines(
    documents: DataFrame,
    threshold: RunThreshold = RunThreshold(),
    removed_as: str = "removed_lines",
) -> DataFrame:
    """Remove runs of lines that occurred earlier from each row's `text`, keeping all rows.

    Occurrences are ordered by `doc_id` (nulls first), then by position in the text. The first
    occurrence of a run is kept, unless its lines also belong to another duplicate run. Lines are
    trimmed and compared by 64-bit hash. Blank lines neither count towards a run nor end it; between
    two lines they belong to the preceding one. Column `removed_as` lists the zero-based numbers of
    the removed lines.

    Null and empty texts are unchanged. Rows with the same id and text are treated as one document
    and get the same result; different texts with the same id are ordered by hash. `n_chars` is
    updated, and other columns pass through.
    """
    duplicates_col = unique_column_name(documents, "repeats")
    duplicates = find_repeated_lines(documents, threshold).select(
        struct("*").alias(duplicates_col)
    )
    line_numbers = col(duplicates_col)["numbers"]
    # A shuffle hash join holds only the line numbers in memory and streams the texts unsorted.
    joined = documents.join(
        duplicates.hint("shuffle_hash"),
        document_key() == col(duplicates_col)["document"],
        "left",
    )
    cleaned = with_text(joined, _drop_lines(col("text"), line_numbers))
    return cleaned.withColumn(
        removed_as, nvl(line_numbers, array().cast("array<int>"))
    ).drop(duplicates_col)


def filter_repeated_lines(
    documents: DataFrame, threshold: RunThreshold = RunThreshold()
) -> DataFrame:
    """Apply `remove_repeated_lines` and drop documents that become blank as a result."""
    removed_col = unique_column_name(documents, "removed")
    cleaned = remove_repeated_lines(documents, threshold, removed_as=removed_col)
    return cleaned.filter((size(removed_col) == 0) | col("text").rlike(r"\S")).drop(
        removed_col
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate runs of lines from every document and report which lines were removed."""
    cleaned = remove_repeated_lines(
        load(spark, data_dir, "documents").select("doc_id", "text")
    )
    return cleaned.withColumn("n_removed", size("removed_lines"))
