"""Utilities for running NumPy code over size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, make_valid_utf8
from pyspark.sql.types import StructType

from eventatlas.sources.workspace import distribute_package

SLICE_BYTES = 4 * 1024 * 1024


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Return (start, end) bounds of chunks whose total size is at most `limit` plus one item."""
    _, starts = np.unique(lengths_to_offsets(sizes)[:-1] // limit, return_index=True)
    return pairwise([*starts.tolist(), len(sizes)])


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def build_list_array(
    offsets: np.ndarray, values: np.ndarray | pa.Array
) -> pa.ListArray:
    """Build a list array by splitting `values` at `offsets`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def get_string_buffers(strings: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and offsets of `strings`, which must have no nulls."""
    offsets = lengths_to_offsets(pc.binary_length(strings).to_numpy())
    joined = pc.binary_join(build_list_array(np.array([0, len(strings)]), strings), "")
    return np.frombuffer(joined[0].as_buffer(), np.uint8), offsets


def decode_code_points(utf8: np.ndarray) -> np.ndarray:
    """Decode UTF-8 bytes into Unicode code points."""
    return np.frombuffer(utf8.tobytes().decode().encode("utf-32-le"), np.uint32)


@dataclass(frozen=True)
class Words:
    """Tokenized texts, dictionary-encoded so that each distinct word is processed only once."""

    distinct: pa.StringArray
    numbers: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.StringArray) -> "Words":
        """Split on ASCII whitespace. Text i has word IDs `numbers[offsets[i]:offsets[i + 1]]`."""
        word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
        words = word_lists.flatten()
        is_nonempty = pc.binary_length(words).to_numpy() > 0
        encoded = words.dictionary_encode()
        offsets = lengths_to_offsets(is_nonempty)[word_lists.offsets.to_numpy()]
        return cls(encoded.dictionary, encoded.indices.to_numpy()[is_nonempty], offsets)


def sanitize_utf8(column_name: str = "text") -> Column:
    """Cast a column to string and replace invalid UTF-8 with U+FFFD so Python can decode it."""
    return make_valid_utf8(col(column_name).cast("string"))


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield batch slices whose first column (strings or lists) holds about `SLICE_BYTES`."""
    for batch in batches:
        values = batch.column(0)
        length_fn = (
            pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        )
        for start, end in chunk_by_size(
            length_fn(values).fill_null(0).to_numpy(), SLICE_BYTES
        ):
            yield batch.slice(start, end - start)


def map_batches(
    df: DataFrame,
    function: Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Distribute this package to the executors and apply `function` with `mapInArrow`."""
    distribute_package(df.sparkSession)
    return df.mapInArrow(function, schema)


def add_columns(
    df: DataFrame,
    input_col: Column,
    compute: Callable[[pa.Array], Sequence[pa.Array]],
    schema: str,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Append the columns that `compute` derives from batches of `input_col`, without a shuffle.

    The columns in `keep` (all by default) pass through unless a new column has the same name.
    """
    added_schema = StructType.fromDDL(schema)
    keep_indices = [
        i
        for i, name in enumerate(df.columns)
        if name.lower() not in added_schema.names and (keep is None or name in keep)
    ]
    renamed_df = df.select(input_col, "*").toDF(
        "_", *(f"_{i}" for i in range(len(df.columns)))
    )
    input_df = renamed_df.select("_", *(f"_{i}" for i in keep_indices))
    output_schema = StructType([*input_df.schema.fields[1:], *added_schema.fields])
    names = output_schema.names

    def append_columns(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            yield pa.record_batch(
                [*batch.columns[1:], *compute(batch.column(0))], names=names
            )

    output_df = map_batches(input_df, append_columns, output_schema)
    return output_df.toDF(*(df.columns[i] for i in keep_indices), *added_schema.names)


def runs(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[Iterator[pa.RecordBatch]]:
    """Group a stream that is sorted by an integer `key`, without holding any group in memory."""

    def split_by_key() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            boundaries = np.flatnonzero(np.diff(batch[key].to_numpy())) + 1
            for start, end in pairwise([0, *boundaries.tolist(), len(batch)]):
                yield batch.slice(start, end - start)

    return (
        group
        for _, group in groupby(
            filter(len, split_by_key()), lambda batch: batch[key][0].as_py()
        )
    )
