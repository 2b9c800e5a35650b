"""Encode documents to SentencePiece token ids and decode them, using a broadcast transducer.

Rows are processed independently with no shuffle, so duplicate rows get identical results.
"""

import os
from collections.abc import Callable
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, size

from eventatlas.llm.batches import add_columns, sanitize_utf8
from eventatlas.llm.piece_model import parse_model
from eventatlas.llm.tables import load
from eventatlas.llm.transducer import Transducer

DEFAULT_MODEL = "piece_bpe_32k.model"


@cache
def _compile_model(model_bytes: bytes) -> Transducer:
    return Transducer(parse_model(model_bytes))


def load_transducer(path: str | None = None) -> Transducer:
    """Load and compile a model file, by default `DEFAULT_MODEL` in the TOKENIZER_DIR directory.

    Only the driver reads the file; the executors receive the compiled transducer.
    """
    return _compile_model(
        Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)).read_bytes()
    )


def _apply_transducer(
    df: DataFrame,
    input_col: Column,
    transducer: Transducer,
    batch_fn: Callable[[Transducer, pa.Array], list[pa.Array]],
    schema: str,
) -> DataFrame:
    transducer_bc = df.sparkSession.sparkContext.broadcast(transducer)
    return add_columns(
        df, input_col, lambda values: batch_fn(transducer_bc.value, values), schema
    )


def encode(
    documents_df: DataFrame, transducer: Transducer, verify: bool = False
) -> DataFrame:
    """Add `ids`, the token ids of each row's full `text`. Empty or null text yields no tokens.

    With `verify`, also decode the ids and add `round_trip`, which is true if the result equals the
    input. It is false where normalisation changes the text, e.g. U+2581 becomes a space. Existing
    columns with these names are replaced.
    """

    def encode_batch(tokenizer: Transducer, texts: pa.StringArray) -> list[pa.Array]:
        ids = tokenizer.encode(texts)
        return (
            [ids, pc.equal(tokenizer.decode(ids), texts.fill_null(""))]
            if verify
            else [ids]
        )

    schema = "ids array<int>, round_trip boolean" if verify else "ids array<int>"
    return _apply_transducer(
        documents_df, sanitize_utf8(), transducer, encode_batch, schema
    )


def decode(encoded_df: DataFrame, transducer: Transducer) -> DataFrame:
    """Decode each row's `ids` into `text`, replacing any existing column with that name.

    Null or empty arrays decode to an empty string, as do control ids. Invalid UTF-8 bytes become
    U+FFFD, and null or out-of-vocabulary ids are treated as the unknown piece.
    """
    ids = col("ids").cast("array<int>")
    return _apply_transducer(
        encoded_df,
        ids,
        transducer,
        lambda tokenizer, x: [tokenizer.decode(x)],
        "text string",
    )


def count_tokens(documents_df: DataFrame, transducer: Transducer) -> DataFrame:
    """Add `n_tokens`, the number of token ids that `encode` would produce for each row."""

    def count_batch(tokenizer: Transducer, texts: pa.StringArray) -> list[pa.Array]:
        return [pc.list_value_length(tokenizer.encode(texts))]

    return _apply_transducer(
        documents_df, sanitize_utf8(), transducer, count_batch, "n_tokens int"
    )


def sentencepiece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token ids and whether they decode to the original text."""
    documents_df = load(spark, data_dir, "documents").select("doc_id", "text")
    encoded_df = encode(documents_df, load_transducer(), verify=True)
    return encoded_df.select(
        "doc_id", size("ids").alias("n_tokens"), "ids", "round_trip"
    )
