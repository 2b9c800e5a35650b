"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output and the data directory. Every stage
except the last preserves the document schema.
"""

import json
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from eventatlas.llm.jaccard_join import deduplicate_similar
from eventatlas.llm.language import fit_language_model, filter_identified_documents
from eventatlas.llm.line_dedup import filter_repeated_lines
from eventatlas.llm.packing import fill_sequences, pack_documents
from eventatlas.llm.part_enum import SimilarityConfig
from eventatlas.llm.pieces import encode, load_transducer
from eventatlas.llm.secret_examples import generate_synthetic_findings
from eventatlas.llm.secret_scan import fit_forest, redact_secrets
from eventatlas.llm.tables import load
from eventatlas.session import build_session
from eventatlas.sources.files import HadoopFolder, join
from eventatlas.sources.tables import write_table
from eventatlas.sources.workspace import write_intermediate_table

SEQUENCES_TABLE = "sequences"


def drop_unknown_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Fit a language ID model on the document labels and drop documents it cannot identify."""
    return filter_identified_documents(docs, fit_language_model(docs))


def drop_repeated_lines(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove previously seen line spans and drop documents that become empty."""
    return filter_repeated_lines(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate documents at 80% Jaccard similarity over 5-word shingles."""
    return deduplicate_similar(docs, SimilarityConfig(words=5, percent=80))


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace credentials with a redaction marker, without dropping any documents."""
    return redact_secrets(
        docs, fit_forest(generate_synthetic_findings(spark)), path="source"
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Assign each document's tokens to positions in the training sequences."""
    return pack_documents(docs, load_transducer())


STAGES = [
    ("language_id", drop_unknown_languages),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, writing each result to the shared directory."""
    docs = load(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs, _ = write_intermediate_table(stage(spark, docs, data_dir))
    return docs


def write_corpus(spark: SparkSession, data_dir: str, output: str) -> dict[str, int]:
    """Write one table per stage and the `sequences` token table to `output`. Return row counts.

    A table becomes visible only once complete, so an interrupted run resumes from the first
    missing table. Use a new output directory for different input documents.
    """
    folder = HadoopFolder(spark, output)
    row_counts = {}
    is_resuming = True
    docs = previous_docs = load(spark, data_dir, "documents")

    def build_sequences(
        spark: SparkSession, plan: DataFrame, data_dir: str
    ) -> DataFrame:
        return fill_sequences(
            plan, encode(previous_docs.select("doc_id", "text"), load_transducer())
        )

    for name, stage in [*STAGES, (SEQUENCES_TABLE, build_sequences)]:
        is_resuming = is_resuming and folder.exists(name)
        if not is_resuming:
            write_table(stage(spark, docs, data_dir), join(output, name))
        previous_docs, docs = docs, spark.read.parquet(join(output, name))
        row_counts[name] = docs.count()
    return row_counts


def main(argv: Sequence[str] | None = None) -> None:
    """Run `write_corpus` on the session configured by spark-submit, or on a local session."""
    parser = ArgumentParser(
        description="Clean documents and pack them into training sequences."
    )
    parser.add_argument(
        "--data", required=True, help="the folder with documents.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="a new folder, or that of a stopped run"
    )
    args = parser.parse_args(argv)
    print(json.dumps(write_corpus(build_session(), args.data, args.output)))


if __name__ == "__main__":
    main()
