from itertools import accumulate, pairwise

import pyarrow as pa
import pytest

import corpus_pipeline
from eventatlas.llm.pieces import load_transducer
from eventatlas.llm.secret_scan import REPLACEMENT
from eventatlas.llm.tables import load
from eventatlas.sources.workspace import write_intermediate_table
from tests.llm.support import edge_case_documents, with_conflicting_columns
from tests.llm.test_language import generate_text


def test_each_stage_cleans_dirty_documents_and_preserves_clean_ones(spark):
    clean_texts = {n: generate_text("aa" if n % 2 else "bb", n, 60) for n in range(40)}
    unique_line = generate_text("aa", 100)
    duplicate_line = clean_texts[1]
    # Fake credential for testing.
    secret_text = f"{generate_text('bb', 101)} password=4be81f0c9a7d35e26b end"
    dirty_texts = {
        50: "1 2 3",
        51: clean_texts[2],
        52: f"{unique_line}\n{duplicate_line}",
        53: f"{clean_texts[3]} ka",
        54: secret_text,
    }
    rows = [
        (n, text, "aa" if n % 2 else "bb", "web", len(text))
        for n, text in clean_texts.items()
    ]
    rows += [
        (n, text, None, None, None)
        for n, text in [*dirty_texts.items(), *edge_case_documents()]
    ]
    df = spark.createDataFrame(
        rows + rows[:1], "doc_id text lang source n_chars".split()
    )
    docs_df = input_df = with_conflicting_columns(
        df, "language", "document", "scan", "n_tokens"
    )

    texts_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df, _ = write_intermediate_table(stage(spark, docs_df, "unused"))
        assert docs_df.dtypes == input_df.dtypes
        texts_by_stage[name] = {
            row["doc_id"]: row["text"]
            for row in docs_df.filter("doc_id < 900").collect()
        }
    assert texts_by_stage["language_id"] == clean_texts | {
        n: dirty_texts[n] for n in (51, 52, 53, 54)
    }
    assert texts_by_stage["line_dedup"] == clean_texts | {
        52: unique_line,
        53: dirty_texts[53],
        54: secret_text,
    }
    assert texts_by_stage["near_duplicates"] == clean_texts | {
        52: unique_line,
        54: secret_text,
    }
    assert texts_by_stage["secret_scan"][54].endswith(f"password={REPLACEMENT} end")
    assert (
        docs_df.filter("n_chars != length(text)").isEmpty()
        and docs_df.filter("doc_id = 0").count() == 1
    )

    plan_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, "unused")
    assert {row["doc_id"] for row in plan_df.filter("doc_id < 900").collect()} == {
        *clean_texts,
        52,
        54,
    }


def test_empty_corpus_produces_no_sequences(spark, sample_dir, tmp_path):
    load(spark, sample_dir, "documents").limit(0).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_interrupted_run_resumes_and_sequences_decode_to_cleaned_texts(
    spark, tmp_path, monkeypatch
):
    texts = {n: generate_text("aa" if n % 2 else "bb", n, 60) for n in range(40)}
    # Fake credential for testing.
    raw_texts = texts | {0: f"{texts[0]} password=4be81f0c9a7d35e26b", 41: texts[1]}
    rows = [
        (n, text, "aa" if n % 2 else "bb", "web", len(text))
        for n, text in raw_texts.items()
    ]
    df = spark.createDataFrame(rows, "doc_id text lang source n_chars".split())
    df.coalesce(2).write.parquet(str(tmp_path / "documents.parquet"))
    stages = corpus_pipeline.STAGES
    folders = (str(tmp_path), str(tmp_path / "corpus"))

    def fail(*_):
        raise InterruptedError

    failing_stages = [(name, fail) for name, _ in stages]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages[:2] + failing_stages[2:])
    with pytest.raises(InterruptedError):
        corpus_pipeline.write_corpus(spark, *folders)
    monkeypatch.setattr(corpus_pipeline, "STAGES", failing_stages[:2] + stages[2:])
    row_counts = corpus_pipeline.write_corpus(spark, *folders)
    assert list(row_counts.values())[:5] == [41, 40, 40, 40, 40]

    decoded_texts = {}
    for row in spark.read.parquet(f"{folders[1]}/sequences").collect():
        bounds = pairwise(accumulate(row["lengths"], initial=0))
        chunks = pa.array([row["ids"][start:end] for start, end in bounds])
        decoded_texts.update(
            zip(row["doc_ids"], load_transducer().decode(chunks).tolist(), strict=True)
        )
    assert decoded_texts == texts | {0: f"{texts[0]} password={REPLACEMENT}"}
