import random

import pytest

from eventatlas.llm.line_dedup import (
    RunThreshold,
    filter_repeated_lines,
    line_dedup,
    remove_repeated_lines,
)
from tests.llm.support import (
    make_documents_df,
    edge_case_documents,
    sorted_rows,
    prose,
    with_conflicting_columns,
)
from tests.support.rows import read_rows


def brute_force_dedup(rows, threshold):
    """Track every run of lines that meets the threshold and remove all but its first occurrence."""
    seen, result = set(), []
    for doc_id, text in sorted(rows):
        lines = text.split("\n")
        non_blank = [
            (line_no, line.strip())
            for line_no, line in enumerate(lines)
            if line.strip()
        ]
        removed, starts = set(), [line_no for line_no, _ in non_blank]
        for start in range(len(non_blank)):
            for end in range(start + 1, len(non_blank) + 1):
                run = tuple(line for _, line in non_blank[start:end])
                if (
                    len(run) >= threshold.min_lines
                    or sum(map(len, run)) >= threshold.min_chars
                ):
                    if run in seen:
                        removed.update(
                            range(starts[start], [*starts, starts[-1] + 1][end])
                        )
                    seen.add(run)
        deduped_text = "\n".join(
            line for line_no, line in enumerate(lines) if line_no not in removed
        )
        result.append((doc_id, deduped_text, sorted(removed)))
    return sorted_rows(result)


@pytest.mark.parametrize(
    "rule", [RunThreshold(1, 99), RunThreshold(3, 12), RunThreshold(4, 99)], ids=str
)
def test_winnowing_matches_brute_force(spark, rule):
    rng = random.Random(1)
    lines = [
        "",
        " a",
        "a\r",
        "b",
        "c",
        "d",
        "e",
        "seven77",
        "six666",
        "a much longer line",
    ]
    rows = [(n, "\n".join(rng.choices(lines, k=rng.randrange(14)))) for n in range(120)]
    deduped_df = remove_repeated_lines(make_documents_df(spark, rows), rule)
    assert sorted_rows(deduped_df.collect()) == brute_force_dedup(rows, rule)


def test_line_dedup_query_matches_brute_force(spark, sample_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(sample_dir, "documents")]
    deduped_df = line_dedup(spark, sample_dir).drop("n_removed")
    assert sorted_rows(deduped_df.collect()) == brute_force_dedup(rows, RunThreshold())


def test_keeps_first_occurrence_of_common_passage_and_drops_emptied_documents(spark):
    passage = prose("passage", 55)
    rows = [(n, f"own line {n}\n{passage}") for n in range(300)] + [
        (300, passage),
        (301, ""),
    ]
    df = make_documents_df(spark, rows).selectExpr("*", "0L AS n_chars")
    texts = [f"own line 0\n{passage}", *(f"own line {n}" for n in range(1, 300))]
    expected = [(n, text, len(text)) for n, text in [*enumerate(texts), (301, "")]]
    assert sorted_rows(filter_repeated_lines(df).collect()) == sorted_rows(expected)


def test_edge_case_rows_and_conflicting_columns_pass_through(spark):
    column_names = ["repeats", "removed", "document", "lines", "numbers"]
    df = with_conflicting_columns(
        make_documents_df(spark, edge_case_documents()), *column_names
    )
    filtered_df = filter_repeated_lines(df)
    assert filtered_df.columns == df.columns
    assert sorted_rows(filtered_df.collect()) == sorted_rows(df.collect())
    assert filter_repeated_lines(df.limit(0)).collect() == []
