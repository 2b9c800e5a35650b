import pytest
from pyspark.sql.functions import col, xxhash64

from eventatlas.llm.syncmers import (
    SyncmerScheme,
    align_anchors,
    fingerprint_documents,
    anchor_similarity,
    find_reused_passages,
)
from tests.llm.support import (
    make_documents_df,
    edge_case_documents,
    prose,
    with_conflicting_columns,
)


def compare_texts(spark, left_text, right_text):
    pair_df = spark.createDataFrame([(left_text, right_text)], "a string, b string")
    anchors_df = pair_df.select(
        *(SyncmerScheme().anchors(col(column)).alias(column) for column in "ab")
    )
    return anchors_df.select(
        anchor_similarity(anchors_df.a, anchors_df.b),
        align_anchors(anchors_df.a, anchors_df.b),
    ).first()


@pytest.mark.parametrize(("k", "s"), [(6, 2), (3, 1), (9, 4)])
def test_anchors_are_closed_syncmers(spark, k, s):
    words = prose(1, 400, vocabulary=5).split()
    smers_df = spark.createDataFrame(
        [words[i : i + s] for i in range(len(words) - s + 1)]
    )
    hashes = [
        row[0]
        for row in smers_df.select(xxhash64(*map(xxhash64, smers_df.columns))).collect()
    ]
    windows = [hashes[i : i + k - s + 1] for i in range(len(words) - k + 1)]
    expected = [
        i for i, window in enumerate(windows) if min(window) in (window[0], window[-1])
    ]

    df = make_documents_df(spark, [(1, " ".join(words))])
    anchors = fingerprint_documents(df, SyncmerScheme(k, s)).first()["anchors"]
    assert [anchor["position"] for anchor in anchors] == expected
    kmers = {
        (a["hash"], tuple(words[a["position"] : a["position"] + k])) for a in anchors
    }
    assert len(kmers) == len(dict(kmers)) == len({kmer for _, kmer in kmers})


def test_nine_word_overlap_yields_shared_anchor_in_any_context(spark):
    rows = [
        (
            n,
            f"{prose((n + 1) * seed, n % 7)} {prose(f'shared {n}', 9)} {prose(-n * seed, 5)}",
        )
        for n in range(200)
        for seed in (1000, 1001)
    ]
    fingerprints = fingerprint_documents(make_documents_df(spark, rows)).collect()
    for left, right in zip(fingerprints[::2], fingerprints[1::2], strict=True):
        assert set(left["fingerprint"].split()) & set(right["fingerprint"].split())


def test_alignment_locates_moved_passages_by_shift(spark):
    first, second = prose(1, 100), prose(2, 50)
    rearranged = f"{second}\n{prose(3, 7)}  {first.upper()}"
    score, passages = compare_texts(spark, f"{first} {second}", rearranged)
    assert 0.7 < score < 1
    assert [passage["shift"] for passage in passages] == [-100, 57]
    assert 100 <= passages[0]["first"] <= 103 and 141 <= passages[0]["last"] <= 144
    assert 0 <= passages[1]["first"] <= 3 and 91 <= passages[1]["last"] <= 94


@pytest.mark.parametrize(
    ("text", "other", "expected"),
    [
        (None, " ", 1),
        ("", "word", 0),
        ("two words", "Two\nwords", 1),
        ("two words", "words two", 0),
        (prose(1), prose(2), 0),
        ("la " * 500, "la " * 90, 1),
    ],
    ids=range(6),
)
def test_similarity_of_blank_short_unrelated_and_repetitive_texts(
    spark, text, other, expected
):
    assert compare_texts(spark, text, other)[0] == expected


def test_text_without_spaces_is_fingerprinted_by_character(spark):
    text = "".join(chr(0x4E00 + 37 * n % 5000) for n in range(300))
    assert 0.5 < compare_texts(spark, text, text[:200])[0] < 0.8


def test_fingerprints_edge_case_rows(spark):
    df = with_conflicting_columns(
        make_documents_df(spark, edge_case_documents()), "anchors", "fingerprint"
    )
    rows = fingerprint_documents(df).collect()
    assert [bool(row["fingerprint"]) for row in rows] == [
        bool((text or "").strip()) for _, text in edge_case_documents()
    ]
    assert len({row["fingerprint"] for row in rows if row["doc_id"] == 904}) == 2
    assert fingerprint_documents(df.limit(0)).collect() == []


def test_reused_passage_is_attributed_to_first_document(spark):
    passage = prose("passage", 50)
    short_passage = prose("brief", 20)
    texts = {
        n: f"{prose(n, 3 + n % 17)} {passage} {prose(n + 0.5)} {short_passage}"
        for n in range(300)
    }
    texts |= {n: prose(n, 200) for n in range(300, 400)}
    matches = find_reused_passages(make_documents_df(spark, texts.items())).collect()
    assert sorted(row["doc_id"] for row in matches) == list(range(1, 300))
    for doc_id, start, length, source_id, source_start, _ in matches:
        assert source_id == 0 and 42 <= length <= 50
        assert (
            texts[doc_id].split()[start:][:length]
            == texts[0].split()[source_start:][:length]
        )


def test_passage_is_split_by_paragraph_edit_but_not_by_word_edit(spark):
    words = prose("original", 300).split()
    edited = [
        *words[:50],
        "changed",
        *words[51:120],
        *prose("new", 60).split(),
        *words[180:],
    ]
    df = make_documents_df(
        spark, [(1, " ".join(words)), (2, "lead " + " ".join(edited))]
    )
    first, second = sorted(find_reused_passages(df).collect())
    for row, start in ((first, 0), (second, 180)):
        assert (
            row["source_start"] == row["start"] - 1
            and start <= row["source_start"] <= start + 4
        )
        assert 112 <= row["length"] <= 120


def test_edge_case_rows_produce_no_self_matches(spark):
    rows = [
        *edge_case_documents(),
        (906, prose("no id")),
        *[(907, prose("repeated"))] * 2,
    ]
    df = with_conflicting_columns(
        make_documents_df(spark, rows), "document", "anchors", "hash", "source"
    )
    matches = find_reused_passages(df).select("doc_id", "source_id").collect()
    assert sorted(map(tuple, matches)) == [(906, None), (907, 904)]
    assert find_reused_passages(df.limit(0)).collect() == []
