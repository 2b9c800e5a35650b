import math
import pickle
import random
import tracemalloc
from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit, regexp_extract_all

from eventatlas.llm.bags import split_terms
from eventatlas.llm.block_max import BlockMaxIndex
from eventatlas.llm.postings import Groups, PostingIndex
from eventatlas.llm.toxicity import (
    KnnConfig,
    fit_toxicity,
    score_toxicity,
    toxicity_scores,
)
from tests.llm.support import (
    make_documents_df,
    edge_case_documents,
    prose,
    with_conflicting_columns,
)
from tests.support.rows import read_rows

LABELS_SCHEMA = "doc_id long, toxic int"

# Synthetic words that stand in for insults.
INSULTS = ["grubn", "snarf", "blerg", "zonk"]


def make_comment(doc_id):
    insults = random.Random(doc_id).choices(INSULTS, k=3) if doc_id % 4 == 0 else []
    return " ".join([prose(doc_id, 80, vocabulary=300), *insults])


@pytest.fixture(scope="module")
def corpus():
    return [(n, make_comment(n)) for n in range(400)] + edge_case_documents()


@pytest.fixture(scope="module")
def model(spark, corpus):
    labels = [(n, int(n % 4 == 0)) for n in range(300)] * 2 + [
        (None, 1),
        (301, None),
        (900, 0),
    ]
    df = with_conflicting_columns(
        make_documents_df(spark, corpus), "toxic", "key", "words"
    )
    return fit_toxicity(df, spark.createDataFrame(labels, LABELS_SCHEMA))


@pytest.mark.parametrize("k", [1, 15, 5000])
def test_block_max_search_matches_brute_force_with_many_ties(k):
    rng = np.random.default_rng(k)
    vectors = rng.integers(1, 4, (3000, 40)) * (rng.random((3000, 40)) < 0.06) / 4
    doc_indices, terms = np.nonzero(vectors)
    index = BlockMaxIndex(doc_indices, terms, vectors[doc_indices, terms], n_terms=40)
    for query in vectors[:150]:
        scores = vectors @ query
        expected = np.argsort(-scores, kind="stable")[
            : min(k, np.count_nonzero(scores))
        ]
        neighbours, cosines = index.nearest(np.flatnonzero(query), query[query > 0], k)
        assert (neighbours.tolist(), cosines.tolist()) == (
            expected.tolist(),
            scores[expected].tolist(),
        )


@pytest.mark.parametrize("k", [1, 15, 5000])
def test_posting_index_search_matches_brute_force_beyond_single_precision(k):
    rng = np.random.default_rng(k)
    base_vectors = rng.random((30, 200)) * (
        rng.random((30, 200)) < 4 / np.arange(4, 204)
    )
    quantised = np.rint(
        base_vectors / np.linalg.norm(base_vectors, axis=1)[:, None] * 2**24
    )
    quantised = quantised[rng.integers(30, size=3000)]
    vectors = (
        quantised + (quantised > 0) * (rng.random(quantised.shape) < 0.1)
    ) / 2**24

    def to_postings(matrix):
        return *np.nonzero(matrix), matrix[np.nonzero(matrix)]

    index = PostingIndex(
        [to_postings(vectors)], np.count_nonzero(vectors, axis=0), len(vectors)
    )
    results = index.nearest(to_postings(vectors[:50]), 50, k, without=slice(20, 700))
    for query, (neighbours, cosines) in zip(vectors[:50], results, strict=True):
        scores = vectors @ query
        scores[20:700] = 0
        expected = np.argsort(-scores, kind="stable")[
            : min(k, np.count_nonzero(scores))
        ]
        assert (neighbours.tolist(), cosines.tolist()) == (
            expected.tolist(),
            scores[expected].tolist(),
        )


@pytest.mark.parametrize("k", [1, 15, 5000])
def test_grouping_separates_languages_and_cross_group_search_matches_brute_force(k):
    rng = np.random.default_rng(k)
    languages = rng.integers(3, size=3000)
    term_probs = np.where(
        languages[:, None] == np.arange(600) % 3, 30 / np.arange(30, 630), 0.002
    )
    vectors = (
        rng.integers(1, 3, term_probs.shape)
        * (rng.random(term_probs.shape) < term_probs)
        / 32
    )
    queries = np.vstack(
        [vectors[:40], vectors[40:80] + vectors[80:120], np.eye(40, 600, -1)]
    )

    def to_postings(matrix):
        return *np.nonzero(matrix), matrix[np.nonzero(matrix)]

    terms = pa.array(map(np.flatnonzero, vectors))
    doc_freq = np.count_nonzero(vectors, axis=0)
    groups = Groups.find(lambda: [terms[:1000], terms[1000:]], doc_freq, len(vectors))
    assert all(
        len(set(languages[groups.homes == group_id])) == 1
        for group_id in set(groups.homes)
    )
    index = PostingIndex([to_postings(vectors)], doc_freq, len(vectors), groups)
    results = index.nearest(
        to_postings(queries), len(queries), k, without=slice(20, 700)
    )
    for query, (neighbours, cosines) in zip(queries, results, strict=True):
        scores = vectors @ query
        scores[20:700] = 0
        expected = np.argsort(-scores, kind="stable")[
            : min(k, np.count_nonzero(scores))
        ]
        assert (neighbours.tolist(), cosines.tolist()) == (
            expected.tolist(),
            scores[expected].tolist(),
        )


def test_index_stores_frequent_terms_in_four_bytes_per_example():
    n_examples = 2000
    terms = np.arange(1024)
    weights = np.full(1024, 1 / 32)
    batches = ((np.full(len(terms), n), terms, weights) for n in range(n_examples))
    tracemalloc.start()
    try:
        index = PostingIndex(batches, np.full(len(terms), n_examples), n_examples)
        ((neighbours, cosines),) = index.nearest(
            (np.zeros_like(terms), terms, weights), 1, 2
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert (neighbours.tolist(), cosines.tolist()) == ([0, 1], [1, 1])
    assert peak_bytes < 5 * n_examples * len(terms)


def test_serialised_model_uses_under_three_bytes_per_posting(spark):
    rows = [(n, prose(n, 1000, vocabulary=2000)) for n in range(200)]
    labels_df = spark.createDataFrame([(n, n % 2) for n, _ in rows], LABELS_SCHEMA)
    fitted = fit_toxicity(make_documents_df(spark, rows), labels_df)
    assert len(pickle.dumps(fitted)) < 3 * sum(
        len(set(text.split())) for _, text in rows
    )


def test_split_terms_returns_alphanumeric_tokens_and_stems(spark):
    texts = [
        "",
        " .",
        "«größere»—ça\u00a0va_x²",
        "\x00😀漢字。ß e\u0301",
        "abcde abcdef abcde-g",
    ]
    tokens_col = regexp_extract_all("text", lit(r"[\p{L}\p{N}]+"), 0)
    terms, doc_indices, term_indices = split_terms(pa.array([*texts, None]))
    assert sorted(
        zip(doc_indices.tolist(), terms.take(term_indices).to_pylist(), strict=True)
    ) == sorted(
        (n, term)
        for n, words in make_documents_df(spark, enumerate(texts))
        .select("doc_id", tokens_col)
        .collect()
        for term in [*words, *(f"{word[:5]}-" for word in words if len(word) > 5)]
    )
    assert len(terms.unique()) == len(terms) == len(set(term_indices))


def test_scoring_short_text_does_not_scan_vocabulary(spark):
    rows = [(n, prose(n, 25_000, vocabulary=10**7)) for n in range(8)]
    labels_df = spark.createDataFrame([(n, 0) for n, _ in rows], LABELS_SCHEMA)
    fitted = fit_toxicity(make_documents_df(spark, rows), labels_df)
    pool = pa.default_memory_pool()
    fitted.judge(pa.array(["the first text builds the index"]))
    bytes_before = pool.total_bytes_allocated()
    _, _, neighbours = fitted.judge(pa.array([prose(5, 10, vocabulary=10**7)]))
    assert pool.total_bytes_allocated() - bytes_before < len(fitted.full_jury.words)
    assert neighbours[0][0]["doc_id"].as_py() == 5


def test_distinguishes_words_with_common_prefix(spark):
    prefixes = ["a", "abcdefg", "abcdefgh", "größere", "漢字漢"]
    suffixes = ["", "0", "a", "z", "é", "字"]
    query_words = sorted(
        {prefix + a + b for prefix in prefixes for a in suffixes for b in suffixes}
    )
    train_words = random.Random(0).sample(query_words, len(query_words) // 2)
    labels_df = spark.createDataFrame(
        [(n, 0) for n in range(len(train_words))], LABELS_SCHEMA
    )
    _, _, neighbours = fit_toxicity(
        make_documents_df(spark, enumerate(train_words)), labels_df
    ).judge(pa.array(query_words))
    for word, hits in zip(query_words, neighbours.to_pylist(), strict=True):
        exact_matches = [
            train_words[hit["doc_id"]] for hit in hits if hit["cosine"] > 0.999
        ]
        assert exact_matches == ([word] if word in train_words else [])


def test_neighbours_are_nearest_examples_by_corpus_wide_tf_idf(spark, corpus, model):
    bags = [(n, Counter((text or "").split())) for n, text in corpus]
    doc_freq = Counter(word for _, bag in bags for word in bag)
    words = model.jury.words.to_pylist()

    def compute_tf_idf(bag):
        idf = [1 + math.log((1 + len(bags)) / (1 + doc_freq[w])) for w in words]
        tf = [1 + math.log(bag[word]) if bag[word] else 0 for word in words]
        return np.multiply(idf, tf) / (np.linalg.norm(np.multiply(idf, tf)) or 1)

    text = "snarf snarf zonk and more"
    cosines = {
        n: compute_tf_idf(bag) @ compute_tf_idf(Counter(text.split()))
        for n, bag in bags[:300]
    }
    row = score_toxicity(make_documents_df(spark, [(1, text.upper())]), model).first()
    assert (row["predicted"], row["words"]) == (1, ["snarf", "zonk"])
    actual_cosines = [neighbour["cosine"] for neighbour in row["neighbours"]]
    assert actual_cosines == pytest.approx(sorted(cosines.values(), reverse=True)[:15])
    assert actual_cosines == pytest.approx(
        [cosines[neighbour["doc_id"]] for neighbour in row["neighbours"]]
    )


def test_text_without_discriminative_words_falls_back_to_full_vocabulary(
    spark, corpus, model
):
    def count_terms(text):
        words = (text or "").split()
        return Counter([*words, *(f"{word[:5]}-" for word in words if len(word) > 5)])

    doc_freq = Counter(word for _, text in corpus for word in count_terms(text))

    def compute_tf_idf(text):
        weights = {
            word: (1 + math.log(count))
            * (1 + math.log((1 + len(corpus)) / (1 + doc_freq[word])))
            for word, count in count_terms(text).items()
        }
        return {
            word: weight / math.hypot(*weights.values())
            for word, weight in weights.items()
        }

    discriminative_words = set(model.jury.words.to_pylist())
    texts = [
        " ".join(w for w in make_comment(n).split() if w not in discriminative_words)
        for n in (1, 350, 351)
    ]
    examples = {n: compute_tf_idf(text) for n, text in corpus[:300]}
    df = make_documents_df(spark, enumerate([*texts, f"{texts[0]} new new words"]))
    for row in score_toxicity(df, model).collect():
        query = compute_tf_idf(row["text"])
        cosines = {
            n: sum(v.get(w, 0) * query[w] for w in query) for n, v in examples.items()
        }
        expected_ids = sorted(cosines, key=cosines.get, reverse=True)[:15]
        assert [neighbour["doc_id"] for neighbour in row["neighbours"]] == expected_ids
        actual_cosines = [neighbour["cosine"] for neighbour in row["neighbours"]]
        assert actual_cosines == pytest.approx([cosines[n] for n in expected_ids])


def test_detects_duplicate_of_toxic_example_with_rare_insults(spark, corpus):
    # Synthetic insults that appear in only one training example.
    rare_text = f"{prose('rare', 30)} frell drokk"
    labels = [*((n, int(n % 4 == 0)) for n in range(300)), (500, 1), (501, 0)]
    train_df = make_documents_df(
        spark, [*corpus[:300], (500, rare_text), (501, prose("calm"))]
    )
    fitted = fit_toxicity(train_df, spark.createDataFrame(labels, LABELS_SCHEMA))
    queries_df = make_documents_df(
        spark, enumerate([rare_text, f"{rare_text} again", prose("calm")])
    )
    rows = sorted(score_toxicity(queries_df, fitted).collect())
    assert [(row["predicted"], row["words"]) for row in rows] == [
        (1, []),
        (1, []),
        (0, []),
    ]
    assert [row["neighbours"][0]["doc_id"] for row in rows] == [500, 500, 501]


def test_discriminative_vocabulary_is_not_truncated(spark):
    # Each numeric token stands in for an insult.
    insults = [f"{n:05}" for n in range(21_000)]
    rows = [
        (n, " ".join(random.Random(n).sample(insults, len(insults)))) for n in range(6)
    ]
    df = make_documents_df(spark, [*rows, *((n, prose(n)) for n in range(6, 12))])
    labels_df = spark.createDataFrame(
        [(n, int(n < 6)) for n in range(12)], LABELS_SCHEMA
    )
    assert not set(insults) - set(fit_toxicity(df, labels_df).jury.words.to_pylist())


def test_keeps_examples_sharing_a_passage_and_removes_near_duplicates(spark):
    unrelated = [(n, f"{prose(n, 60)} {prose('passage', 60)}") for n in range(40)]
    near_duplicates = [(n, f"{prose('copied', 200)} v{n // 2}") for n in range(40, 50)]
    labels_df = spark.createDataFrame([(n, 0) for n in range(50)], LABELS_SCHEMA)
    fitted = fit_toxicity(
        make_documents_df(spark, [*unrelated, *near_duplicates]), labels_df
    )
    rows = sorted(
        score_toxicity(
            make_documents_df(spark, [*unrelated, near_duplicates[0]]), fitted
        ).collect()
    )
    *unrelated_hits, duplicate_hits = (
        [neighbour["doc_id"] for neighbour in row["neighbours"]] for row in rows
    )
    assert [hits[0] for hits in unrelated_hits] == list(range(40))
    assert sum(n >= 40 for n in duplicate_hits) == 1


def test_scores_edge_case_rows_and_detects_insult_at_end_of_long_text(spark, model):
    rows = [*edge_case_documents(), (1, "calm " * 200_000 + "grubn, zonk!")]
    df = with_conflicting_columns(
        make_documents_df(spark, rows), "score", "predicted", "words"
    )
    scored = score_toxicity(df, model).collect()
    assert all(0 < row["score"] < 1 and row["a.b"] == "extra" for row in scored)
    assert [row["predicted"] for row in scored if row["doc_id"] != 903] == [0] * 9 + [1]
    assert score_toxicity(df.limit(0), model).collect() == []


@pytest.mark.parametrize(("labels", "expected"), [([], 0), ([(1, 1), (2, 1)], 1)])
def test_prediction_is_constant_with_fewer_than_two_classes(
    spark, corpus, labels, expected
):
    df = make_documents_df(spark, corpus[:8])
    fitted = fit_toxicity(
        df, spark.createDataFrame(labels, LABELS_SCHEMA), KnnConfig(max_examples=10)
    )
    assert {row["predicted"] for row in score_toxicity(df, fitted).collect()} == {
        expected
    }


def test_calibration_handles_perfectly_separable_labels(spark):
    def make_text(n):
        if n % 20 == 1:
            # Ten texts share these words in different orders: not duplicates, but cosine similarity is 1.
            return " ".join(
                f"{c}{n // 200}" for c in random.Random(n).sample("abcdefghijkl", 12)
            )
        return " ".join([*INSULTS, str(n)]) if n % 10 == 0 else str(n)

    labels = [(n, int(n % 10 == 0)) for n in range(3400)]
    df = make_documents_df(spark, [(n, make_text(n)) for n, _ in labels])
    fitted = fit_toxicity(df, spark.createDataFrame(labels, LABELS_SCHEMA))
    rows = sorted(score_toxicity(df, fitted, keep=["doc_id"]).collect())
    assert [(row["doc_id"], row["predicted"]) for row in rows] == labels
    assert [row["score"] for row in rows] == pytest.approx(
        [toxic for _, toxic in labels], abs=0.01
    )
    assert all(0 < row["score"] < 1 for row in rows)


def test_held_out_f1_score_exceeds_threshold(spark, sample_dir):
    labels = {row["doc_id"]: row["toxic"] for row in read_rows(sample_dir, "labels")}
    rows = toxicity_scores(spark, sample_dir).collect()
    assert len(rows) == len(read_rows(sample_dir, "documents"))
    assert all(
        row["held_out"] == (crc32(str(row["doc_id"]).encode()) % 5 == 0) for row in rows
    )
    held_out = {row["doc_id"]: row for row in rows if row["held_out"]}
    assert not held_out.keys() & {
        neighbour["doc_id"] for row in rows for neighbour in row["neighbours"]
    }
    confusion = Counter(
        (labels[n], row["predicted"]) for n, row in held_out.items() if n in labels
    )
    assert (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[0, 1] + confusion[1, 0])
        > 0.7
    )
