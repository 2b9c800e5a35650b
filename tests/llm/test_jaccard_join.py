import random
import re
from itertools import combinations

import numpy as np
import pytest

from eventatlas.llm import jaccard_join
from eventatlas.llm.jaccard_candidates import find_candidates
from eventatlas.llm.jaccard_join import group_similar, join_similar, deduplicate_similar
from eventatlas.llm.part_enum import SimilarityConfig
from tests.llm.support import (
    make_documents_df,
    edge_case_documents,
    sorted_rows,
    prose,
    with_conflicting_columns,
)
from tests.support import brute
from tests.support.rows import assert_same_rows, read_rows


def shingle_sets(rows, shingle_size):
    sets = {}
    for doc_id, text in rows:
        words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
        starts = range(max(len(words) - shingle_size + 1, 1)) if words else []
        sets[doc_id] = {
            b" ".join(words[start : start + shingle_size]) for start in starts
        }
    return sets


def brute_force_similar_pairs(sets, threshold_percent):
    return [
        (a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(sorted(sets), 2)
        if not sets[a].isdisjoint(sets[b])
        and 100 * len(sets[a] & sets[b]) >= threshold_percent * len(sets[a] | sets[b])
    ]


def expected_groups(rows, config):
    sets = shingle_sets(rows, config.words)
    edges = [pair[:2] for pair in brute_force_similar_pairs(sets, config.percent)]
    return [
        (n, len(sets[n]), component_id)
        for n, component_id in brute.components(set(sets), edges).items()
    ]


def families():
    """Generate near-duplicates by successive edits, so that many pairs fall near any threshold."""
    rng, texts = random.Random(2), []
    for seed, length in enumerate([1, 3, 5, 8, 12, 20, 35, 60, 100, 170, 300]):
        variants = [prose(seed, length).split()]
        for _ in range(25):
            words = list(rng.choice(variants))
            for _ in range(rng.randrange(2 + length // 40)):
                pos = rng.randrange(len(words) + 1)
                words[pos : pos + rng.randrange(2)] = [
                    f"x{rng.random()}"
                ] * rng.randrange(3)
            variants.append(words)
        texts += [rng.choice(" \t\n").join(words) for words in variants]
    rng.shuffle(texts)
    return list(enumerate([*texts, "A b", "a  B\r", "É b", "é b", "a\xa0b"]))


@pytest.mark.parametrize("percent", [50, 80, 85, 97])
def test_sets_at_threshold_share_more_signatures_than_can_be_pruned(percent):
    config = SimilarityConfig(percent=percent)
    rng = np.random.default_rng(percent)
    for num_shared in [*range(1, 200), *range(200, 3000, 37)]:
        num_different = num_shared * (100 - percent) // percent
        for num_left_only in {0, num_different // 2} if num_different else ():
            hashes = rng.integers(
                2**64, size=num_shared + num_different, dtype=np.uint64
            )
            signatures = [
                config.sign(np.sort(x))
                for x in (hashes[: num_shared + num_left_only], hashes[num_left_only:])
            ]
            shared_signatures = np.intersect1d(signatures[0][0], signatures[1][0])
            counts = np.bincount((shared_signatures & 1).astype(int), minlength=2)
            assert (counts > np.maximum(signatures[0][1], signatures[1][1])).any()


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(4, 85), SimilarityConfig(2, 60)], ids=str
)
def test_groups_match_brute_force(spark, similarity, monkeypatch):
    monkeypatch.setattr(jaccard_join, "SETS_PER_BLOCK", 4)
    groups_df = group_similar(make_documents_df(spark, families()), similarity)
    assert_same_rows(
        groups_df.drop("group_size"), expected_groups(families(), similarity)
    )


def test_join_returns_all_similar_pairs_of_distinct_sets(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "SETS_PER_BLOCK", 4)
    sets = shingle_sets(families(), 5)
    similar_pairs = brute_force_similar_pairs(sets, 80)
    canonical_ids = {
        n: min(m for m in sets if m == n or sets[n] and sets[m] == sets[n])
        for n in sets
    }
    pairs_df, membership_df = join_similar(make_documents_df(spark, families()))
    assert_same_rows(
        pairs_df,
        [
            (a, b, j)
            for a, b, j in similar_pairs
            if (canonical_ids[a], canonical_ids[b]) == (a, b)
        ],
    )
    assert_same_rows(
        membership_df,
        [
            (n, canonical_ids[n], sum(n in pair[:2] for pair in similar_pairs))
            for n in sets
        ],
    )


def test_finds_candidate_cluster_pairs_when_signature_spans_multiple_blocks(
    spark, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "CAMPS_PER_LOT", 2)
    clusters = [(n, n % 3 > 0) for n in range(40)]
    clusters_df = spark.createDataFrame(
        list(enumerate(clusters)), "key long, camp struct<home long, settled boolean>"
    )
    keys_by_signature = {1: range(30), 2: range(28, 33), 3: [39]}
    signatures_df = spark.createDataFrame(
        [
            (signature, key)
            for signature, keys in keys_by_signature.items()
            for key in keys
        ],
        "signature long, key long",
    )
    expected = {
        (clusters[a], clusters[b])
        for keys in keys_by_signature.values()
        for a, b in combinations(keys, 2)
    }
    expected |= {(cluster, cluster) for cluster in clusters if not cluster[1]}
    assert sorted(
        jaccard_join._find_candidate_cluster_pairs(clusters_df, signatures_df).collect()
    ) == sorted(expected)


def test_jaccard_groups_query_matches_brute_force(spark, sample_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(sample_dir, "documents")]
    groups_df = jaccard_join.jaccard_groups(spark, sample_dir).drop("group_size")
    assert_same_rows(groups_df, expected_groups(rows, SimilarityConfig(4, 85)))


def test_passage_shared_by_all_documents_produces_few_candidates(spark):
    rows = [(n, f"{prose(n, 200)} {prose('quoted', 100)}") for n in range(1000)]
    assert (
        find_candidates(make_documents_df(spark, rows), SimilarityConfig()).sets.count()
        < 10
    )


def make_templated_text(suffix_lengths):
    """Build documents from one template plus unique suffixes; each suffix word adds one shingle."""
    suffixes = (
        " ".join(f"own{n}x{i}" for i in range(length))
        for n, length in enumerate(suffix_lengths)
    )
    return list(enumerate(f"{prose('template', 104)} {suffix}" for suffix in suffixes))


def test_documents_just_below_threshold_are_never_compared(spark, monkeypatch):
    tile_counts = []
    original_compare = jaccard_join._compare

    def compare_spy(tiles_df, *args, **kwargs):
        tile_counts.append(tiles_df.count())
        return original_compare(tiles_df, *args, **kwargs)

    monkeypatch.setattr(jaccard_join, "_compare", compare_spy)
    groups_df = group_similar(
        make_documents_df(spark, make_templated_text([13, 14, 20, 30] * 500))
    )
    assert groups_df.filter("group_size = 1").count() == 2000
    assert tile_counts == [0]


def test_templated_documents_match_at_or_above_threshold(spark):
    rows = make_templated_text([*range(30), 12, 13])
    expected_pairs = brute_force_similar_pairs(shingle_sets(rows, 5), 80)
    assert {(0, 25, 0.8), (12, 13, 0.8)} <= set(expected_pairs)
    assert_same_rows(join_similar(make_documents_df(spark, rows))[0], expected_pairs)


def test_deduplication_keeps_one_row_per_group_with_edge_cases(spark):
    near_duplicates = [(n, f"{prose('crowd', 100)} ending{n}") for n in range(600)]
    rows = [
        *near_duplicates,
        *edge_case_documents(),
        (906, ""),
        (907, prose("long", 119_000)),
    ]
    df = with_conflicting_columns(
        make_documents_df(spark, rows), "document", "digest", "key", "rank"
    )
    deduplicated_df = deduplicate_similar(df)
    assert deduplicated_df.columns == df.columns
    expected = {near_duplicates[0], *edge_case_documents(), (906, "")}
    assert sorted_rows(
        deduplicated_df.select("doc_id", "text").collect()
    ) == sorted_rows(expected)


def test_handles_null_ids_duplicate_rows_and_empty_input(spark):
    df = make_documents_df(
        spark, [(None, "a"), (7, "a"), (7, "a"), (None, "b"), (3, None), (4, "")]
    )
    expected = [(None, 1, 7, 3), (7, 1, 7, 3), (7, 1, 7, 3), (None, 1, None, 1)]
    expected += [(3, 0, 3, 1), (4, 0, 4, 1)]
    assert sorted_rows(group_similar(df).collect()) == sorted_rows(expected)
    assert group_similar(df.limit(0)).collect() == []
