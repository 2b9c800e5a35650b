import random
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from eventatlas.llm.packing import (
    fill_sequences,
    pack_lengths,
    packed_sequences,
    plan_sequences,
)
from eventatlas.llm.pieces import sentencepiece_ids
from tests.llm.support import sorted_rows, with_conflicting_columns

COSTS = {4: 5.0, 8: 9.0, 16: 20.0}


def reference_best_fit(lengths, capacity):
    """Return the sorted bin loads from best-fit packing with a fixed bin capacity."""
    loads = []
    for length in lengths:
        candidates = [load for load in loads if load + length <= capacity]
        if candidates:
            loads[loads.index(max(candidates))] += length
        else:
            loads.append(length)
    return sorted(loads)


def assert_gapless(plan):
    """Assert that each sequence is contiguous from offset 0 and within capacity. Return utilisation."""
    loads, capacities = defaultdict(int), {}
    for row in sorted(
        (row for row in plan if row["length"]), key=lambda row: row["offset"]
    ):
        assert row["offset"] == loads[row["sequence_id"]]
        loads[row["sequence_id"]] += row["length"]
        capacities[row["sequence_id"]] = row["capacity"]
        assert loads[row["sequence_id"]] <= row["capacity"]
    return sum(loads.values()) / sum(capacities.values())


def test_selects_cheapest_capacity_and_shrinks_last_sequence():
    sequences, offsets, capacities = pack_lengths([12, 5, 4, 3, 3], COSTS)
    assert sequences.tolist() == [0, 1, 0, 1, 2]
    assert offsets.tolist() == [0, 0, 12, 5, 0]
    assert capacities.tolist() == [16, 8, 16, 8, 4]


@given(st.lists(st.integers(1, 16), min_size=1, max_size=60))
def test_variable_size_packing_never_costs_more_than_best_fit_with_shrinking(lengths):
    lengths.sort(reverse=True)
    baseline = reference_best_fit(lengths, 16)
    assert sorted(np.bincount(pack_lengths(lengths, {16: 1.0})[0], lengths)) == baseline

    def min_capacity(load):
        return min(size for size in COSTS if size >= load)

    sequences, _, capacities = pack_lengths(lengths, COSTS)
    loads = np.bincount(sequences, lengths)
    assert capacities.tolist() == [
        min_capacity(loads[sequence]) for sequence in sequences
    ]
    assert sum(COSTS[min_capacity(n)] for n in loads) <= sum(
        COSTS[min_capacity(n)] for n in baseline
    )


def test_edge_case_tokens_are_packed_exactly_once_regardless_of_partitioning(spark):
    rng = random.Random(3)
    rows = [(n, rng.randint(1, 20)) for n in range(200)] + [(500, 3)] * 100
    rows += [(None, 5), (501, None), (502, 0), (503, -4), (504, 1000), (504, 2)]
    df = spark.createDataFrame(rows, "doc_id long, n_tokens int")
    df = with_conflicting_columns(df, "shard", "length", "start", "copy")
    plan = plan_sequences(df, COSTS, shard_size=50).collect()
    assert_gapless(plan)
    assert Counter(
        (row["doc_id"], row["start"], row["length"]) for row in plan
    ) == Counter(
        (doc_id, start, min(max(n or 0, 0) - start, 16))
        for doc_id, n in rows
        for start in range(0, max(n or 0, 1), 16)
    )
    assert {row["doc_id"] for row in plan if row["sequence_id"] is None} == {
        501,
        502,
        503,
    }
    assert len({row["sequence_id"] >> 32 for row in plan if row["doc_id"] == 500}) > 5
    assert sorted_rows(
        plan_sequences(df.repartition(3), COSTS, 50).collect()
    ) == sorted_rows(plan)
    assert plan_sequences(df.limit(0)).collect() == []


def test_sample_documents_round_trip_through_packing(spark, sample_dir):
    plan_df = packed_sequences(spark, sample_dir)
    encoded_df = sentencepiece_ids(spark, sample_dir)
    sequences = {
        row["sequence_id"]: row["ids"]
        for row in fill_sequences(plan_df, encoded_df, -1).collect()
    }
    chunks = sorted(plan_df.collect(), key=lambda row: row["start"])
    assert assert_gapless(chunks) > 0.99
    unpacked = defaultdict(list)
    for row in chunks:
        assert len(sequences[row["sequence_id"]]) == row["capacity"]
        unpacked[row["doc_id"]] += sequences[row["sequence_id"]][row["offset"] :][
            : row["length"]
        ]
    assert unpacked == {row["doc_id"]: row["ids"] for row in encoded_df.collect()}
