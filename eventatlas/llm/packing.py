"""Best-fit decreasing bin packing of documents into training sequences of several allowed lengths.

A document is split only if it exceeds the maximum sequence length (Ding et al., "Fewer truncations
improve language modeling", 2024). Chunks are assigned, longest first, to the open sequence with the
least remaining capacity that fits them. If none fits, a new sequence is opened at the length with
the lowest cost per token. Finally, each sequence is resized to the cheapest length that fits its
contents (Crainic et al., 2011).

Chunks are hash-partitioned into shards of bounded size, which are packed independently. Only ids
and lengths are shuffled.
"""

from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    desc,
    expr,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from eventatlas.llm.batches import map_batches, runs
from eventatlas.llm.pieces import count_tokens, load_transducer
from eventatlas.llm.tables import load
from eventatlas.llm.transducer import Transducer
from eventatlas.parallel import repartition_by_keys
from eventatlas.sources.workspace import write_intermediate_table

_COPIES_PER_ROW = 65_536


def estimate_training_costs(
    capacities: Iterable[int] = (512, 1024, 2048, 4096, 8192),
    hidden_size: int = 4096,
    overhead: int = 32,
) -> dict[int, float]:
    """Estimate a transformer's training cost for each sequence length, in token equivalents.

    The cost is the sum of a fixed overhead, the token count and a quadratic attention term.
    """
    return {size: overhead + size + size**2 / (12 * hidden_size) for size in capacities}


def _pack_best_fit(
    lengths: Sequence[int], costs: Mapping[int, float]
) -> tuple[list[int], list[int]]:
    """Assign a sequence and offset to each of the descending `lengths`, using sizes in `costs`."""
    ascending = lengths[::-1]
    prefix_sums = [0, *accumulate(ascending)]
    free_capacities = []
    sequences_by_free_capacity = defaultdict(list)
    used_tokens, sequence_ids, offsets = [], [], []

    def cost_per_token(size: int, length: int, num_pending: int) -> float:
        eligible_tokens = prefix_sums[
            bisect_right(ascending, size - length, hi=num_pending)
        ]
        return costs[size] / min(length + eligible_tokens, size)

    for num_processed, length in enumerate(lengths, start=1):
        best_fit_index = bisect_left(free_capacities, length)
        if best_fit_index < len(free_capacities):
            free_capacity = free_capacities[best_fit_index]
            sequence_id = sequences_by_free_capacity[free_capacity].pop()
            if not sequences_by_free_capacity[free_capacity]:
                del free_capacities[best_fit_index]
        else:
            num_pending = len(lengths) - num_processed
            _, free_capacity = min(
                (cost_per_token(n, length, num_pending), n)
                for n in costs
                if n >= length
            )
            sequence_id = len(used_tokens)
            used_tokens.append(0)
        sequence_ids.append(sequence_id)
        offsets.append(used_tokens[sequence_id])
        used_tokens[sequence_id] += length
        if remaining := free_capacity - length:
            if not sequences_by_free_capacity[remaining]:
                insort(free_capacities, remaining)
            sequences_by_free_capacity[remaining].append(sequence_id)
    return sequence_ids, offsets


def pack_lengths(
    lengths: Sequence[int], costs: Mapping[int, float]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sequence id, offset and capacity for each of `lengths`, given in descending order.

    Short sequences look cheap but may end up underfilled, so each size is tried as the minimum
    size for new sequences (Kang and Park, 2003), and the lowest-cost packing is returned.
    """
    sizes = sorted(costs)
    cheapest_capacities = np.array(
        [min(sizes[i:], key=costs.get) for i in range(len(sizes))]
    )
    packings = []
    for min_size in sizes:
        sequence_ids, offsets = _pack_best_fit(
            lengths, {n: costs[n] for n in sizes if n >= min_size}
        )
        capacities = cheapest_capacities[
            np.searchsorted(sizes, np.bincount(sequence_ids, lengths))
        ]
        total_cost = sum(costs[capacity] for capacity in capacities.tolist())
        packings.append(
            (
                total_cost,
                np.array(sequence_ids),
                np.array(offsets),
                capacities[sequence_ids],
            )
        )
    return min(packings, key=lambda packing: packing[0])[1:]


def plan_sequences(
    token_counts: DataFrame,
    costs: Mapping[int, float] | None = None,
    shard_size: int = 20_000,
) -> DataFrame:
    """Build a packing plan from each row's `doc_id` and `n_tokens`. Other columns are ignored.

    `costs` maps allowed sequence lengths to their cost and defaults to `estimate_training_costs()`.
    The result has one row per chunk: `length` tokens of the document, beginning at `start`, are
    placed at `offset` in sequence `sequence_id` of size `capacity`. Both positions are zero-based.

    Every row is packed, including those with a null id. Rows with the same id and token count are
    distinguished by `copy`. A null or non-positive token count yields one unassigned chunk of
    length 0. Ties are broken by id, so the result is independent of input order and partitioning.
    """
    costs = dict(costs or estimate_training_costs())
    max_length = max(costs)
    normalized = token_counts.selectExpr(
        "doc_id", "greatest(bigint(n_tokens), 0) AS n_tokens"
    )
    row_counts, metrics = write_intermediate_table(
        normalized.groupBy("doc_id", "n_tokens").count(),
        chunks=f"sum(count * ceil(n_tokens / {max_length}))",
    )
    # Number the copies in two steps so a heavily duplicated row never produces one huge array.
    copies = row_counts.selectExpr(
        "*", f"explode(sequence(0, count - 1, {_COPIES_PER_ROW})) AS first"
    )
    copies = copies.selectExpr(
        "doc_id",
        "n_tokens",
        f"explode(sequence(first, least(first + {_COPIES_PER_ROW}, count) - 1)) AS copy",
    )
    chunks = copies.selectExpr(
        "*", f"explode(sequence(0, greatest(n_tokens - 1, 0), {max_length})) AS start"
    ).selectExpr("*", f"int(least(n_tokens - start, {max_length})) AS length")

    def pack_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_batches in runs(batches, "shard"):
            table = pa.Table.from_batches(list(shard_batches))
            packing = pack_lengths(table["length"].to_pylist(), costs)
            for name, values in zip(
                ("sequence", "offset", "capacity"), packing, strict=True
            ):
                table = table.append_column(name, pa.array(values, pa.int32()))
            yield from table.to_batches()

    num_shards = (metrics["chunks"] or 0) // shard_size + 1
    shard_id = pmod(xxhash64(*chunks.columns), lit(num_shards))
    partitioned = repartition_by_keys(
        chunks.filter("length > 0").withColumn("shard", shard_id), "shard"
    )
    ordered = partitioned.sortWithinPartitions("shard", desc("length"), *chunks.columns)
    schema = f"{ordered.schema.toDDL()}, sequence int, offset int, capacity int"
    packed = map_batches(ordered, pack_shards, schema).selectExpr(
        "shiftleft(shard, 32) + sequence AS sequence_id",
        "capacity",
        "offset",
        *chunks.columns,
    )
    return packed.unionByName(chunks.filter("length = 0"), allowMissingColumns=True)


def fill_sequences(
    plan: DataFrame, encoded: DataFrame, pad_token_id: int = 0
) -> DataFrame:
    """Materialize the sequences of a packing plan from the token `ids` in `encoded`.

    `encoded` must have one distinct `ids` array per `doc_id` and token count. Each output row has
    the sequence's `ids`, padded to its capacity, and the `doc_ids` and `lengths` of its chunks.
    """
    join_key = struct("doc_id", F.size("ids").cast("long").alias("n_tokens")).alias(
        "document"
    )
    tokens = encoded.groupBy(join_key).agg(F.min("ids").alias("ids"))
    joined = plan.filter("length > 0").join(
        tokens, expr("struct(doc_id, n_tokens) = document")
    )
    chunk = expr(
        "struct(offset, doc_id, length, slice(ids, int(start) + 1, length) AS ids)"
    )
    chunks = sort_array(collect_list(chunk)).alias("chunks")
    sequences = joined.groupBy("sequence_id", "capacity").agg(
        chunks, F.sum("length").alias("used")
    )
    return sequences.selectExpr(
        "sequence_id",
        f"flatten(chunks.ids) || array_repeat({int(pad_token_id)}, int(capacity - used)) AS ids",
        "chunks.doc_id AS doc_ids",
        "chunks.length AS lengths",
    )


def pack_documents(documents: DataFrame, transducer: Transducer) -> DataFrame:
    """Count the tokens in each document's `text` and build a packing plan with `plan_sequences`."""
    return plan_sequences(count_tokens(documents.select("doc_id", "text"), transducer))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the plan for packing all documents into training sequences of 512 to 8,192 tokens."""
    return pack_documents(load(spark, data_dir, "documents"), load_transducer())
