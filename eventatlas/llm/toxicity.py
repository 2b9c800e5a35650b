"""Toxicity scoring with k-nearest neighbours (kNN), returning the neighbours as evidence.

Texts are TF-IDF vectors over terms selected for their association with the label (Yang and
Pedersen, 1997). Without feature selection, a few insults in a long article would have negligible
weight, and its nearest neighbours would merely share its topic. A text with no selected terms falls
back to the full vocabulary. The nearest neighbours by exact cosine similarity cast
distance-weighted votes, and a logistic calibration curve converts the votes to a probability. The
curve is fitted by cross-validation, with each held-out fold also excluded from feature selection.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    broadcast,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    log,
    lower,
    min_by,
    nvl,
    transform,
    try_divide,
    xxhash64,
)

from eventatlas.llm.bags import Bags, Vocabulary, split_terms
from eventatlas.llm.batches import (
    add_columns,
    build_list_array,
    map_batches,
    lengths_to_offsets,
    runs,
    slice_batches,
    chunk_by_size,
    sanitize_utf8,
)
from eventatlas.llm.block_max import BlockMaxIndex
from eventatlas.llm.near_copies import find_canonical_indices
from eventatlas.llm.postings import Groups, PostingIndex
from eventatlas.llm.syncmers import SyncmerScheme
from eventatlas.llm.tables import in_fold, load
from eventatlas.operators.ranking import keep_best_per_key
from eventatlas.parallel import repartition_by_keys
from eventatlas.sources.workspace import write_intermediate_table

_NUM_FOLDS = 4

# Vote weight is 1 / (cosine distance + this), so an exact match does not outweigh all other votes.
_DISTANCE_FLOOR = 0.1

# On small datasets no term can reach `min_evidence`, so cap it at this fraction of the maximum G.
_MIN_EVIDENCE_SHARE = 0.05

# Examples are processed in batches of about this many postings.
_POSTINGS_PER_BATCH = 200_000

# Relative tolerance for rounding error in sums over the kNN results during calibration.
_ROUNDING_TOLERANCE = 1e-12


class _VoteSummary(NamedTuple):
    """Calibration features for one kNN query.

    A selected-term query sets the `telling` indicator, the toxic `share` of the votes, and
    `breadth`, which grows with the term count because cosine similarity cannot distinguish one
    isolated word from a dozen insults. A full-vocabulary query sets `kinship`, the weighted vote
    margin: 1 for a duplicate of a toxic example, -1 for a duplicate of a non-toxic one, and about 0
    for a text with no similar examples.
    """

    constant: float = 1.0
    telling: float = 0.0
    share: float = 0.0
    breadth: float = 0.0
    kinship: float = 0.0


# Pseudo-observations (summary, count, toxic count) that regularise calibration on small datasets.
_PRIOR_PSEUDO_COUNTS = [
    (_VoteSummary(), 1, 0.1),
    (_VoteSummary(telling=1.0), 1, 0.1),
    (_VoteSummary(telling=1.0, breadth=1.0), 1, 0.1),
    (_VoteSummary(telling=1.0, share=1.0), 1, 0.9),
    (_VoteSummary(telling=1.0, share=1.0, breadth=1.0), 1, 0.9),
    (_VoteSummary(kinship=1.0), 1, 0.9),
]


@dataclass(frozen=True)
class KnnConfig:
    """Neighbour count, index size limit and feature selection thresholds.

    Every task holds an index of at most `max_examples` labelled documents, sampled by hash. A term
    is selected if it changes the odds of the label by a factor of at least `min_odds_ratio` and its
    G statistic exceeds `min_evidence` (15 corresponds to a p-value of about 0.0001).
    """

    neighbours: int = 15
    max_examples: int = 50_000
    min_odds_ratio: float = 4.0
    min_evidence: float = 15.0


class _KnnResult(NamedTuple):
    """A text's selected terms (by descending weight), neighbours (nearest first) and summary."""

    terms: np.ndarray
    doc_ids: np.ndarray
    cosines: np.ndarray
    toxic: np.ndarray
    summary: _VoteSummary


class SelectedTermIndex:
    """Exact kNN index of labelled examples as unit TF-IDF vectors over the selected terms.

    The examples' term ids index into `words`, and `vocab_ids` gives each word's id in the full
    vocabulary. Words with an `idf` of 0 are ignored, as are words outside `words`.
    """

    def __init__(
        self,
        examples: pa.Table,
        words: pa.StringArray,
        vocab_ids: np.ndarray,
        idf: np.ndarray,
        num_neighbours: int,
    ) -> None:
        self.words = words
        self._numbers = vocab_ids
        self._idf = idf
        self._neighbours = num_neighbours
        doc_indices, terms, weights = Bags.of_table(examples).weigh(idf)
        rows, doc_starts, doc_indices = np.unique(
            doc_indices, return_index=True, return_inverse=True
        )
        # Cluster examples by their highest-weight term to keep the block-max bounds tight.
        top_postings = np.lexsort((-weights, doc_indices))[doc_starts]
        order = np.lexsort((-weights[top_postings], terms[top_postings]))
        self._index = BlockMaxIndex(
            np.argsort(order)[doc_indices], terms, weights, len(idf)
        )
        self.doc_ids = examples["doc_id"].to_numpy()[rows[order]]
        self.toxic = examples["toxic"].to_numpy()[rows[order]]

    def poll(self, queries: Bags) -> list[_KnnResult | None]:
        """Return the kNN result for each query, or None if it has no selected terms."""
        query_indices, terms, weights = queries.only(self._numbers).weigh(self._idf)
        offsets = np.searchsorted(query_indices, np.arange(len(queries.terms) + 1))
        return [
            self._vote(terms[start:end], weights[start:end])
            for start, end in pairwise(offsets)
        ]

    def _vote(self, terms: np.ndarray, weights: np.ndarray) -> _KnnResult | None:
        if not len(terms):
            return None
        neighbours, cosines = self._index.nearest(terms, weights, self._neighbours)
        toxic_share = np.average(
            self.toxic[neighbours], weights=1 / (1 - cosines + _DISTANCE_FLOOR)
        )
        summary = _VoteSummary(
            telling=1.0, share=float(toxic_share), breadth=1 - 1 / len(terms)
        )
        ranked_terms = terms[np.argsort(-weights, kind="stable")]
        return _KnnResult(
            ranked_terms,
            self.doc_ids[neighbours],
            cosines,
            self.toxic[neighbours],
            summary,
        )


@dataclass(frozen=True)
class FullVocabularyIndex:
    """Exhaustive kNN index of labelled examples as unit TF-IDF vectors over all their `words`.

    `examples` is sorted by fold. The bags of words are serialised in chunks in `packed` and indexed
    lazily in the process that queries them. `places` maps each bag to its row in `examples`, and
    `lengths` and `groups` define the index layout. The last entry of `idf` is for out-of-vocabulary
    words, which match nothing but add to a query vector's norm as the rarest words would.
    """

    examples: pa.Table
    packed: pa.ChunkedArray
    places: np.ndarray
    words: Vocabulary
    idf: np.ndarray
    neighbours: int
    lengths: np.ndarray
    groups: Groups

    @cached_property
    def _index(self) -> PostingIndex:
        def iter_posting_chunks() -> Iterator[tuple[np.ndarray, ...]]:
            start = 0
            for bags in _unpack_bags(self.packed):
                bag_indices, terms, weights = bags.weigh(self.idf)
                yield self.places[start + bag_indices], terms, weights
                start += len(bags.terms)

        return PostingIndex(
            iter_posting_chunks(), self.lengths, len(self.examples), self.groups
        )

    def poll(self, queries: Bags, without: int = _NUM_FOLDS) -> Iterator[_KnnResult]:
        """Yield the kNN result for each query, excluding fold `without` (none by default)."""
        folds, doc_ids, toxic = (
            self.examples[n].to_numpy() for n in ("fold", "doc_id", "toxic")
        )
        vectors = queries.weigh(self.idf)
        excluded = slice(*folds.searchsorted([without, without + 1]))
        for neighbours, scores in self._index.nearest(
            vectors, len(queries.terms), self.neighbours, excluded
        ):
            cosines = np.minimum(scores, 1)
            summary = _VoteSummary(
                kinship=_weighted_vote_margin(cosines, toxic[neighbours])
            )
            yield _KnnResult(
                np.empty(0, np.int32),
                doc_ids[neighbours],
                cosines,
                toxic[neighbours],
                summary,
            )


def _unpack_bags(packed: pa.ChunkedArray) -> Iterator[Bags]:
    return (Bags.unpack(chunk.as_buffer()) for chunk in packed)


def _compute_index_layout(
    packed: pa.ChunkedArray, order: np.ndarray, n_terms: int
) -> tuple[np.ndarray, Groups]:
    """Return each term's document frequency and the bags' groups, reordered by `order`."""
    doc_freqs = np.zeros(n_terms, np.int64)
    for bags in _unpack_bags(packed):
        np.add.at(doc_freqs, bags.terms.flatten().to_numpy(), 1)
    doc_freqs = doc_freqs.astype(np.min_scalar_type(len(order)))
    groups = Groups.find(
        lambda: (bags.terms for bags in _unpack_bags(packed)), doc_freqs, len(order)
    )
    return doc_freqs, groups._replace(homes=groups.homes[order])


def _weighted_vote_margin(cosines: np.ndarray, toxic: np.ndarray) -> float:
    """Return toxic minus non-toxic vote weight, divided by the total weight (floored at 1).

    Any two texts in a language share words, so each vote is weighted by the fourth power of its
    cosine similarity. This lets one duplicate outweigh many unrelated neighbours.
    """
    weights = cosines**4
    return float((weights * (2 * toxic - 1)).sum() / max(weights.sum(), 1))


def _query_neighbours(
    queries: Bags,
    selected_index: SelectedTermIndex,
    full_index: FullVocabularyIndex,
    without: int = _NUM_FOLDS,
) -> Iterator[_KnnResult]:
    """Search by selected terms, falling back to the full vocabulary for queries that have none."""
    results = selected_index.poll(queries)
    fallbacks = full_index.poll(
        queries.take(np.flatnonzero([result is None for result in results])), without
    )
    return (result or next(fallbacks) for result in results)


@dataclass(frozen=True)
class ToxicityModel:
    """The selected-term and full-vocabulary kNN indexes, with their calibration coefficients."""

    jury: SelectedTermIndex
    full_jury: FullVocabularyIndex
    curve: np.ndarray

    def judge(self, texts: pa.StringArray) -> list[pa.Array]:
        """Return each text's score, selected words and neighbours. Texts must be lowercase."""
        bags = Bags.of_texts(texts, self.full_jury.words)
        pa.default_memory_pool().release_unused()
        terms, *neighbour_cols, summaries = zip(
            *_query_neighbours(bags, self.jury, self.full_jury), strict=True
        )
        neighbours = pa.StructArray.from_arrays(
            [np.concatenate(column) for column in neighbour_cols],
            ["doc_id", "cosine", "toxic"],
        )
        words = self.jury.words.take(np.concatenate(terms))
        return [
            pa.array(_sigmoid((np.array(summaries) * self.curve).sum(axis=1))),
            build_list_array(
                lengths_to_offsets([len(term_ids) for term_ids in terms]), words
            ),
            build_list_array(
                lengths_to_offsets([len(doc_ids) for doc_ids in neighbour_cols[0]]),
                neighbours,
            ),
        ]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _lower_text() -> Column:
    return lower(sanitize_utf8())


def _drop_near_duplicates(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Within each bucket (`lot`), drop texts whose `anchors` mostly match an earlier text's."""
    for bucket_batches in runs(batches, "lot"):
        bucket = pa.concat_batches(list(bucket_batches))
        if len(bucket) > 1:
            canonical_indices = find_canonical_indices(
                [set(anchors) for anchors in bucket["anchors"].to_pylist()]
            )
            bucket = bucket.take(sorted(set(canonical_indices)))
        yield bucket


def _build_labelled_examples(
    documents: DataFrame, labels: DataFrame, limit: int
) -> DataFrame:
    """Sample labelled texts with their `doc_id`, hash `key` and `fold`, deduplicated per label.

    Counting near-duplicates separately would make every word of one toxic text look informative.
    They usually have the same minimum syncmer hash, but so may texts that share a single line. A
    candidate is therefore dropped only if its syncmers have a Jaccard similarity of at least 0.5
    with those of a retained text.
    """
    valid_labels = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL")
    doc_labels = valid_labels.groupBy("doc_id").agg(
        expr("avg(int(int(toxic) > 0)) AS toxic")
    )
    sample = doc_labels.orderBy(xxhash64("doc_id")).limit(limit)
    labelled = documents.select("doc_id", "text").join(broadcast(sample), "doc_id")
    keyed = labelled.withColumn("key", xxhash64("text", "toxic"))
    distinct = (
        keep_best_per_key(keyed, ["key"], col("doc_id"), choose=min_by)
        .withColumn("anchors", SyncmerScheme().anchors(col("text"))["hash"])
        .withColumn("family", nvl(array_min("anchors"), lit(0)))
        .withColumn("lot", xxhash64("family", "toxic"))
    )
    ordered = repartition_by_keys(distinct, "lot").sortWithinPartitions("lot", "key")
    deduplicated = map_batches(ordered, _drop_near_duplicates, ordered.schema)
    return deduplicated.withColumn("fold", col("family") % _NUM_FOLDS).drop(
        "anchors", "lot"
    )


def _g_statistic(
    doc_freq: Column, toxic_freq: Column, n: Column, n_toxic: Column
) -> Column:
    """Compute the G statistic for the association between a term and the label.

    The term occurs in `doc_freq` of `n` examples, and in `toxic_freq` of the `n_toxic` toxic ones.
    """
    cells = [
        (toxic_freq, doc_freq * n_toxic),
        (doc_freq - toxic_freq, doc_freq * (n - n_toxic)),
        (n_toxic - toxic_freq, (n - doc_freq) * n_toxic),
        (n - doc_freq - n_toxic + toxic_freq, (n - doc_freq) * (n - n_toxic)),
    ]
    summands = (
        observed * log(try_divide(observed * n, margins)) for observed, margins in cells
    )
    return 2 * sum(nvl(summand, lit(0.0)) for summand in summands)


def _select_informative_terms(
    examples: DataFrame, config: KnnConfig
) -> list[list[int]]:
    """Select terms associated with the label: once per held-out fold, then on all examples."""
    counts_template = "struct(count_if(fold != {0}) AS n, nvl(sum(if(fold != {0}, toxic, 0)), 0) AS toxic)"
    train_counts = array(
        *(expr(counts_template.format(fold)) for fold in range(_NUM_FOLDS + 1))
    )
    totals = examples.agg(train_counts).first()[0]
    n, n_toxic = (
        lit(list(column))[col("left_out")] for column in zip(*totals, strict=True)
    )

    postings = examples.select(explode("terms").alias("term"), "fold", "toxic")
    term_counts = postings.groupBy("term").agg(train_counts.alias("tallies"))
    scored_terms = term_counts.selectExpr(
        "term", "posexplode(tallies) AS (left_out, seen)"
    ).withColumn("evidence", _g_statistic(col("seen.n"), col("seen.toxic"), n, n_toxic))
    threshold_cap = _MIN_EVIDENCE_SHARE * _g_statistic(n_toxic, n_toxic, n, n_toxic)
    toxic_freq = col("seen.toxic")
    clean_freq = col("seen.n") - col("seen.toxic")
    cross_products = toxic_freq * (n - n_toxic - clean_freq), clean_freq * (
        n_toxic - toxic_freq
    )
    informative_terms = scored_terms.filter(
        (col("evidence") > least(lit(config.min_evidence), threshold_cap))
        & (greatest(*cross_products) >= config.min_odds_ratio * least(*cross_products))
    )
    selected_terms, _ = write_intermediate_table(
        informative_terms.select("term", "left_out")
    )
    rows = sorted(selected_terms.collect())
    return [
        [term for term, left_out in rows if left_out == fold]
        for fold in range(_NUM_FOLDS + 1)
    ]


def _build_vocabulary(examples: DataFrame) -> Vocabulary:
    """Build a sorted vocabulary of the examples' words and stems."""

    def extract_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            yield pa.record_batch({"word": split_terms(batch.column(0))[0]})

    extracted = map_batches(
        examples.select(_lower_text()), extract_words, "word string"
    )
    words, _ = write_intermediate_table(extracted.distinct())
    return Vocabulary(words.toArrow()["word"].combine_chunks().sort())


def _idf(documents: DataFrame, words: Broadcast) -> np.ndarray:
    """Compute each word's smoothed IDF over all documents, plus a final out-of-vocabulary entry."""

    def count_doc_freqs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(words.value) + 1, np.int64)
        for batch in slice_batches(batches):
            bags = Bags.of_texts(batch.column(0), words.value)
            np.add.at(counts, bags.terms.flatten().to_numpy(), 1)
        terms = np.flatnonzero(counts[:-1]).astype(np.int32)
        yield pa.record_batch({"term": terms, "n": counts[terms]})

    partial_counts = map_batches(
        documents.select(_lower_text()), count_doc_freqs, "term int, n long"
    )
    totals, _ = write_intermediate_table(
        partial_counts.groupBy("term").agg(F.sum("n").alias("n"))
    )
    totals_table = totals.toArrow()
    doc_freqs = np.zeros(len(words.value) + 1, np.int64)
    doc_freqs[totals_table["term"].to_numpy()] = totals_table["n"].to_numpy()
    return 1 + np.log((1 + documents.count()) / (1 + doc_freqs))


def _to_bag_of_words(examples: DataFrame, words: Broadcast) -> DataFrame:
    """Replace each example's text with the bag-of-words columns `terms` and `counts`."""
    return add_columns(
        examples,
        _lower_text(),
        lambda texts: Bags.of_texts(texts, words.value),
        "terms array<int>, counts array<int>",
        keep=["key", "fold", "doc_id", "toxic"],
    )


def _slice_by_postings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches of examples into slices of about `_POSTINGS_PER_BATCH` postings each."""
    for batch in batches:
        for start, end in chunk_by_size(
            batch["terms"].value_lengths().to_numpy(), _POSTINGS_PER_BATCH
        ):
            yield batch.slice(start, end - start)


def _collect_bags(
    examples: DataFrame, selected_terms: np.ndarray
) -> tuple[pa.Table, pa.ChunkedArray]:
    """Collect the examples with only `selected_terms`, and their full packed bags in that order."""

    def pack_bags(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slice_by_postings(batches):
            bags = Bags(batch["terms"], batch["counts"])
            columns = {name: batch[name] for name in batch.column_names}
            records = pa.record_batch(
                columns | bags.only(selected_terms)._asdict()
            ).to_struct_array()
            nested_records = build_list_array(np.array([0, len(records)]), records)
            yield pa.record_batch({"members": nested_records, "packed": [bags.pack()]})

    schema = f"members array<{examples.schema.simpleString()}>, packed binary"
    chunks = map_batches(examples, pack_bags, schema).toArrow()
    records = chunks["members"].combine_chunks().flatten()
    return pa.Table.from_struct_array(records), chunks["packed"]


def _fit_calibration_curve(
    bins: Iterable[tuple[Sequence[float], int, float]],
) -> np.ndarray:
    """Fit maximum-likelihood logistic coefficients to (vote summary, count, toxic count) bins.

    When the labels are almost perfectly separable, a full Newton step can overshoot, so it is
    halved until it does not increase the loss. Probabilities that round to 0 or 1 contribute no
    curvature, so a small damping term is added to the Hessian's diagonal. This changes the steps
    but not the solution.
    """
    features, counts, toxic_counts = map(
        np.array, zip(*bins, *_PRIOR_PSEUDO_COUNTS, strict=True)
    )

    def log_loss(coefs: np.ndarray) -> float:
        logits = features @ coefs
        return toxic_counts @ np.logaddexp(0, -logits) + (
            counts - toxic_counts
        ) @ np.logaddexp(0, logits)

    coefs = np.zeros(len(_VoteSummary()))
    damping = _ROUNDING_TOLERANCE * counts.sum() * np.eye(len(coefs))
    for _ in range(50):
        probs = _sigmoid(features @ coefs)
        hessian = (features.T * counts * probs * (1 - probs)) @ features
        step = np.linalg.solve(
            hessian + damping, features.T @ (toxic_counts - counts * probs)
        )
        max_loss = log_loss(coefs) * (1 + _ROUNDING_TOLERANCE)
        while log_loss(coefs + step) > max_loss:
            step /= 2
        coefs += step
    return coefs


def _calibrate(
    examples: DataFrame,
    index_by_fold: Sequence[SelectedTermIndex],
    full_index: FullVocabularyIndex,
) -> np.ndarray:
    """Fit the calibration curve to out-of-fold kNN votes using Platt scaling (Platt, 1999)."""
    # The examples' terms are already encoded as ids, so omit the vocabulary from the broadcast.
    index_without_vocab = replace(
        full_index, words=Vocabulary(pa.array([], pa.string()))
    )
    broadcast_indexes = examples.sparkSession.sparkContext.broadcast(
        (index_by_fold, index_without_vocab)
    )

    def query_out_of_fold(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        selected_indexes, fallback_index = broadcast_indexes.value
        for batch in _slice_by_postings(batches):
            for fold in batch["fold"].unique().to_pylist():
                held_out = batch.filter(pc.equal(batch["fold"], fold))
                bags = Bags(held_out["terms"], held_out["counts"])
                results = _query_neighbours(
                    bags, selected_indexes[fold], fallback_index, without=fold
                )
                summaries = [list(result.summary) for result in results]
                yield pa.record_batch(
                    {"summary": summaries, "toxic": held_out["toxic"]}
                )

    by_fold = examples.sortWithinPartitions("fold")
    votes = map_batches(
        by_fold, query_out_of_fold, "summary array<double>, toxic double"
    )
    rounded = transform("summary", lambda value: F.round(value, 3))
    bins = sorted(votes.groupBy(rounded).agg(count("*"), F.sum("toxic")).collect())
    broadcast_indexes.destroy()
    return _fit_calibration_curve(bins)


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, config: KnnConfig = KnnConfig()
) -> ToxicityModel:
    """Fit a kNN toxicity model on the documents covered by `labels` (`doc_id`, `toxic` 0 or 1).

    Document frequencies are computed over all `documents`. Labels containing a null are ignored.
    Conflicting labels for the same id are averaged, and duplicate texts count once.
    """
    labelled_texts, _ = write_intermediate_table(
        _build_labelled_examples(documents, labels, config.max_examples)
    )
    vocab = _build_vocabulary(labelled_texts)
    broadcast_vocab = documents.sparkSession.sparkContext.broadcast(vocab)
    full_idf = _idf(documents, broadcast_vocab)
    examples, _ = write_intermediate_table(
        _to_bag_of_words(labelled_texts, broadcast_vocab)
    )
    broadcast_vocab.destroy()

    terms_by_fold = _select_informative_terms(examples, config)
    selected_terms = np.array(sorted(set().union(*terms_by_fold)), np.int32)
    pa.default_memory_pool().release_unused()
    records, packed = _collect_bags(examples, selected_terms)
    order = np.lexsort([records["key"].to_numpy(), records["fold"].to_numpy()])
    metadata = records.select(["fold", "doc_id", "toxic"]).take(order)
    bag_to_row = np.argsort(order)
    layout = _compute_index_layout(packed, order, len(full_idf))
    full_index = FullVocabularyIndex(
        metadata, packed, bag_to_row, vocab, full_idf, config.neighbours, *layout
    )
    bags = records.sort_by("key")
    words = vocab.words.take(selected_terms)

    def build_index_excluding(fold: int) -> SelectedTermIndex:
        idf = full_idf[selected_terms] * np.isin(selected_terms, terms_by_fold[fold])
        return SelectedTermIndex(
            bags.filter(pc.field("fold") != fold),
            words,
            selected_terms,
            idf,
            config.neighbours,
        )

    *index_by_fold, selected_index = map(build_index_excluding, range(_NUM_FOLDS + 1))
    return ToxicityModel(
        selected_index, full_index, _calibrate(examples, index_by_fold, full_index)
    )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, keep: Sequence[str] | None = None
) -> DataFrame:
    """Score each row's full `text`, adding `score`, `predicted` (1 if score >= 0.5) and evidence.

    `words` lists the text's selected words and stems by descending weight, and `neighbours` lists
    the examples that voted, nearest first. A text with no selected terms falls back to the full
    vocabulary, and has no neighbours only if it shares no word with any example (e.g. an empty or
    null text). Rows are scored independently, without a shuffle, and ties between examples are
    broken deterministically. Existing columns with these names are replaced. If `keep` is given,
    only those input columns are retained, which avoids round-tripping the texts through Python.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
    scored = add_columns(
        documents,
        _lower_text(),
        lambda texts: broadcast_model.value.judge(texts),
        "score double, words array<string>, "
        "neighbours array<struct<doc_id long, cosine double, toxic double>>",
        keep,
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model trained on all labels except the `held_out` fifth."""
    held_out = in_fold(0, folds=5)
    documents = load(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_toxicity(documents, load(spark, data_dir, "labels").filter(~held_out))
    return score_toxicity(documents, model, keep=["doc_id"]).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        "predicted",
        "words",
        "neighbours",
    )
