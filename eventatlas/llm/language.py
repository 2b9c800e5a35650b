"""Language identification from averaged subword embeddings, with calibrated rejection.

Every character n-gram of length one to four, including word boundaries, is hashed to an embedding.
A text is represented by its mean embedding, and a linear softmax classifier predicts the language
(Joulin et al., "Bag of tricks for efficient text classification", 2017). The model is fitted in
NumPy on a bounded sample and has a fixed size. Inference runs on full texts, without a shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_join,
    ceil,
    col,
    create_map,
    desc,
    lit,
    lower,
    regexp_extract_all,
    try_element_at,
    xxhash64,
)

from eventatlas.llm.batches import (
    Words,
    add_columns,
    decode_code_points,
    splitmix64,
    get_string_buffers,
    sanitize_utf8,
)
from eventatlas.llm.tables import bind_once, in_fold, load, unique_column_name
from eventatlas.operators.ranking import top_k

UNDETERMINED = "und"
LONGEST_SUBWORD = 4

# Every Nth example of each language is held out from training for calibration.
_CALIBRATION_SHARE = 5


@dataclass(frozen=True)
class TrainingConfig:
    """Model hyperparameters and training sample limits.

    The sample has at most `max_examples` distinct texts, split equally among the `max_languages`
    most frequent languages. Each text contributes at most `words_per_example` evenly spaced words.
    The rejection threshold is the lowest confidence at which accepted predictions on held-out
    snippets reach the target `precision`, and is never below `min_confidence`.
    """

    max_examples: int = 8_000
    max_languages: int = 200
    words_per_example: int = 128
    buckets: int = 2**18
    dimensions: int = 16
    epochs: int = 2
    min_steps: int = 3_000
    embedding_rate: float = 6.0
    output_rate: float = 0.02
    precision: float = 0.99
    min_confidence: float = 0.5


@dataclass(frozen=True)
class LanguageModel:
    """Linear language classifier over averaged subword embeddings.

    `embeddings` has one row per dimension, and `weights` has one column per language.
    """

    languages: tuple[str, ...]
    embeddings: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0
    threshold: float = 0.0

    def embed(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's mean embedding and a mask of the texts that contain a letter."""
        words = Words.split(texts)
        word_indices, subwords = _extract_subwords(
            words.distinct, self.embeddings.shape[1]
        )
        token_ids = words.numbers.astype(np.intp)
        nonempty_rows = np.flatnonzero(np.diff(words.offsets))

        def sum_per_text(values: np.ndarray) -> np.ndarray:
            word_totals = np.bincount(
                word_indices, values.sum(axis=0), len(words.distinct)
            )
            totals = np.zeros(len(texts))
            totals[nonempty_rows] = np.add.reduceat(
                word_totals[token_ids], words.offsets[nonempty_rows]
            )
            return totals

        counts = sum_per_text(subwords > 0)
        sums = np.stack(
            [sum_per_text(row[subwords]) for row in self.embeddings], axis=1
        )
        return sums / np.maximum(counts, 1)[:, None], counts > 0

    def predict(self, texts: pa.StringArray) -> list[pa.Array]:
        """Return each text's most likely language, calibrated probability and rejection flag."""
        predictions = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if self.languages:
            means, has_letter = self.embed(texts)
            logits = np.einsum("td,dl->tl", means[has_letter], self.weights)
            probs = _softmax(logits / self.temperature)
            predictions[has_letter], scores[has_letter] = probs.argmax(
                axis=1
            ), probs.max(axis=1)
        labels = pa.array([*self.languages, UNDETERMINED]).take(predictions)
        return [labels, pa.array(scores), pa.array(scores <= self.threshold)]


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _hash_subwords(code_points: np.ndarray, num_buckets: int) -> np.ndarray:
    """Return subword hash buckets by length (row) and start position (column), or 0 for no subword.

    Any non-letter is a word boundary. A subword may start or end with one, but cannot span one.
    """
    is_letter = np.pad(
        np.strings.isalpha(code_points.view("<U1")), (0, LONGEST_SUBWORD)
    )
    symbols = np.pad(code_points, (0, LONGEST_SUBWORD)) * is_letter
    size = len(code_points)
    bucket_ids = np.zeros((LONGEST_SUBWORD, size), np.intp)
    hashes = np.ones(size, np.uint64)
    has_letter = np.zeros(size, bool)
    within_word = np.ones(size, bool)
    for offset in range(LONGEST_SUBWORD):
        hashes = splitmix64(hashes + symbols[offset : offset + size])
        has_letter |= is_letter[offset : offset + size]
        bucket_ids[offset] = ((((hashes >> 32) * (num_buckets - 1)) >> 32) + 1) * (
            has_letter & within_word
        )
        if offset:
            within_word &= is_letter[offset : offset + size]
    return bucket_ids


def _extract_subwords(
    words: pa.StringArray, num_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash the subwords of `words` after lowercasing, space-prefixing and concatenating them.

    Returns the word index of each column, and the bucket matrix from `_hash_subwords`.
    """
    prefixed_words = pc.binary_join_element_wise("", pc.utf8_lower(words), " ")
    code_points = decode_code_points(get_string_buffers(prefixed_words)[0])
    return np.cumsum(code_points == ord(" ")) - 1, _hash_subwords(
        code_points, num_buckets
    )


def _sample_training_examples(
    documents: DataFrame, config: TrainingConfig
) -> list[tuple[str, str]]:
    """Return (language, lowercased words) for the texts with the lowest hashes in each language."""
    labelled = documents.select(
        col("lang").cast("string"), sanitize_utf8().alias("text")
    )
    labelled = labelled.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    labelled = labelled.withColumn("lot", xxhash64("text") / 2.0**64 + 0.5)
    counts = labelled.groupBy("lang").agg(approx_count_distinct("lot").alias("texts"))
    top_languages = (
        counts.orderBy(desc("texts"), "lang").limit(config.max_languages).collect()
    )
    if not top_languages:
        return []
    quota = max(config.max_examples // len(top_languages), 1)
    # Prefilter to about twice the quota to avoid shuffling all of a language's texts.
    fractions = create_map(
        *(lit(x) for lang, n in top_languages for x in (lang, 2 * quota / n))
    )
    sampled = labelled.filter(col("lot") < try_element_at(fractions, "lang"))

    def downsample_words(words):
        stride = ceil(F.size(words) / config.words_per_example)
        return array_join(F.filter(words, lambda _, i: i % stride == 0), " ")

    words = bind_once(
        regexp_extract_all(lower("text"), lit(r"\S{1,32}"), 0), downsample_words
    )
    deduplicated = sampled.select("lang", "lot", words.alias("words")).distinct()
    sample_rows = top_k(
        deduplicated, quota, ["lot", "words"], within=["lang"]
    ).collect()
    return [
        (lang, words)
        for lang, _, words, _ in sorted(sample_rows, key=lambda row: (row[3], row[0]))
    ]


def _sample_snippet(text: str, rng: np.random.Generator) -> str:
    """Sample consecutive words. Short snippets are as likely as long ones, and more informative."""
    words = text.split(" ")
    length = round(len(words) ** rng.uniform(0.25, 1))
    start = rng.integers(len(words) - length + 1)
    return " ".join(words[start : start + length])


def _train_sgd(
    examples: Sequence[tuple[str, str]],
    languages: tuple[str, ...],
    config: TrainingConfig,
) -> LanguageModel:
    """Minimize cross-entropy loss by stochastic gradient descent, one snippet per step.

    Embeddings are initialized to zero, so unseen subwords do not bias a text towards any language.
    """
    rng = np.random.default_rng(0)
    embeddings = np.zeros((config.buckets, config.dimensions), np.float32)
    weights = rng.normal(size=(config.dimensions, len(languages)))
    num_steps = max(config.epochs * len(examples), config.min_steps) if examples else 0
    for step in range(num_steps):
        language, text = examples[rng.integers(len(examples))]
        code_points = np.frombuffer(
            f" {_sample_snippet(text, rng)}".encode("utf-32-le"), np.uint32
        )
        subwords = _hash_subwords(code_points, config.buckets)
        bucket_ids, counts = np.unique(subwords[subwords > 0], return_counts=True)
        frequencies = counts / max(counts.sum(), 1)
        mean = frequencies @ embeddings[bucket_ids]
        error = _softmax(mean @ weights)
        error[languages.index(language)] -= 1
        decay = 1 - step / num_steps
        embeddings[bucket_ids] -= np.outer(
            frequencies, decay * config.embedding_rate * (weights @ error)
        )
        weights -= decay * config.output_rate * np.outer(mean, error)
    return LanguageModel(languages, np.ascontiguousarray(embeddings.T), weights)


def _calibrate(
    model: LanguageModel, examples: Sequence[tuple[str, str]], config: TrainingConfig
) -> LanguageModel:
    """Fit the softmax temperature (Guo et al., 2017) and then the rejection threshold."""
    rng = np.random.default_rng(1)
    samples = [examples[n % len(examples)] for n in range(max(len(examples), 2_000))]
    means, has_letter = model.embed(
        pa.array([_sample_snippet(text, rng) for _, text in samples])
    )
    if not has_letter.any():
        return model
    logits = (means @ model.weights)[has_letter]
    labels = np.array([model.languages.index(language) for language, _ in samples])[
        has_letter
    ]

    def squared_error(temperature: float) -> float:
        return (
            (_softmax(logits / temperature) - np.eye(logits.shape[1])[labels]) ** 2
        ).sum()

    temperature = float(min(np.geomspace(0.25, 8, 41), key=squared_error))
    confidence = _softmax(logits / temperature).max(axis=1)
    order = np.argsort(-confidence)
    precision = np.cumsum((logits.argmax(axis=1) == labels)[order]) / np.arange(
        1, len(order) + 1
    )
    # Label noise caps the precision that can be measured at any threshold.
    precision_ceiling = precision[len(precision) // 2]
    last_accepted = order[
        np.flatnonzero(precision >= config.precision * precision_ceiling)[-1]
    ]
    threshold = 0.0 if last_accepted == order[-1] else float(confidence[last_accepted])
    return replace(
        model, temperature=temperature, threshold=max(threshold, model.threshold)
    )


def fit_language_model(
    documents: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train a model on `text` and `lang`, ignoring rows with a null language or no letters."""
    examples = _sample_training_examples(documents, config)
    languages = tuple(sorted({language for language, _ in examples}))
    train_set = []
    calibration_set = []
    counts = dict.fromkeys(languages, 0)
    for language, text in examples:
        counts[language] += 1
        (
            train_set if counts[language] % _CALIBRATION_SHARE else calibration_set
        ).append((language, text))
    model = replace(
        _train_sgd(train_set, languages, config), threshold=config.min_confidence
    )
    return _calibrate(model, calibration_set, config) if calibration_set else model


def identify_languages(
    documents: DataFrame, model: LanguageModel, output_col: str = "language"
) -> DataFrame:
    """Add a struct of `lang_pred`, `score` and `rejected`, predicted from each row's full `text`.

    `lang_pred` is the most likely language, with ties broken alphabetically, and `score` is its
    calibrated probability. A text is `rejected` if its score does not exceed the model's threshold,
    as happens with mixed or unknown languages. Null texts and texts without letters are rejected
    as `und` with score 0, as are all texts if the model had no training data. Predictions depend
    only on the row's text. An existing column named `output_col` is replaced.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
    fields = ["lang_pred", "score", "rejected"]
    return add_columns(
        documents,
        sanitize_utf8(),
        lambda texts: [
            pa.StructArray.from_arrays(broadcast_model.value.predict(texts), fields)
        ],
        f"{output_col} struct<lang_pred string, score double, rejected boolean>",
    )


def filter_identified_documents(
    documents: DataFrame, model: LanguageModel
) -> DataFrame:
    """Drop documents whose language prediction is rejected, preserving the input schema."""
    prediction_col = unique_column_name(documents, "language")
    return (
        identify_languages(documents, model, prediction_col)
        .filter(~col(prediction_col)["rejected"])
        .drop(prediction_col)
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, excluding the `held_out` quarter from training."""
    documents = load(spark, data_dir, "documents").withColumn(
        "held_out", in_fold(2, folds=4)
    )
    model = fit_language_model(documents.filter("NOT held_out"))
    predictions = identify_languages(
        documents.select("doc_id", "held_out", "text"), model
    )
    return predictions.select("doc_id", "held_out", "language.*")
