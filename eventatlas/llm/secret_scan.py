"""Detect and redact credentials, using a random forest to filter out false positives.

A permissive regex extracts candidates. The forest scores each one on its length, character
transitions, dictionary word coverage, document path and surrounding words. The model is trained
with Spark ML and compiled to one SQL expression, so a scan is a single pass in the JVM, with no
shuffle and no Python.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_join,
    array_repeat,
    array_size,
    call_function,
    col,
    concat,
    element_at,
    exists,
    expr,
    flatten,
    inline,
    left,
    lit,
    lower,
    nvl,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    right,
    size,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from eventatlas.llm.secret_examples import (
    DICTIONARY,
    TOKEN_FORMATS_BY_PREFIX,
    generate_synthetic_findings,
)
from eventatlas.llm.tables import bind_once, load, quoted_col, with_text

REPLACEMENT = "[SECRET]"
CONTEXT_CHARS = 48

_KEY_LABEL = r"[A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"
_KEY_HEADER = f"-----BEGIN {_KEY_LABEL}"
# The footer search stops at the next five dashes, so matching stays linear even with many headers.
_COMPLETE_KEY = rf"[^-]*+(?:-(?!----)[^-]*+)*+-----END {_KEY_LABEL}"
_TRUNCATED_KEY = r"(?:(?:\s|\\n)++[A-Za-z0-9+/=]{16,}+)++"
_KEY_BLOCK = f"{_KEY_HEADER}(?:{_COMPLETE_KEY}|{_TRUNCATED_KEY})"
_URL_PASSWORD = r"(?<=:)(?<=://[^\s:/@]{0,64}:)[^\s/@\"',;]++(?=@)"
_JWT = r"eyJ[\w-]{8,}+\.[\w-]++\.[\w-]++"
_ASSIGNED_VALUE = r"""(?<=[=:] {0,2}["']?)(?!//)[!#-%*+\--:<>-~]{8,}+={0,2}(?![\w=])"""
_LONG_TOKEN = r"[\w+/-]{16,}+(?:={1,2}(?![\w\"']))?"
_CANDIDATE_PATTERNS = (_KEY_BLOCK, _URL_PASSWORD, _JWT, _ASSIGNED_VALUE, _LONG_TOKEN)
_CANDIDATE_REGEX = rf"(?<![\w+/-])(?:{'|'.join(_CANDIDATE_PATTERNS)})"

_SECRET_WORD = (
    "passw|pwd|secret|token|api.?key|access.?key|private.?key|credential|bearer"
)
_DIGEST_WORD = r"commit|sha-?\d|md5|checksum|digest|etag|revision|uuid|_id\b"
_SAMPLE_PATH = r"test|fixture|example|sample|mock|docs?/|\block\b"


def _extract_features(
    path: Column, before: Column, candidate: Column, after: Column
) -> Column:
    """Return a candidate's model features as a struct of doubles."""
    length = F.length(candidate)
    left_context = lower(right(before, lit(CONTEXT_CHARS)))
    context = concat(left_context, lit(" "), lower(left(after, lit(CONTEXT_CHARS))))
    dictionary_pattern = "(?i)" + "|".join(sorted(DICTIONARY, key=len, reverse=True))
    non_dictionary_chars = regexp_replace(candidate, dictionary_pattern, "")

    def match_rate(pattern: str) -> Column:
        return try_divide(regexp_count(candidate, lit(pattern)), length)

    features = {
        "length": length,
        "class_changes": match_rate("[a-z]+|[A-Z]+|[0-9]+|[^a-zA-Z0-9]+"),
        "letter_digit_changes": match_rate("[a-zA-Z](?=[0-9])|[0-9](?=[a-zA-Z])"),
        "doubled_characters": match_rate(r"(.)(?=\1)"),
        "digits": match_rate("[0-9]"),
        "outside_dictionary": try_divide(F.length(non_dictionary_chars), length),
        "issuer_prefix": candidate.rlike(f"^(?:{'|'.join(TOKEN_FORMATS_BY_PREFIX)})"),
        "sample_path": lower(path).rlike(_SAMPLE_PATH),
        "named_secret": left_context.rlike(rf"(?:{_SECRET_WORD})\w*\W+$"),
        "in_url_login": left_context.endswith(":") & after.startswith("@"),
        "secret_word_nearby": context.rlike(_SECRET_WORD),
        "digest_word_nearby": context.rlike(_DIGEST_WORD),
    }
    return struct(
        *(
            nvl(value.cast("double"), lit(0.0)).alias(name)
            for name, value in features.items()
        )
    )


def _tree_to_sql(lines: Iterator[str], feature_names: list[str]) -> str:
    """Convert a Spark ML tree's debug string lines to a SQL prediction over feature struct `f`."""
    line = next(lines)
    split = re.search(r"feature (\d+) <= (.+)\)", line)
    if not split:
        return f"{line.split()[-1]}D"
    left_sql = _tree_to_sql(lines, feature_names)
    _ = next(lines)
    right_sql = _tree_to_sql(lines, feature_names)
    return (
        f"if(f.{feature_names[int(split[1])]} <= {split[2]}D, {left_sql}, {right_sql})"
    )


@dataclass(frozen=True)
class SecretForest:
    """Random forest secret classifier, stored as one SQL expression per decision tree."""

    trees: tuple[str, ...]

    def score(
        self, path: Column, before: Column, candidate: Column, after: Column
    ) -> Column:
        """Return the fraction of trees that classify the candidate as a secret, given its context."""
        score_sql = f"f -> size(array_remove(array({', '.join(self.trees)}), 0D)) / {len(self.trees)}"
        features = array(_extract_features(path, before, candidate, after))
        return call_function("transform", features, expr(score_sql))[0]


def fit_forest(
    findings_df: DataFrame,
    num_trees: int = 25,
    max_depth: int = 8,
    max_findings: int = 200_000,
) -> SecretForest:
    """Train a forest on labelled findings: `path`, `before`, `candidate`, `after` and `is_secret`.

    Unlabelled findings are ignored. Larger inputs are sampled by hash down to `max_findings` rows.
    """
    input_cols = [col(name) for name in ("path", "before", "candidate", "after")]
    labelled_df = findings_df.filter("is_secret IS NOT NULL")
    sample_df = labelled_df.orderBy(xxhash64(*input_cols), "is_secret").limit(
        max_findings
    )
    training_df = sample_df.select(
        inline(array(_extract_features(*input_cols))), col("is_secret").cast("double")
    )
    if labelled_df.isEmpty():
        raise ValueError("there are no labelled findings to learn from")
    feature_names = training_df.columns[:-1]
    classifier = RandomForestClassifier(
        labelCol="is_secret",
        numTrees=num_trees,
        maxDepth=max_depth,
        featureSubsetStrategy="0.5",
        seed=0,
    )
    model = classifier.fit(
        VectorAssembler(inputCols=feature_names, outputCol="features").transform(
            training_df
        )
    )
    tree_dumps = (iter(tree.toDebugString.splitlines()[1:]) for tree in model.trees)
    return SecretForest(
        tuple(_tree_to_sql(lines, feature_names) for lines in tree_dumps)
    )


def _prefix_sums(lengths: Column) -> Column:
    """Return the inclusive prefix sums of `lengths`, in time linear in their total.

    Each length n expands to n false values followed by a true marker. After flattening, a
    marker's index minus the number of earlier markers is the prefix sum.
    """
    unary_runs = transform(
        lengths, lambda n: array_append(array_repeat(lit(False), n), True)
    )
    marker_indices = transform(
        flatten(unary_runs), lambda is_marker, index: when(is_marker, index)
    )
    return transform(
        array_compact(marker_indices),
        lambda index, n_prior_markers: index - n_prior_markers,
    )


def _scan_text(
    text: Column, path: Column, forest: SecretForest, threshold: float
) -> Column:
    """Scan `text` and return a struct of `n_candidates`, `findings` and the `redacted` text."""

    def scan_candidates(gaps: Column) -> Column:
        def score_candidate(candidate: Column, index: Column) -> Column:
            model_score = forest.score(path, gaps[index], candidate, gaps[index + 1])
            score = when(candidate.rlike(f"^{_KEY_HEADER}"), 1.0).otherwise(model_score)
            return struct(
                gaps[index].alias("gap"), candidate.alias("value"), score.alias("score")
            )

        candidates = transform(
            regexp_extract_all(text, lit(_CANDIDATE_REGEX), 0), score_candidate
        )
        return bind_once(
            candidates, lambda scored: build_result(scored, element_at(gaps, -1))
        )

    def is_secret(candidate: Column) -> Column:
        return candidate["score"] >= threshold

    def build_finding(candidate: Column, end: Column) -> Column:
        length = F.length(candidate["value"])
        start = (end - length).alias("start")
        return struct(start, length.alias("length"), candidate["score"].alias("score"))

    def redact_candidate(candidate: Column) -> Column:
        value = when(is_secret(candidate), REPLACEMENT).otherwise(candidate["value"])
        return concat(candidate["gap"], value)

    def build_result(scored: Column, trailing_text: Column) -> Column:
        segment_lengths = transform(
            scored, lambda x: F.length(x["gap"]) + F.length(x["value"])
        )
        findings = F.filter(
            zip_with(scored, _prefix_sums(segment_lengths), build_finding), is_secret
        )
        redacted = concat(
            array_join(transform(scored, redact_candidate), ""), trailing_text
        )
        has_secrets = exists(scored, is_secret)
        return struct(
            nvl(array_size(scored), lit(0)).alias("n_candidates"),
            when(has_secrets, findings).otherwise(array()).alias("findings"),
            when(has_secrets, redacted).otherwise(text).alias("redacted"),
        )

    return bind_once(F.split(text, _CANDIDATE_REGEX), scan_candidates)


def _path_column(name: str | None) -> Column:
    return quoted_col(name).cast("string") if name else lit("")


def scan_secrets(
    documents_df: DataFrame,
    forest: SecretForest,
    path: str | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Scan each row's full `text` and add a `scan` struct. `path` names a column of file paths.

    `n_candidates` is the number of regex matches. `findings` holds the `start` (zero-based
    character offset), `length` and `score` of candidates scoring at least `threshold`. The score
    is the fraction of trees predicting a secret; private keys, complete or truncated, always
    score 1. `redacted` is the text with each finding replaced by `REPLACEMENT`.

    Rows are scanned independently, including duplicates. Null or empty text has no findings and
    is left unchanged, and a null path is treated as empty. An existing `scan` column is replaced.
    """
    return documents_df.withColumn(
        "scan", _scan_text(col("text"), _path_column(path), forest, threshold)
    )


def redact_secrets(
    documents_df: DataFrame,
    forest: SecretForest,
    path: str | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Redact the secrets that `scan_secrets` detects in `text`, preserving all rows and columns."""
    return with_text(
        documents_df,
        _scan_text(col("text"), _path_column(path), forest, threshold)["redacted"],
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the credential locations and redacted text for each document."""
    forest = fit_forest(generate_synthetic_findings(spark))
    scanned_df = scan_secrets(load(spark, data_dir, "documents"), forest, path="source")
    return scanned_df.select(
        "doc_id", size("scan.findings").alias("n_secrets"), "scan.*"
    )
