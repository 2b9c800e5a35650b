"""Document fingerprinting with closed syncmers, using only DataFrame functions.

A k-mer, here k consecutive words, is a closed syncmer if its smallest s-mer is at its start or
end (Edgar, "Syncmers are more sensitive than minimizers", 2021). Selection depends only on the
k-mer itself, so edits elsewhere never affect whether it is an anchor. About 2 in k - s + 1 k-mers
are anchors, and texts that share 2k - s - 1 consecutive words always share an anchor.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_intersect,
    array_join,
    array_union,
    col,
    concat,
    count,
    count_if,
    get,
    inline,
    lag,
    least,
    lit,
    lower,
    nvl,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from eventatlas.llm.repeats import find_duplicate_rows
from eventatlas.llm.tables import bind_once, document_key
from eventatlas.sources.workspace import write_intermediate_table

# Thai, Lao, kana and Han are written without spaces, so each character is tokenized as a word.
_UNSPACED_SCRIPT_RANGES = r"\x{0E00}-\x{0EFF}\x{3040}-\x{30FF}\x{3400}-\x{9FFF}"
_WORD_PATTERN = rf"[^\s{_UNSPACED_SCRIPT_RANGES}]+|[{_UNSPACED_SCRIPT_RANGES}]"

# Anchor hashes are truncated to 48 bits (12 hex digits).
_HASH_BITS = 48


@dataclass(frozen=True)
class SyncmerScheme:
    """Syncmer parameters: the k-mer (anchor) length `k` and s-mer length `s`, both in words."""

    k: int = 6
    s: int = 2

    def __post_init__(self) -> None:
        if not 0 < self.s < self.k:
            raise ValueError("s must lie between 0 and k")

    def anchors(self, text: Column) -> Column:
        """Return the `hash` and zero-based word `position` of each closed syncmer, in text order.

        Case and whitespace are normalized. A text too short to contain a syncmer yields a single
        anchor for the whole text; null or blank text yields none.
        """
        words = regexp_extract_all(lower(nvl(text, lit(""))), lit(_WORD_PATTERN), 0)
        return bind_once(
            transform(words, lambda word: xxhash64(word)), self._anchors_of
        )

    def _anchors_of(self, word_hashes: Column) -> Column:
        def hash_ngram(start: Column, length: int) -> Column:
            return xxhash64(*(word_hashes[start + n] for n in range(length)))

        def get_ngram_starts(length: int) -> Column:
            return sequence(lit(0), size(word_hashes) - length)

        def is_closed_syncmer(smers: Column, start: Column) -> Column:
            inner_smers = [smers[start + n] for n in range(self.k - self.s + 1)]
            return least(inner_smers[0], inner_smers[-1]) == least(*inner_smers)

        def build_anchor(full_hash: Column, position: Column) -> Column:
            truncated_hash = shiftrightunsigned(full_hash, 64 - _HASH_BITS)
            return struct(truncated_hash.alias("hash"), position.alias("position"))

        def build_anchors(starts: Column) -> Column:
            anchors = transform(
                starts, lambda start: build_anchor(hash_ngram(start, self.k), start)
            )
            whole_text_anchor = array(build_anchor(xxhash64(word_hashes), lit(0)))
            fallback = when(size(word_hashes) > 0, whole_text_anchor).otherwise(array())
            return when(size(starts) > 0, anchors).otherwise(fallback)

        syncmer_starts = bind_once(
            transform(
                get_ngram_starts(self.s), lambda start: hash_ngram(start, self.s)
            ),
            lambda smers: F.filter(
                get_ngram_starts(self.k), lambda start: is_closed_syncmer(smers, start)
            ),
        )
        return bind_once(
            when(size(word_hashes) >= self.k, syncmer_starts), build_anchors
        )


def fingerprint(anchors: Column) -> Column:
    """Return the anchor hashes as a space-separated hex string, in text order."""
    return array_join(transform(anchors, lambda anchor: F.hex(anchor["hash"])), " ")


def anchor_similarity(left_anchors: Column, right_anchors: Column) -> Column:
    """Return the Jaccard similarity of two texts' anchor hashes, or 1 if neither has any."""
    left_hashes = left_anchors["hash"]
    right_hashes = right_anchors["hash"]
    n_shared = size(array_intersect(left_hashes, right_hashes))
    return nvl(
        try_divide(n_shared, size(array_union(left_hashes, right_hashes))), lit(1.0)
    )


def _match_unique_anchors(left_anchors: Column, right_anchors: Column) -> Column:
    """Return sorted (`shift`, `position`) structs for anchors that occur exactly once in each text."""

    def tag_side(anchors: Column, side: int) -> Column:
        return transform(
            anchors,
            lambda anchor: struct(
                anchor["hash"].alias("hash"),
                lit(side).alias("side"),
                anchor["position"].alias("at"),
            ),
        )

    def pair_anchors(sorted_anchors: Column) -> Column:
        def match_anchor(anchor: Column, index: Column) -> Column:
            before, candidate, after = (
                get(sorted_anchors, index + offset) for offset in (-1, 1, 2)
            )
            is_pair = (anchor["side"] < candidate["side"]) & (
                anchor["hash"] == candidate["hash"]
            )
            is_repeated = anchor["hash"].eqNullSafe(before["hash"]) | anchor[
                "hash"
            ].eqNullSafe(after["hash"])
            shift = (candidate["at"] - anchor["at"]).alias("shift")
            return when(
                is_pair & ~is_repeated, struct(shift, anchor["at"].alias("position"))
            )

        return sort_array(array_compact(transform(sorted_anchors, match_anchor)))

    return bind_once(
        sort_array(concat(tag_side(left_anchors, 0), tag_side(right_anchors, 1))),
        pair_anchors,
    )


def align_anchors(left_anchors: Column, right_anchors: Column) -> Column:
    """Align two texts, returning one entry for each `shift` at which their anchors match.

    Each entry covers `n_anchors` anchors, from word `first` to word `last` of the left text, that
    occur `shift` words later in the right text. Anchors repeated within a text are ambiguous and
    are excluded.
    """

    def group_by_shift(matches: Column) -> Column:
        def find_boundaries(offset: int) -> Column:
            def index_if_boundary(match: Column, index: Column) -> Column:
                adjacent = get(matches, index + offset)
                return when(~match["shift"].eqNullSafe(adjacent["shift"]), index)

            return array_compact(transform(matches, index_if_boundary))

        return zip_with(
            find_boundaries(-1),
            find_boundaries(1),
            lambda first, last: struct(
                matches[first]["shift"].alias("shift"),
                matches[first]["position"].alias("first"),
                matches[last]["position"].alias("last"),
                (last - first + 1).alias("n_anchors"),
            ),
        )

    return bind_once(_match_unique_anchors(left_anchors, right_anchors), group_by_shift)


def fingerprint_documents(
    documents_df: DataFrame,
    scheme: SyncmerScheme = SyncmerScheme(),
    text_col: str = "text",
    prefix: str = "",
) -> DataFrame:
    """Add `{prefix}anchors` and `{prefix}fingerprint` columns computed from each row's full text.

    Rows are processed independently, so there is no shuffle and identical texts get identical
    results. Null and blank texts get no anchors and an empty fingerprint. Existing columns with
    the same names are replaced.
    """
    anchors_df = documents_df.withColumn(
        f"{prefix}anchors", scheme.anchors(col(text_col))
    )
    return anchors_df.withColumn(
        f"{prefix}fingerprint", fingerprint(col(f"{prefix}anchors"))
    )


def find_reused_passages(
    documents_df: DataFrame,
    scheme: SyncmerScheme = SyncmerScheme(),
    min_words: int = 40,
    max_gap: int = 20,
) -> DataFrame:
    """Find passages that each document shares with an earlier document anywhere in the corpus.

    Each row describes `length` words of `doc_id`, beginning at word `start`, that also occur at
    `source_start` in `source_id`, supported by `n_anchors` matching anchors. The actual passage
    may extend up to k - s words further in either direction. Word substitutions do not split a
    passage as long as consecutive anchors are within `max_gap` words. Each anchor is matched only
    against its first occurrence, so a passage shared by n documents produces n - 1 rows.

    Documents are ordered by id, nulls first, with ties broken by text hash. Duplicate rows count
    once, null and blank texts never match, and other columns are ignored.
    """
    anchors_df = documents_df.select(
        document_key().alias("document"), scheme.anchors(col("text")).alias("anchors")
    )
    occurrences_df, _ = write_intermediate_table(
        anchors_df.dropDuplicates(["document"]).select("document", inline("anchors"))
    )
    duplicates_df = find_duplicate_rows(
        occurrences_df, ["hash"], origin=F.min(struct("document", "position"))
    )
    matches_df = duplicates_df.filter("document != origin.document").selectExpr(
        "document",
        "origin.document AS source",
        "origin.position - position AS shift",
        "position",
    )
    alignment_keys = ["document", "source", "shift"]
    alignment_window = Window.partitionBy(*alignment_keys).orderBy("position")
    is_new_passage = col("position") - lag("position").over(alignment_window) > max_gap
    passages_df = matches_df.withColumn(
        "passage", count_if(is_new_passage).over(alignment_window)
    )
    spans_df = passages_df.groupBy(*alignment_keys, "passage").agg(
        F.min("position").alias("start"),
        (F.max("position") - F.min("position") + scheme.k).alias("length"),
        count("*").alias("n_anchors"),
    )
    return spans_df.filter(col("length") >= min_words).selectExpr(
        "document.doc_id",
        "start",
        "length",
        "source.doc_id AS source_id",
        "start + shift AS source_start",
        "n_anchors",
    )
