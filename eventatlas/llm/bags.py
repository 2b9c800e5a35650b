"""Bag-of-words representation of texts as sorted term IDs and their counts."""

from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from eventatlas.llm.batches import (
    Words,
    build_list_array,
    lengths_to_offsets,
    get_string_buffers,
)

# A word's prefix is also counted as a term, so that its inflected forms match each other.
STEM_CHARS = 5

# Words are alphanumeric runs. ASCII separators use a lookup table, being too frequent for a regex.
_ASCII_SEPARATOR_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
)
_NON_ASCII_SEPARATOR_PATTERN = r"[^\x00-\x7F\p{L}\p{N}]+"


def split_terms(texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray, np.ndarray]:
    """Return the distinct terms, and the document index and term index of each occurrence.

    Terms are the words plus the stems of longer words. Stems are marked with a trailing hyphen.
    """
    utf8, offsets = get_string_buffers(
        pc.replace_substring_regex(
            texts.fill_null(""), _NON_ASCII_SEPARATOR_PATTERN, " "
        )
    )
    buffers = offsets.astype(np.int32), utf8.tobytes().translate(_ASCII_SEPARATOR_TABLE)
    words = Words.split(
        pa.StringArray.from_buffers(len(texts), *map(pa.py_buffer, buffers))
    )
    lengths = pc.utf8_length(words.distinct).to_numpy()
    is_nonempty = lengths > 0
    has_stem = lengths > STEM_CHARS
    stems = pc.utf8_slice_codeunits(words.distinct.filter(has_stem), 0, STEM_CHARS)
    stems = pc.binary_join_element_wise(stems, "-", "").dictionary_encode()
    stem_indices = np.zeros(len(lengths), np.int64)
    stem_indices[has_stem] = is_nonempty.sum() + stems.indices.to_numpy()

    doc_ids = np.repeat(np.arange(len(texts)), np.diff(words.offsets))
    stemmed = np.flatnonzero(has_stem[words.numbers])
    return (
        pa.concat_arrays([words.distinct.filter(is_nonempty), stems.dictionary]),
        np.concatenate([doc_ids, doc_ids[stemmed]]),
        np.concatenate(
            [
                lengths_to_offsets(is_nonempty)[words.numbers],
                stem_indices[words.numbers[stemmed]],
            ]
        ),
    )


def _heads(words: pa.StringArray) -> np.ndarray:
    """Encode the eight-byte prefix of each word as an order-preserving integer."""
    padded = pc.binary_join_element_wise(words.cast(pa.binary()), bytes(8), b"")
    _, _, prefixes = pc.binary_slice(padded, 0, 8).buffers()
    return np.frombuffer(prefixes, ">u8", len(words)).astype(np.uint64)


@dataclass(frozen=True)
class Vocabulary:
    """Distinct `words` sorted bytewise. A word's index is its term ID."""

    words: pa.StringArray

    def __len__(self) -> int:
        return len(self.words)

    @cached_property
    def _heads(self) -> np.ndarray:
        return _heads(self.words)

    def number(self, distinct_words: pa.StringArray) -> np.ndarray:
        """Look up each word's term ID. Out-of-vocabulary words get IDs of at least `len(self)`.

        Uses binary search, first on the prefixes and then among words with the same prefix,
        to avoid scanning the whole vocabulary for each batch.
        """
        prefixes = _heads(distinct_words)
        term_ids = len(self) + np.arange(len(distinct_words))
        pending = np.argsort(prefixes)
        low, high = (
            self._heads.searchsorted(prefixes[pending], side)
            for side in ("left", "right")
        )
        while (is_active := low < high).any():
            pending, low, high = pending[is_active], low[is_active], high[is_active]
            middle = (low + high) // 2
            pair = distinct_words.take(pending), self.words.take(middle)
            is_less = np.asarray(pc.less(*pair))
            is_greater = np.asarray(pc.greater(*pair))
            is_match = ~(is_less | is_greater)
            term_ids[pending[is_match]] = middle[is_match]
            low = np.where(is_less, low, middle + 1)
            high = np.where(is_greater, high, middle)
        return term_ids


class Bags(NamedTuple):
    """Bag-of-words vectors, stored as parallel lists of `terms` and `counts` per document."""

    terms: pa.ListArray
    counts: pa.ListArray

    @classmethod
    def of_texts(cls, texts: pa.StringArray, vocab: Vocabulary) -> "Bags":
        """Vectorize texts. Unknown terms are counted separately but share the ID `len(vocab)`."""
        distinct_terms, doc_ids, term_indices = split_terms(texts)
        pairs, counts = np.unique(
            doc_ids << 32 | vocab.number(distinct_terms)[term_indices],
            return_counts=True,
        )
        offsets = np.searchsorted(pairs, np.arange(len(texts) + 1) << 32)
        terms = np.minimum(pairs.astype(np.int32), len(vocab))
        return cls(
            build_list_array(offsets, terms),
            build_list_array(offsets, counts.astype(np.int32)),
        )

    @classmethod
    def of_table(cls, table: pa.Table) -> "Bags":
        """Build bags from the table's `terms` and `counts` columns."""
        return cls(*(table[name].combine_chunks() for name in cls._fields))

    @classmethod
    def unpack(cls, serialized: bytes | pa.Buffer) -> "Bags":
        """Deserialize bags written by `pack`."""
        return cls.of_table(
            pq.ParquetFile(pa.BufferReader(serialized)).read(use_threads=False)
        )

    def pack(self) -> bytes:
        """Serialize the bags to Parquet, which reduces them to about a quarter of their size."""
        sink = pa.BufferOutputStream()
        pq.write_table(
            pa.table(self._asdict()),
            sink,
            compression="zstd",
            use_dictionary=["counts.list.element"],
            column_encoding={"terms.list.element": "DELTA_BINARY_PACKED"},
        )
        return sink.getvalue().to_pybytes()

    def sizes(self) -> np.ndarray:
        """Return the number of distinct terms in each document."""
        return self.terms.value_lengths().to_numpy()

    def take(self, indices: np.ndarray) -> "Bags":
        """Select the bags at the given document indices."""
        return Bags(*(column.take(indices) for column in self))

    def only(self, term_ids: np.ndarray) -> "Bags":
        """Keep only the terms in the sorted `term_ids`, remapping each to its index there."""
        terms, counts = (column.flatten().to_numpy() for column in self)
        selected = np.flatnonzero(np.isin(terms, term_ids))
        offsets = selected.searchsorted(lengths_to_offsets(self.sizes()))
        remapped_ids = term_ids.searchsorted(terms[selected]).astype(np.int32)
        return Bags(
            build_list_array(offsets, remapped_ids),
            build_list_array(offsets, counts[selected]),
        )

    def weigh(self, idf: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return L2-normalized TF-IDF (document, term, weight) arrays, sorted by document, term."""
        terms, counts = (column.flatten().to_numpy() for column in self)
        doc_ids = np.repeat(np.arange(len(self.terms)), self.sizes())
        weights = (1 + np.log(counts)) * idf.take(terms)
        if not weights.all():
            doc_ids, terms, weights = (
                column[weights != 0] for column in (doc_ids, terms, weights)
            )
        return (
            doc_ids,
            terms,
            weights / np.sqrt(np.bincount(doc_ids, weights**2))[doc_ids],
        )
