"""SentencePiece normalization rules, such as NFKC, implemented as a byte-level transducer.

The model file stores the rules as a double-array trie whose leaves point to the replacements.
Rules are applied left to right by longest match. User-defined symbols pass through unchanged.
"""

import re
import struct
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from eventatlas.llm.batches import get_string_buffers

# Bit masks for the fields of a 32-bit trie unit.
_IS_LEAF = 1 << 31
_HAS_LEAF = 1 << 8
_IS_FAR = 1 << 9
_LABEL = 0xFF


class ReservedSymbols:
    """Special tokens, such as `<sep>`, that are never normalized, split or merged."""

    def __init__(self, symbols: Iterable[str]) -> None:
        longest_first = sorted(
            (symbol.encode() for symbol in symbols), key=len, reverse=True
        )
        self._pattern = re.compile(b"|".join(map(re.escape, longest_first)))

    def spans(
        self, data: np.ndarray, text_offsets: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield the (start, end) of each leftmost-longest symbol match within each text."""
        if self._pattern.pattern:
            source = data.tobytes()
            for start, end in pairwise(text_offsets.tolist()):
                yield from (
                    match.span() for match in self._pattern.finditer(source, start, end)
                )


class CharacterMap:
    """Normalizes arrays of texts using a precompiled SentencePiece character map."""

    def __init__(self, charsmap: bytes, reserved_symbols: ReservedSymbols) -> None:
        self._protected = reserved_symbols
        (trie_size,) = struct.unpack_from("<I", charsmap)
        self._units = units = np.frombuffer(charsmap, "<u4", trie_size // 4, 4).astype(
            np.int64
        )
        self._offsets = units >> 10 << np.where(units & _IS_FAR, 8, 0)
        self._replacements = charsmap[4 + trie_size :]

    def _longest_rules(
        self, data: np.ndarray, text_offsets: np.ndarray
    ) -> dict[int, tuple[int, int]]:
        """Map each match start to the (end, replacement offset) of the longest matching rule."""
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        starts = ends = np.arange(len(data))
        states = np.full(len(data), self._offsets[0])
        matches = {}
        while len(starts):
            nodes = states ^ data[ends]
            is_match = self._units[nodes] & (_IS_LEAF | _LABEL) == data[ends]
            starts = starts[is_match]
            ends = ends[is_match] + 1
            nodes = nodes[is_match]
            states = nodes ^ self._offsets[nodes]
            is_terminal = self._units[nodes] & _HAS_LEAF > 0
            replacement_offsets = self._units[states[is_terminal]] & ~_IS_LEAF
            entries = zip(
                ends[is_terminal].tolist(), replacement_offsets.tolist(), strict=True
            )
            matches.update(zip(starts[is_terminal].tolist(), entries, strict=True))
            is_active = ~is_boundary[ends]
            starts = starts[is_active]
            ends = ends[is_active]
            states = states[is_active]
        return matches

    def _replacement(self, offset: int) -> bytes:
        return self._replacements[offset : self._replacements.index(0, offset)]

    def rewrite(self, texts: pa.StringArray) -> pa.StringArray:
        """Apply the normalization rules to `texts`, which must have no nulls."""
        data, text_offsets = get_string_buffers(texts)
        matches = self._longest_rules(data, text_offsets)
        source = data.tobytes()
        matches.update(
            {
                start: (end, None)
                for start, end in self._protected.spans(data, text_offsets)
            }
        )
        starts, normalized = sorted(matches), []
        bounds = np.searchsorted(starts, text_offsets)
        for (cursor, end), (first, last) in zip(
            pairwise(text_offsets), pairwise(bounds), strict=True
        ):
            parts = []
            for start in starts[first:last]:
                if start >= cursor:
                    parts.append(source[cursor:start])
                    cursor, offset = matches[start]
                    parts.append(
                        source[start:cursor]
                        if offset is None
                        else self._replacement(offset)
                    )
            normalized.append(b"".join([*parts, source[cursor:end]]))
        return pa.array(normalized, pa.string())
