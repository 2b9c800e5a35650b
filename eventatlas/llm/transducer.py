"""A SentencePiece model compiled to a weighted finite-state transducer from text to token ids.

The normaliser rewrites characters and spaces. The pieces form a trie that returns to its root at
the end of each piece, with the piece's id as output and its cost as weight. An out-of-vocabulary
character has a fallback arc that outputs its UTF-8 bytes. Composing a text with this cascade gives
a lattice of arcs between positions, and the encoding is its shortest path in the tropical semiring.

This is sufficient for a unigram model. BPE scores are merge priorities rather than additive costs.
The BPE encoding is the unique path on which no merge crosses the boundary between adjacent pieces
(Berglund, Martens and van der Merwe, "Constructing a BPE tokenization DFA", 2024), so an arc has
infinite weight after a piece that it cannot follow. Composition is vectorised over many words with
NumPy.
"""

from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from eventatlas.llm.batches import (
    Words,
    decode_code_points,
    build_list_array,
    lengths_to_offsets,
    concat_ranges,
    chunk_by_size,
    get_string_buffers,
)
from eventatlas.llm.character_map import CharacterMap, ReservedSymbols
from eventatlas.llm.piece_model import SPACE_MARK, PieceType, PieceModel

_LABEL_BITS = 21
_LATTICE_BYTES = 256 * 1024
_MEMO_SLOTS = 1_048_573

# SentencePiece's penalty for an unknown character, added to the cost of its rarest piece.
_UNKNOWN_PENALTY = 10.0


class _MergeOrder:
    """Checks which pieces may be adjacent under BPE. Pairs are evaluated lazily and cached."""

    def __init__(self, ids: dict[str, int], costs: np.ndarray) -> None:
        if not set().union(*ids) <= ids.keys():
            raise ValueError("every character of a BPE piece must be a piece itself")
        self._size = len(costs)
        merges = {
            ids[text[:split]] * self._size + ids[text[split:]]: costs[piece]
            for text, piece in ids.items()
            for split in range(1, len(text))
            if text[:split] in ids and text[split:] in ids
        }
        self._merges = pd.Index(list(merges), np.int64)
        self._merge_costs = np.array([*merges.values(), np.inf])

        # For each merge stage of a piece, record its first and last part and the next merge's cost.
        stages = []
        self._first_stage = np.zeros(self._size, np.int64)
        self.reachable = np.zeros(self._size, bool)
        cost_by_text = {text: float(costs[piece]) for text, piece in ids.items()}
        for text, piece in ids.items():
            self._first_stage[piece], parts, cost = len(stages), list(text), 0.0
            while cost < np.inf:
                pair_costs = [
                    cost_by_text.get(left + right, np.inf)
                    for left, right in pairwise(parts)
                ]
                cost = min(pair_costs, default=np.inf)
                stages.append((ids[parts[0]], ids[parts[-1]], cost))
                if cost < np.inf:
                    pos = pair_costs.index(cost)
                    parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
            self.reachable[piece] = len(parts) == 1
        self._first, self._last, self._next_cost = map(
            np.array, zip(*stages, strict=True)
        )
        self._memo = None

    def allows(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Return whether each piece in `right_ids` may follow the matching piece in `left_ids`."""
        if self._memo is None:
            self._memo = np.full(_MEMO_SLOTS, -1)
        pair_keys = left_ids * self._size + right_ids
        entries = self._memo[pair_keys % _MEMO_SLOTS]
        cache_misses = np.flatnonzero(entries >> 1 != pair_keys)
        if len(cache_misses):
            new_keys, inverse = np.unique(pair_keys[cache_misses], return_inverse=True)
            new_entries = 2 * new_keys + self._stay_apart(
                *np.divmod(new_keys, self._size)
            )
            self._memo[new_keys % _MEMO_SLOTS], entries[cache_misses] = (
                new_entries,
                new_entries[inverse],
            )
        return entries & 1 == 1

    def _stay_apart(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Return a mask of the piece pairs whose boundary no merge crosses.

        Both pieces' merges are replayed in order of increasing cost, leftmost first on ties.
        """
        is_valid = np.ones(len(left_ids), bool)
        active_pairs = np.arange(len(left_ids))
        left = self._first_stage[left_ids]
        right = self._first_stage[right_ids]
        while len(active_pairs):
            boundary_keys = self._last[left] * self._size + self._first[right]
            boundary_cost = self._merge_costs[self._merges.get_indexer(boundary_keys)]
            left_cost = self._next_cost[left]
            right_cost = self._next_cost[right]
            is_merged = (boundary_cost < left_cost) & (boundary_cost <= right_cost)
            is_valid[active_pairs[is_merged]] = False
            is_active = ~is_merged & (np.minimum(left_cost, right_cost) < np.inf)
            left = left + (left_cost <= right_cost)
            right = right + (left_cost > right_cost)
            active_pairs = active_pairs[is_active]
            left = left[is_active]
            right = right[is_active]
        return is_valid


class Transducer:
    """Encodes and decodes arrays of texts. Its size depends only on the vocabulary."""

    def __init__(self, model: PieceModel) -> None:
        reserved = ReservedSymbols(
            piece.text for piece in model.pieces if piece.kind == PieceType.USER_DEFINED
        )
        rules = model.character_map
        self._character_map = CharacterMap(rules, reserved) if rules else None
        self._add_prefix = model.add_prefix
        self._squeeze_spaces = model.squeeze_spaces
        kinds = np.array([piece.kind for piece in model.pieces])
        texts = [piece.text.replace(SPACE_MARK, " ") for piece in model.pieces]
        ids = {
            texts[piece]: int(piece)
            for piece in np.flatnonzero(kinds == PieceType.NORMAL)
        }
        self._unknown = int(np.flatnonzero(kinds == PieceType.UNKNOWN)[0])
        self._weights = -np.array([piece.score for piece in model.pieces])
        self._weights[self._unknown] = self._weights.max() + _UNKNOWN_PENALTY
        self._order = _MergeOrder(ids, self._weights) if model.is_bpe else None
        if self._order:
            ids = {
                text: piece
                for text, piece in ids.items()
                if self._order.reachable[piece]
            }
        # A user-defined piece is split off as a word and costs less than any other path through it.
        symbols = {
            texts[piece]: int(piece)
            for piece in np.flatnonzero(kinds == PieceType.USER_DEFINED)
        }
        self._weights[list(symbols.values())] = [-(len(text) ** 2) for text in symbols]
        self._symbols = ReservedSymbols(symbols)
        self._spans_words = any(" " in text.lstrip(" ") for text in ids)
        self._compile_trie(ids | symbols)

        byte_pieces = {
            int(texts[n][1:-1], 16): n for n in np.flatnonzero(kinds == PieceType.BYTE)
        }
        self._byte_ids = np.array(
            [byte_pieces[byte] for byte in sorted(byte_pieces)], np.int32
        )
        surfaces = [text.encode() for text in texts]
        surfaces[self._unknown] = model.unknown_surface.encode()
        for byte, piece in byte_pieces.items():
            surfaces[piece] = bytes([byte])
        self._surfaces = pa.array(surfaces, pa.binary())
        self._is_control = kinds == PieceType.CONTROL
        self._starts_word = (kinds != PieceType.UNKNOWN) & np.strings.startswith(
            texts, " "
        )

    def _compile_trie(self, ids: dict[str, int]) -> None:
        """Build the trie, rooted at state 0. Arc n, keyed by source and label, leads to n + 1."""
        arcs, outputs = {}, {}
        for text, piece in ids.items():
            state = 0
            for character in text:
                state = arcs.setdefault(
                    state << _LABEL_BITS | ord(character), len(arcs) + 1
                )
            outputs[state] = piece
        self._arcs = pd.Index(list(arcs), np.int64)
        self._outputs = np.array(
            [outputs.get(state, -1) for state in range(len(arcs) + 1)]
        )

    def _normalise(self, texts: pa.StringArray) -> Words:
        """Normalise texts, then split around symbols and before spaces that no piece spans."""
        texts = texts.fill_null("")
        is_empty = pc.equal(texts, "")
        if self._character_map:
            texts = self._character_map.rewrite(texts)
        if self._squeeze_spaces:
            collapsed = pc.replace_substring_regex(
                pc.utf8_ltrim(texts, " "), "  +", " "
            )
            texts = pc.utf8_rtrim(collapsed, f" {SPACE_MARK}")
            is_empty = pc.equal(texts, "")
        if self._add_prefix:
            texts = pc.binary_join_element_wise(
                pc.if_else(is_empty, "", " "), texts, ""
            )
        data, offsets = get_string_buffers(pc.replace_substring(texts, SPACE_MARK, " "))
        is_boundary = np.zeros(len(data) + 1, bool)
        if not self._spans_words:
            is_space = data == ord(" ")
            is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
        for start, end in self._symbols.spans(data, offsets):
            is_boundary[start:end] = False
            is_boundary[start] = is_boundary[end] = True
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
        words = pa.StringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
        )
        encoded = words.dictionary_encode()
        return Words(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            word_offsets.searchsorted(offsets),
        )

    def _compose(self, labels: np.ndarray, is_boundary: np.ndarray) -> list[np.ndarray]:
        """Return the start, end and output of each lattice arc. No arc crosses a word boundary."""
        starts = np.arange(len(labels))
        states = np.zeros(len(labels), np.int64)
        ends, arcs = starts, []
        while len(starts):
            states = self._arcs.get_indexer(states << _LABEL_BITS | labels[ends]) + 1
            ends, pieces = ends + 1, self._outputs[states]
            if not arcs:
                pieces[pieces < 0] = self._unknown
            matched = np.flatnonzero(pieces >= 0)
            arcs.append((starts[matched], ends[matched], pieces[matched]))
            active = np.flatnonzero((states > 0) & ~is_boundary[ends])
            starts = starts[active]
            ends = ends[active]
            states = states[active]
        return [np.concatenate(column) for column in zip(*arcs, strict=True)]

    def _shortest_path(
        self, starts: np.ndarray, ends: np.ndarray, pieces: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the end and output of each arc on the shortest path.

        Ties are broken in favour of the longer last piece. Positions that no arc spans are cut
        vertices, which every path visits. The segments between them are relaxed in parallel, one
        position per segment at a time.
        """
        size = ends.max() + 1
        spanning_counts = np.cumsum(
            np.bincount(starts + 1, minlength=size) - np.bincount(ends)
        )
        is_cut_vertex = spanning_counts == 0
        positions = np.arange(size)
        depths = (positions - np.maximum.accumulate(positions * is_cut_vertex))[starts]
        order = np.argsort(
            depths.astype(np.min_scalar_type(depths.max())), kind="stable"
        )
        starts = starts[order]
        ends = ends[order]
        pieces = pieces[order]

        distance = np.full(size, np.inf)
        prev_pos = np.zeros(size, np.int64)
        prev_piece = np.zeros(size, np.int64)
        for depth, (low, high) in enumerate(
            pairwise(lengths_to_offsets(np.bincount(depths)).tolist())
        ):
            start = starts[low:high]
            end = ends[low:high]
            piece = pieces[low:high]
            new_distance = self._weights[piece] + (distance[start] if depth else 0)
            improved = new_distance < distance[end]
            if depth and self._order:
                improved &= self._order.allows(prev_piece[start], piece)
            improved = np.flatnonzero(improved)
            end = end[improved]
            distance[end] = new_distance[improved]
            prev_pos[end], prev_piece[end] = start[improved], piece[improved]

        on_path = np.zeros(size, bool)
        frontier = np.flatnonzero(is_cut_vertex)[1:]
        while len(frontier):
            on_path[frontier] = True
            frontier = prev_pos[frontier]
            frontier = frontier[~is_cut_vertex[frontier]]
        return np.flatnonzero(on_path), prev_piece[on_path]

    def _encode_words(self, words: pa.StringArray) -> pa.ListArray:
        data, _ = get_string_buffers(words)
        word_offsets = lengths_to_offsets(pc.utf8_length(words).to_numpy())
        is_boundary = np.zeros(word_offsets[-1] + 1, bool)
        is_boundary[word_offsets] = True
        ends, pieces = self._shortest_path(
            *self._compose(decode_code_points(data), is_boundary)
        )

        counts = np.ones(len(pieces), np.int64)
        is_unknown = pieces == self._unknown
        if len(self._byte_ids) and is_unknown.any():
            byte_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
            byte_starts = byte_offsets[ends[is_unknown] - 1]
            counts[is_unknown] = byte_offsets[ends[is_unknown]] - byte_starts
            pieces = np.repeat(pieces, counts)
            fallback_bytes = data[concat_ranges(byte_starts, counts[is_unknown])]
            pieces[pieces == self._unknown] = self._byte_ids[fallback_bytes]
        offsets = lengths_to_offsets(counts)[ends.searchsorted(word_offsets, "right")]
        return build_list_array(offsets, pa.array(pieces.astype(np.int32)))

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        """Encode each text as token ids. An empty or null text gives an empty list."""
        words = self._normalise(texts)
        chunks = chunk_by_size(
            pc.binary_length(words.distinct).to_numpy(), _LATTICE_BYTES
        )
        encoded_chunks = [
            self._encode_words(words.distinct[start:end]) for start, end in chunks
        ]
        encoded_words = pa.concat_arrays(
            encoded_chunks or [pa.array([], pa.list_(pa.int32()))]
        )
        encoded_words = encoded_words.take(words.numbers)
        ids = encoded_words.flatten()
        offsets = encoded_words.offsets.to_numpy()[words.offsets]
        if len(self._byte_ids):
            return build_list_array(offsets, ids)
        # Without byte fallback, consecutive unknown characters collapse into a single id.
        is_unknown = np.append(ids.to_numpy() == self._unknown, False)
        keep_mask = ~(is_unknown & np.roll(is_unknown, 1))
        keep_mask[offsets] = True
        return build_list_array(
            lengths_to_offsets(keep_mask)[offsets], ids.filter(keep_mask[:-1])
        )

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        """Decode each list of token ids to text.

        A null list gives an empty string. Null or out-of-range ids are treated as unknown.
        """
        offsets = lengths_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
        pieces = ids.flatten().fill_null(-1).to_numpy()
        pieces = np.where(
            (pieces >= 0) & (pieces < len(self._surfaces)), pieces, self._unknown
        )
        non_control = ~self._is_control[pieces]
        pieces = pieces[non_control]
        offsets = lengths_to_offsets(non_control)[offsets]
        joined = pc.binary_join(
            build_list_array(offsets, self._surfaces.take(pieces)), b""
        ).to_pylist()
        has_prefix = self._starts_word[np.append(pieces, self._unknown)[offsets[:-1]]]
        has_prefix &= self._add_prefix or self._squeeze_spaces
        texts = zip(joined, has_prefix.tolist(), strict=True)
        return pa.array(
            [text[prefix_len:].decode(errors="replace") for text, prefix_len in texts],
            pa.string(),
        )
