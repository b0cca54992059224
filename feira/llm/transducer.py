"""A SentencePiece model as a weighted finite-state transducer from bytes to piece ids.

The transducer composes three machines. The normaliser maps a space to the space marker. The lexicon is a trie whose
accepting states emit a piece and return to the root, plus a high-cost byte fallback arc for any character. The third
tracks the previous piece and gives infinite weight to any piece that BPE would never emit after it, leaving exactly the
model's own segmentation (Berglund, Martens and van der Merwe, CIAA 2024). A unigram model skips this constraint and
weights each piece by its negated score. Encoding finds the shortest path through the composition in the tropical
semiring: weights are summed along a path, and the minimum is taken across paths.
"""

from __future__ import annotations

from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa

from feira.llm.batches import to_list_array, prefix_sums, to_numpy, to_utf8_buffers
from feira.llm.piece_model import PieceType, PieceModel

SPACE_MARKER = "▁"

# Added to the maximum piece weight to get the weight of a byte fallback arc.
_FALLBACK_PENALTY = 10.0

# Inputs up to this size are vectorised, one byte position at a time. Longer inputs are too rare to benefit.
_LOCKSTEP_BYTES = 64

# UTF-8 sequence length by lead byte, or 0 for a continuation byte.
_UTF8_WIDTHS = np.repeat(np.array([1, 0, 2, 3, 4]), [0x80, 0x40, 0x20, 0x10, 0x10])

_DEAD, _ROOT = 0, 1


class BpeAdjacency:
    """BPE adjacency constraint: two pieces may be adjacent if no merge crosses their boundary when concatenated."""

    def __init__(self, model: PieceModel):
        ids = {
            piece.text: piece_id
            for piece_id, piece in enumerate(model.pieces)
            if piece.kind == PieceType.NORMAL
        }
        ranks = {text: -model.pieces[piece_id].score for text, piece_id in ids.items()}
        if any(character not in ids for text in ids for character in text):
            raise ValueError("every character of a piece must be a piece itself")
        merge_rules = sorted(
            (ids[text[:split]] << 32 | ids[text[split:]], rank)
            for text, rank in ranks.items()
            for split in range(1, len(text))
            if text[:split] in ids and text[split:] in ids
        )
        self._pairs, self._pair_ranks = map(
            np.array, zip(*merge_rules, (2**62, np.inf))
        )

        # Replay each piece's merges, recording the first symbol, last symbol and next merge rank at every step.
        merge_steps, starts, self.buildable = [], [], []
        for piece_id, piece in enumerate(model.pieces):
            starts.append(len(merge_steps))
            symbols = list(piece.text) if piece.kind == PieceType.NORMAL else []
            while merges := [
                (ranks[a + b], pos)
                for pos, (a, b) in enumerate(pairwise(symbols))
                if a + b in ranks
            ]:
                rank, pos = min(merges)
                merge_steps.append((ids[symbols[0]], ids[symbols[-1]], rank))
                symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
            merge_steps.append((piece_id, piece_id, np.inf))
            self.buildable.append(len(symbols) == 1)
        self._starts = np.array(starts)
        self._first_symbols, self._last_symbols, self._next_ranks = map(
            np.array, zip(*merge_steps)
        )

    def weights(self, prev_ids: np.ndarray, next_ids: np.ndarray) -> np.ndarray:
        """Return 0 for each valid pair of consecutive pieces, else infinity. Rank ties go to the leftmost merge."""
        encoded = pa.array(
            prev_ids.astype(np.int64) << 32 | next_ids
        ).dictionary_encode()
        pairs = to_numpy(encoded.dictionary)
        weights = np.zeros(len(pairs))
        active = np.arange(len(pairs))
        left = self._starts[pairs >> 32]
        right = self._starts[pairs & 0xFFFFFFFF]
        while len(active):
            boundary_pair = self._last_symbols[left] << 32 | self._first_symbols[right]
            pos = np.searchsorted(self._pairs, boundary_pair)
            boundary_rank = np.where(
                self._pairs[pos] == boundary_pair, self._pair_ranks[pos], np.inf
            )
            left_rank = self._next_ranks[left]
            right_rank = self._next_ranks[right]
            crosses = (boundary_rank < left_rank) & (boundary_rank <= right_rank)
            weights[active[crosses]] = np.inf
            pending = ~crosses & (np.minimum(left_rank, right_rank) < np.inf)
            left_first = left_rank <= right_rank
            active = active[pending]
            left = (left + left_first)[pending]
            right = (right + ~left_first)[pending]
        return weights[to_numpy(encoded.indices)]


class Transducer:
    """A compiled model. ``separable[a, b]`` means every path has a token boundary between bytes ``a`` and ``b``."""

    def __init__(self, model: PieceModel):
        self._succession = BpeAdjacency(model) if model.merges_pairs else None
        kinds = np.array([piece.kind for piece in model.pieces])
        is_usable = (
            self._succession.buildable
            if self._succession
            else kinds == PieceType.NORMAL
        )
        texts = {
            int(piece_id): model.pieces[piece_id].text
            for piece_id in np.flatnonzero(is_usable)
        }
        self._compile_lexicon(texts)

        self._fallback = int(np.argmax(kinds == PieceType.UNKNOWN))
        self._weights = np.array(
            [1.0 if model.merges_pairs else -piece.score for piece in model.pieces]
        )
        self._weights[self._fallback] = (
            self._weights[kinds == PieceType.NORMAL].max() + _FALLBACK_PENALTY
        )
        byte_pieces = {
            piece.text: piece_id
            for piece_id, piece in enumerate(model.pieces)
            if piece.kind == PieceType.BYTE
        }
        self._byte_ids = np.array(
            [byte_pieces[f"<0x{byte:02X}>"] for byte in range(256)]
        )

        self.separable = np.tile(_UTF8_WIDTHS > 0, (256, 1))
        for left_char, right_char in {
            pair for text in texts.values() for pair in pairwise(text)
        }:
            for left in _get_source_variants(left_char):
                self.separable[
                    left[-1], [right[0] for right in _get_source_variants(right_char)]
                ] = False

    def _compile_lexicon(self, texts: dict[int, str]) -> None:
        """Build a byte-level trie of the pieces. ``_targets`` stores each state's arcs, offset by its lowest byte."""
        arcs: list[dict[int, int]] = [{}, {}]

        def insert_bytes(state: int, char_bytes: bytes) -> int:
            for byte in char_bytes:
                if byte not in arcs[state]:
                    arcs[state][byte] = len(arcs)
                    arcs.append({})
                state = arcs[state][byte]
            return state

        accepting = {}
        for piece_id, text in texts.items():
            state = _ROOT
            for character in text:
                source, state = state, insert_bytes(state, character.encode())
                if character == SPACE_MARKER:
                    arcs[source][ord(" ")] = state
            accepting[state] = piece_id

        spans = [
            range(min(outgoing, default=0), max(outgoing, default=-1) + 1)
            for outgoing in arcs
        ]
        targets = (
            outgoing.get(byte, _DEAD)
            for outgoing, span in zip(arcs, spans, strict=True)
            for byte in span
        )
        self._targets = np.array([*targets, _DEAD], np.int32)
        self._lowest = np.array([span.start for span in spans], np.int16)
        self._counts = np.array([len(span) for span in spans], np.uint16)
        self._rows = prefix_sums(self._counts).astype(np.int32)
        self._emitted = np.array(
            [accepting.get(state, -1) for state in range(len(arcs))], np.int32
        )

    def shortest_paths(self, inputs: pa.Array) -> pa.ListArray:
        """Return the piece ids along the shortest path of each input.

        A composed state is an input position and the piece ending there. Only one piece per position can lie on a
        shortest path, so a single piece, length and distance are stored per position, indexed by the piece's last byte.
        """
        data, offsets = to_utf8_buffers(inputs)
        pieces = np.zeros(len(data), np.int32)
        lengths = np.zeros(len(data), np.int32)
        starts = offsets[:-1].astype(np.int64)
        ends = offsets[1:].astype(np.int64)
        is_short = ends - starts <= _LOCKSTEP_BYTES
        self._relax_together(data, starts[is_short], ends[is_short], pieces, lengths)
        for start, end in zip(starts[~is_short], ends[~is_short], strict=True):
            pieces[start:end], lengths[start:end] = self._relax_alone(data[start:end])

        ids = np.full(len(data), -1, np.int32)
        while (active := ends > starts).any():
            starts, last = starts[active], ends[active] - 1
            ids[last] = pieces[last]
            fallback_ends = last[pieces[last] == self._fallback]
            for lookback in range(_UTF8_WIDTHS.max()):
                positions = fallback_ends[lengths[fallback_ends] > lookback] - lookback
                ids[positions] = self._byte_ids[data[positions]]
            ends = last + 1 - lengths[last]
        return to_list_array(prefix_sums(ids >= 0)[offsets], ids[ids >= 0])

    def _arcs(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> list[np.ndarray]:
        """Return the first offset, last offset and piece id of every arc from ``starts`` that stays within ``ends``."""
        starts, ends = (
            starts[_UTF8_WIDTHS[data[starts]] > 0],
            ends[_UTF8_WIDTHS[data[starts]] > 0],
        )
        arcs = [
            (
                starts,
                starts + _UTF8_WIDTHS[data[starts]] - 1,
                np.full(len(starts), self._fallback, np.int32),
            )
        ]
        states = np.full(len(starts), _ROOT)
        positions = starts
        while len(starts):
            offsets = (data[positions] - self._lowest[states]).astype(np.uint16)
            states = self._targets[
                np.where(
                    offsets < self._counts[states], self._rows[states] + offsets, -1
                )
            ]
            emitted = self._emitted[states]
            accepted = np.flatnonzero(emitted >= 0)
            arcs.append((starts[accepted], positions[accepted], emitted[accepted]))
            active = np.flatnonzero((states != _DEAD) & (positions + 1 < ends))
            starts = starts[active]
            ends = ends[active]
            positions = positions[active] + 1
            states = states[active].astype(np.int64)
        return list(map(np.concatenate, zip(*arcs)))

    def _relax_together(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        pieces: np.ndarray,
        lengths: np.ndarray,
    ) -> None:
        distances = np.full(len(data), np.inf)
        for step in range((ends - starts).max(initial=0)):
            starts, ends = starts[starts + step < ends], ends[starts + step < ends]
            first, last, piece = self._arcs(data, starts + step, ends)
            cost = self._weights[piece]
            if step:
                cost += distances[first - 1]
                if self._succession:
                    cost += self._succession.weights(pieces[first - 1], piece)
            improved = np.flatnonzero(cost < distances[last])
            last = last[improved]
            distances[last], pieces[last], lengths[last] = (
                cost[improved],
                piece[improved],
                last + 1 - first[improved],
            )

    def _relax_alone(self, data: np.ndarray) -> tuple[list[int], list[int]]:
        @cache
        def get_transition_weight(prev_id: int, next_id: int) -> float:
            penalty = (
                self._succession.weights(np.array([prev_id]), np.array([next_id]))[0]
                if self._succession
                else 0
            )
            return float(self._weights[next_id] + penalty)

        size = len(data)
        distances = [0.0] + [np.inf] * size
        pieces = [self._fallback] * (size + 1)
        lengths = [0] * (size + 1)
        for start in range(0, size, 2**14):
            positions = np.arange(start, min(start + 2**14, size))
            arcs = np.column_stack(
                self._arcs(data, positions, np.full(len(positions), size))
            )
            for first, last, piece in arcs[
                np.argsort(arcs[:, 0], kind="stable")
            ].tolist():
                cost = distances[first] + get_transition_weight(pieces[first], piece)
                if cost < distances[last + 1]:
                    distances[last + 1], pieces[last + 1], lengths[last + 1] = (
                        cost,
                        piece,
                        last + 1 - first,
                    )
        return pieces[1:], lengths[1:]


def _get_source_variants(character: str) -> list[bytes]:
    """Return the input byte sequences that normalise to ``character``."""
    return (
        [character.encode(), b" "]
        if character == SPACE_MARKER
        else [character.encode()]
    )
