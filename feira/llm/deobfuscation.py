"""Text deobfuscation using a noisy-channel model.

The channel model maps each observed character to its candidate outputs: a letter it resembles, or a deletion if it is
a repeated character or an inserted separator. The candidates form a lattice. Viterbi decoding finds the most likely
path under the channel model and a character-level language model trained on the corpus itself.
"""

from __future__ import annotations

import string
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feira.llm.batches import (
    MemoizedFunction,
    TokenizedTexts,
    to_list_array,
    map_texts,
    prefix_sums,
    iter_slices,
    split_words,
    to_numpy,
    to_utf8_buffers,
    valid_text,
)

# Candidate letters for each leetspeak character.
HOMOGLYPHS = {
    "0": "o",
    "1": "il",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "g",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "i",
    "|": "il",
    "+": "t",
    "*": "aeiou",
}

# Channel cost of each obfuscation type, as a negative natural log probability.
HOMOGLYPH_COST = 2.5
DOUBLING_COST = 7.0
REPETITION_COST = 0.25
SPACING_COST = 1.5

# Model alphabet: the word boundary, a to z, one symbol for all digits, and four buckets for non-ASCII bytes.
_SYMBOL_BITS, _ORDER = 5, 4
_GAP, _DIGIT, _BEYOND_ASCII = 0, 27, 28
_NUM_CONTEXTS = 2 ** (_SYMBOL_BITS * (_ORDER - 1))

# Costs are quantized to multiples of this unit so that paths can be sorted by a single integer key.
_COST_UNIT = 1 / 16

# Long words are decoded in chunks of this many bytes.
_STRETCH = 96

_NOTHING, _SPACE = 0, ord(" ")
_HOMOGLYPH_PUNCTUATION = "".join(
    f"\\{char}" for char in HOMOGLYPHS if not char.isdigit()
)


def _encode_symbol(byte: int) -> int:
    character = chr(byte).lower()
    if byte >= 128:
        return _BEYOND_ASCII + byte % 4
    return _DIGIT if character.isdigit() else string.ascii_lowercase.find(character) + 1


_BYTE_TO_SYMBOL = np.array([_encode_symbol(byte) for byte in range(256)], np.uint8)
_HOMOGLYPH_LOOKUP = np.array(
    [ord(HOMOGLYPHS.get(chr(byte), chr(byte))[0]) for byte in range(256)], np.uint8
)


def fit_character_model(docs: DataFrame) -> np.ndarray:
    """Fit a character 4-gram model on ``docs`` and return each symbol's cost given the previous three in its word.

    Each task pre-aggregates its own counts. There are about a million possible n-grams, regardless of corpus size.
    """

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(_NUM_CONTEXTS << _SYMBOL_BITS, np.int64)
        for batch in batches:
            for (texts,) in iter_slices(batch["text"]):
                totals += np.bincount(_encode_ngrams(texts), minlength=len(totals))
        yield pa.record_batch(
            {"gram": np.flatnonzero(totals), "count": totals[totals > 0]}
        )

    partial_counts = docs.select(valid_text("text").alias("text")).mapInArrow(
        count_ngrams, "gram bigint, count bigint"
    )
    ngrams, totals = (
        partial_counts.groupBy("gram").agg(F.sum("count")).toArrow().columns
    )
    counts = np.zeros(_NUM_CONTEXTS << _SYMBOL_BITS)
    counts[ngrams.to_numpy()] = totals.to_numpy()
    counts[_GAP] = 0
    counts = counts.reshape([2**_SYMBOL_BITS] * _ORDER)
    # The model represents the intended text, so it must not learn digit-to-letter transitions from obfuscated words.
    for axis in range(_ORDER - 1):
        np.moveaxis(counts, (axis, axis + 1), (0, 1))[_DIGIT, _GAP + 1 : _DIGIT] = 0
    costs = np.rint(-np.log(_smooth_witten_bell(counts)).ravel() / _COST_UNIT)
    # Consecutive word boundaries count as one.
    costs[_GAP] = 0
    return costs.astype(np.int16)


def _encode_ngrams(texts: pa.Array) -> np.ndarray:
    """Pack each symbol and its preceding context within the same word into a single integer."""
    data, _ = to_utf8_buffers(pc.binary_join_element_wise(texts, "", " "))
    symbols = np.frombuffer(
        bytes(_ORDER - 1) + data.tobytes().translate(_BYTE_TO_SYMBOL.tobytes()),
        np.uint8,
    )
    ngrams = symbols[_ORDER - 1 :].astype(np.int32)
    in_word = True
    for lag in range(1, _ORDER):
        prev_symbols = symbols[_ORDER - 1 - lag : len(symbols) - lag] * in_word
        ngrams |= prev_symbols.astype(np.int32) << (_SYMBOL_BITS * lag)
        in_word = prev_symbols != _GAP
    return ngrams


def _smooth_witten_bell(counts: np.ndarray) -> np.ndarray:
    """Return probabilities along the last axis, using Witten-Bell interpolation with the lower-order models."""
    lower_order_probs = (
        _smooth_witten_bell(counts.sum(axis=0)) if counts.ndim > 1 else 1 / len(counts)
    )
    num_distinct = np.maximum((counts > 0).sum(axis=-1, keepdims=True), 1)
    return (counts + num_distinct * lower_order_probs) / (
        counts.sum(axis=-1, keepdims=True) + num_distinct
    )


def deobfuscate_text(text: Column | str, character_model: np.ndarray) -> Column:
    """Return the most likely intended text, lowercased and single-spaced. Null becomes an empty string."""
    return map_texts(Deobfuscator(character_model), "string", text)


class Deobfuscator:
    """Deobfuscates batches of texts. Model context resets at word boundaries, so each distinct word is decoded once."""

    def __init__(self, character_model: np.ndarray):
        self._model = character_model
        self._outputs, self._costs = _build_channel_model()
        self._restore = MemoizedFunction(self._restore_words)

    def __call__(self, texts: pa.Array) -> pa.Array:
        words = _join_spaced_letters(split_words(texts))
        restored = self._restore(words.vocabulary)
        words = words.where(to_numpy(pc.not_equal(restored, ""))[words.ids])
        return pc.binary_join(
            to_list_array(words.bounds, restored.take(words.ids)), " "
        )

    def _restore_words(self, words: pa.Array) -> pa.Array:
        has_non_latin1 = pc.match_substring_regex(words, r"[^\x00-\xFF]")
        normalized = [
            unicodedata.normalize("NFKC", word)
            for word in words.filter(has_non_latin1).to_pylist()
        ]
        words = pc.replace_with_mask(
            words, has_non_latin1, pa.array(normalized, pa.string())
        )
        words = pc.ascii_rtrim(pc.utf8_lower(words), ".,")
        data, bounds = to_utf8_buffers(words)
        is_ambiguous = ~to_numpy(pc.utf8_is_alpha(words))
        is_repeat = np.zeros(len(data) + 1, bool)
        is_repeat[1:-1] = data[1:] == data[:-1]
        is_repeat[bounds] = False
        is_ambiguous[
            np.searchsorted(bounds, np.flatnonzero(is_repeat), "right") - 1
        ] = True

        # Only words containing a non-letter or a doubled letter have more than one possible decoding.
        noisy = pc.replace_substring_regex(
            words.filter(is_ambiguous), rf"[^\pL\pM0-9{_HOMOGLYPH_PUNCTUATION}]+", " "
        )
        decoded = self._decode(
            pc.binary_join_element_wise(pc.ascii_trim(noisy, " "), "", " ")
        )
        decoded = pc.ascii_trim(pc.replace_substring_regex(decoded, "  +", " "), " ")
        return pc.replace_with_mask(words, is_ambiguous, decoded)

    def _decode(self, words: pa.Array) -> pa.Array:
        """Decode each word using the best path through its lattice. Every word must end in a space."""
        data, bounds = to_utf8_buffers(words)
        # A character's arcs depend on whether it is single, doubles the previous one, or is part of a longer run.
        # Runs continue across spaces and homoglyphs because obfuscation techniques are often combined.
        columns = data.astype(np.int16)
        non_space_indices = np.flatnonzero(data != _SPACE)
        is_repeat = np.zeros(len(non_space_indices) + 2, np.int16)
        is_repeat[2:-1] = np.diff(_HOMOGLYPH_LOOKUP[data[non_space_indices]]) == 0
        is_repeat[np.searchsorted(non_space_indices, bounds) + 1] = 0
        columns[non_space_indices] += (
            256 * is_repeat[1:-1] * (1 + (is_repeat[:-2] | is_repeat[2:]))
        )
        # Words with no letters are numbers or punctuation rather than obfuscations.
        is_literal = np.repeat(
            ~to_numpy(pc.match_substring_regex(words, r"\pL")), np.diff(bounds)
        )
        is_literal[bounds[1:] - 1] = True
        columns = np.where(is_literal, data + np.int16(3 * 256), columns)

        positions = np.arange(len(data)) - np.repeat(bounds[:-1], np.diff(bounds))
        output = self._viterbi(
            columns, np.append(np.flatnonzero(positions % _STRETCH == 0), len(data))
        )
        offsets = prefix_sums(output != _NOTHING)[bounds].astype(np.int32)
        return pa.StringArray.from_buffers(
            len(words), pa.py_buffer(offsets), pa.py_buffer(output[output != _NOTHING])
        )

    def _viterbi(self, columns: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the lowest-cost path's output byte per column, vectorized over the lattices given by ``bounds``."""
        lattice = np.arange(len(bounds) - 1)
        state = np.zeros_like(lattice)
        cost = np.zeros_like(lattice)
        active = lattice
        steps = []
        while len(active):
            pos = bounds[lattice] + len(steps)
            parent, arc = np.nonzero(self._costs[columns[pos[active]]] >= 0)
            parent = active[parent]
            lattice = lattice[parent]
            pos = pos[parent]
            state = state[parent]
            output = self._outputs[columns[pos], arc]
            ngram = state << _SYMBOL_BITS | _BYTE_TO_SYMBOL[output]
            cost = (
                cost[parent]
                + self._costs[columns[pos], arc]
                + np.where(output == _NOTHING, 0, self._model[ngram])
            )
            state = np.where(
                output == _NOTHING,
                state,
                np.where(output == _SPACE, _GAP, ngram % _NUM_CONTEXTS),
            )

            # Keep only the lowest-cost path per state, or per lattice once its end is reached.
            finished = pos + 1 == bounds[lattice + 1]
            state_key = lattice * _NUM_CONTEXTS + np.where(finished, 0, state)
            order = np.argsort(state_key << 20 | cost, kind="stable")
            best = order[np.diff(state_key[order], prepend=-1) != 0]
            lattice = lattice[best]
            state = state[best]
            cost = cost[best]
            active = np.flatnonzero(~finished[best])
            steps.append(
                (
                    parent[best].astype(np.int32),
                    pos[best],
                    output[best],
                    np.flatnonzero(finished[best]),
                )
            )

        decoded = np.zeros(len(columns), np.uint8)
        paths = np.zeros(0, int)
        for parent, pos, output, finished in reversed(steps):
            paths = np.concatenate([paths, finished])
            decoded[pos[paths]] = output[paths]
            paths = parent[paths]
        return decoded


def _build_channel_model() -> tuple[np.ndarray, np.ndarray]:
    """Build the arc outputs and costs for each byte in four contexts: single, doubled, in a longer run, and literal.

    A negative cost marks an unused arc.
    """
    arcs = []
    for deletion_cost in (None, DOUBLING_COST, REPETITION_COST):
        for byte in range(256):
            is_separator = _BYTE_TO_SYMBOL[byte] == _GAP
            candidates = (
                {_SPACE: 0.0, _NOTHING: SPACING_COST} if is_separator else {byte: 0.0}
            )
            if deletion_cost is not None and byte < 128:
                candidates[_NOTHING] = min(
                    deletion_cost, candidates.get(_NOTHING, deletion_cost)
                )
            if not (is_separator and deletion_cost == REPETITION_COST):
                candidates |= {
                    ord(letter): HOMOGLYPH_COST
                    for letter in HOMOGLYPHS.get(chr(byte), "")
                }
            arcs.append(candidates)
    arcs += [
        {_SPACE if _BYTE_TO_SYMBOL[byte] == _GAP else byte: 0.0} for byte in range(256)
    ]

    shape = len(arcs), max(map(len, arcs))
    outputs = np.zeros(shape, np.uint8)
    costs = np.full(shape, -1, np.int16)
    for column, candidates in enumerate(arcs):
        outputs[column, : len(candidates)] = list(candidates)
        costs[column, : len(candidates)] = [
            round(cost / _COST_UNIT) for cost in candidates.values()
        ]
    return outputs, costs


def _join_spaced_letters(words: TokenizedTexts) -> TokenizedTexts:
    """Merge each run of three or more single-character tokens, keeping the spaces for the decoder to resolve."""
    is_single = to_numpy(
        pc.equal(pc.utf8_length(pc.ascii_trim(words.vocabulary, ".,;:?\"'()")), 1)
    )[words.ids]
    extends_run = np.zeros(len(words.ids) + 2, bool)
    extends_run[1:-2] = is_single[1:] & is_single[:-1]
    extends_run[words.bounds] = False
    extends_run &= np.roll(extends_run, 1) | np.roll(extends_run, -1)
    indices = np.flatnonzero(extends_run[:-2] | extends_run[1:-1])
    starts = np.flatnonzero(~extends_run[indices])
    runs = pc.binary_join(
        to_list_array(
            np.append(starts, len(indices)), words.vocabulary.take(words.ids[indices])
        ),
        " ",
    )
    runs = runs.dictionary_encode()
    ids = words.ids.copy()
    ids[indices[starts]] = len(words.vocabulary) + to_numpy(runs.indices)
    return TokenizedTexts(
        pa.concat_arrays([words.vocabulary, runs.dictionary]), ids, words.bounds
    ).where(~extends_run[:-2])
