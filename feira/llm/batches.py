"""Vectorized text processing within a task, using size-bounded slices and avoiding a Python object per word."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

SLICE_BYTES = 4 * 2**20
MEMO_BYTES = 32 * 2**20

# Fibonacci hashing constant (2**64 divided by the golden ratio): odd, with well-mixed bits.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def valid_text(text: Column | str) -> Column:
    """Sanitize text for UDF input, replacing null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def map_texts(
    step: Callable[..., pa.Array], result_type: str, *text_columns: Column | str
) -> Column:
    """Apply ``step`` as an Arrow UDF. It receives a slice of each text column and must return one value per row."""

    def process_batch(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays([step(*slices) for slices in iter_slices(*columns)])

    return F.arrow_udf(process_batch, result_type)(*map(valid_text, text_columns))


def iter_slices(*columns: pa.Array) -> Iterator[list[pa.Array]]:
    """Yield row-aligned slices of the text columns totalling about ``SLICE_BYTES``. Longer texts are never split."""
    end_offsets = np.cumsum(
        sum(to_numpy(pc.binary_length(texts)).astype(np.int64) for texts in columns)
    )
    for start, end in pairwise(
        [0, *np.flatnonzero(np.diff(end_offsets // SLICE_BYTES)) + 1, len(end_offsets)]
    ):
        yield [texts[start:end].cast(pa.string()) for texts in columns]


def to_numpy(values: pa.Array) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False)


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and the offsets that delimit each text."""
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32, len(texts) + 1, 4 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Return the cumulative sums of ``values`` with a leading zero."""
    totals = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=totals[1:])
    return totals


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across processes."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, to_numpy(strings.cast(pa.binary()))),
        np.uint64,
        len(strings),
    )


def hash_windows(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window of ``window_size`` consecutive hashes."""
    num_windows = max(len(hashes) - window_size + 1, 0)
    window_hashes = np.zeros(num_windows, np.uint64)
    for offset in range(window_size):
        window_hashes ^= window_hashes >> np.uint64(32)
        window_hashes *= HASH_MULTIPLIER
        window_hashes += hashes[offset : offset + num_windows]
    return window_hashes


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded tokens, such as words. Text ``i`` is ``vocabulary[ids[bounds[i] : bounds[i + 1]]]``."""

    vocabulary: pa.Array
    ids: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each token belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def total(self, vocab_values: pa.Array) -> np.ndarray:
        """Sum ``vocab_values`` (one integer or boolean per vocabulary entry) over the tokens of each text."""
        return np.diff(prefix_sums(to_numpy(vocab_values)[self.ids])[self.bounds])

    def where(self, mask: np.ndarray) -> TokenizedTexts:
        return TokenizedTexts(
            self.vocabulary, self.ids[mask], prefix_sums(mask)[self.bounds]
        )

    def expand(self, vocab_lists: pa.ListArray) -> pa.ListArray:
        """Map each token to its vocabulary entry's list and flatten the results into one list per text."""
        token_lists = vocab_lists.take(self.ids)
        return to_list_array(
            to_numpy(token_lists.offsets)[self.bounds], token_lists.values
        )


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace, dropping empty tokens."""
    words = _dictionary_encode(pc.ascii_split_whitespace(texts))
    empty_id = pc.index(words.vocabulary, "").as_py()
    return words if empty_id < 0 else words.where(words.ids != empty_id)


def split_lines(texts: pa.Array) -> TokenizedTexts:
    """Split texts into lines, dropping blank ones."""
    lines = _dictionary_encode(pc.split_pattern(texts, "\n"))
    return lines.where(
        to_numpy(pc.match_substring_regex(lines.vocabulary, r"[^\x20\x09-\x0D]"))[
            lines.ids
        ]
    )


def split_between(texts: pa.Array, separable: np.ndarray) -> TokenizedTexts:
    """Split texts wherever ``separable[byte, next_byte]`` is true. No bytes are dropped."""
    data, text_offsets = to_utf8_buffers(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = separable.ravel()[(data[:-1].astype(np.uint16) << 8) | data[1:]]
    is_boundary[text_offsets] = True
    token_offsets = np.flatnonzero(is_boundary).astype(np.int32)
    encoded = pa.StringArray.from_buffers(
        len(token_offsets) - 1, pa.py_buffer(token_offsets), pa.py_buffer(data)
    ).dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary,
        to_numpy(encoded.indices),
        np.searchsorted(token_offsets, text_offsets),
    )


def _dictionary_encode(tokens: pa.ListArray) -> TokenizedTexts:
    encoded = tokens.flatten().dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary,
        to_numpy(encoded.indices),
        prefix_sums(to_numpy(tokens.value_lengths())),
    )


class MemoizedFunction:
    """Memoizes a vectorized function of distinct strings, since words recur. Caches up to about ``MEMO_BYTES``."""

    def __init__(self, compute: Callable[[pa.Array], pa.Array]):
        self._compute = compute
        self._keys = pa.array([], pa.string())
        self._values: list[pa.Array] = []

    def __call__(self, keys: pa.Array) -> pa.Array:
        indices = to_numpy(pc.index_in(keys, self._keys).fill_null(-1)).copy()
        missing_keys = keys.filter(indices < 0)
        indices[indices < 0] = len(self._keys) + np.arange(len(missing_keys))
        values = pa.concat_arrays([*self._values, self._compute(missing_keys)])
        if self._keys.nbytes + missing_keys.nbytes + values.nbytes <= MEMO_BYTES:
            self._keys, self._values = pa.concat_arrays([self._keys, missing_keys]), [
                values
            ]
        return values.take(indices)
