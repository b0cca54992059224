"""Word shingle sets and compact sketches used to filter candidate pairs before an exact Jaccard comparison."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column

from feira.llm.batches import (
    hash_strings,
    hash_windows,
    map_texts,
    sorted_distinct,
    split_words,
)

NUM_MINHASHES = 128
MINHASH_BYTES = 2

# Minimum bits per shingle in a parity bitmap. The width is rounded up to a power of two and clamped to these bounds.
_PARITY_BITS = 4
_PARITY_WIDTHS = (2**8, 2**17)

_SHINGLE_BATCH_SIZE = 2048
_WORD_BATCH_SIZE = 2**17

# Each odd multiplier defines a permutation of the 32-bit shingle hashes.
_PERMUTATIONS = np.random.default_rng(0).integers(
    2**32, size=(NUM_MINHASHES, 1), dtype=np.uint32
) | np.uint32(1)

_SKETCH_TYPE = pa.struct(
    {
        "size": pa.int64(),
        "fingerprint": pa.binary(),
        "tokens": pa.binary(),
        "parity": pa.binary(),
    }
)


def compute_sketch(text: Column | str, shingle_size: int) -> Column:
    """Sketch a text's shingle set: ``size``, 128-bit ``fingerprint``, MinHash ``tokens`` and ``parity`` bitmap."""

    def sketch_batch(texts: pa.Array) -> pa.Array:
        shingle_sets = iter_shingle_sets(texts, shingle_size)
        return pa.array(
            [
                (
                    len(s),
                    xxhash.xxh3_128_digest(s),
                    _compute_minhash_signature(s),
                    _build_parity_bitmap(s),
                )
                for s in shingle_sets
            ],
            _SKETCH_TYPE,
        )

    return map_texts(
        sketch_batch,
        "size bigint, fingerprint binary, tokens binary, parity binary",
        text,
    )


def are_similar(
    left_text: Column | str,
    right_text: Column | str,
    shingle_size: int,
    threshold_pct: int,
) -> Column:
    """Check whether the Jaccard similarity of two texts' full shingle sets is at least ``threshold_pct`` percent."""

    def compare_batch(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        texts = pa.concat_arrays([left_texts, right_texts]).dictionary_encode()
        sets = list(iter_shingle_sets(texts.dictionary, shingle_size))
        matches = []
        for left, right in texts.indices.to_numpy().reshape(2, -1).T:
            union_size = len(sorted_distinct(np.concatenate([sets[left], sets[right]])))
            matches.append(
                100 * (len(sets[left]) + len(sets[right]) - union_size)
                >= threshold_pct * union_size
                > 0
            )
        return pa.array(matches, pa.bool_())

    return map_texts(compare_batch, "boolean", left_text, right_text)


def iter_shingle_sets(texts: pa.Array, shingle_size: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct word shingles as 64-bit hashes, after ASCII lowercasing.

    A text with fewer than ``shingle_size`` words yields one shingle of all its words, or none if it has no words.
    """
    words = split_words(pc.ascii_lower(texts))
    word_hashes = hash_strings(words.vocabulary)[words.ids]
    shingle_hashes = hash_windows(word_hashes, shingle_size)
    for start, end in pairwise(words.bounds.tolist()):
        if end - start >= shingle_size:
            yield sorted_distinct(shingle_hashes[start : end - shingle_size + 1])
        else:
            yield hash_windows(word_hashes[start:end], max(end - start, 1))


def _compute_minhash_signature(shingles: np.ndarray) -> bytes:
    """Compute a b-bit MinHash signature: the low bytes of the minimum hash under each permutation."""
    hashes = (shingles >> np.uint64(32)).astype(np.uint32)
    minima = np.full(NUM_MINHASHES, 2**32 - 1, np.uint32)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        np.minimum(
            minima,
            (_PERMUTATIONS * hashes[start : start + _SHINGLE_BATCH_SIZE]).min(axis=1),
            out=minima,
        )
    return minima.astype(f"<u{MINHASH_BYTES}").tobytes()


def _build_parity_bitmap(shingles: np.ndarray) -> bytes:
    """Build an Odd Sketch: one bit per hash bucket, set if its count is odd (Mitzenmacher, Pagh and Pham, WWW 2014)."""
    min_width, max_width = _PARITY_WIDTHS
    width = min(
        max(1 << (_PARITY_BITS * len(shingles)).bit_length(), min_width), max_width
    )
    counts = np.bincount(
        (shingles & np.uint64(width - 1)).view(np.int64), minlength=width
    )
    return np.packbits(counts.astype(np.uint8) & 1).tobytes()


def symmetric_difference_lower_bounds(
    left_bitmaps: Sequence[bytes], right_bitmaps: Sequence[bytes]
) -> np.ndarray:
    """Return a lower bound on the symmetric difference size for every left/right pair of parity bitmaps.

    Shared shingles cancel under XOR. For similar sets, the remaining shingles rarely collide, so the bound is close.
    """
    num_words = min(map(len, [*left_bitmaps, *right_bitmaps])) // 8
    left, right = (
        np.array(
            [
                np.bitwise_xor.reduce(
                    np.frombuffer(bitmap, np.uint64).reshape(-1, num_words)
                )
                for bitmap in bitmaps
            ]
        )
        for bitmaps in (left_bitmaps, right_bitmaps)
    )
    batch_size = max(_WORD_BATCH_SIZE // right.size, 1)
    xor_batches = (
        left[start : start + batch_size, None] ^ right
        for start in range(0, len(left), batch_size)
    )
    return np.concatenate(
        [np.bitwise_count(batch).sum(axis=2, dtype=np.int64) for batch in xor_batches]
    )
