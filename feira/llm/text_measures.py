"""Count-based text quality metrics, each computed over the full text."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from feira.llm.batches import (
    HASH_MULTIPLIER,
    TokenizedTexts,
    hash_windows,
    map_texts,
    prefix_sums,
    sorted_distinct,
    split_lines,
    split_words,
    to_utf8_buffers,
)

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5

# Each metric counts the words that contain a match for its regex.
WORD_PATTERNS = {
    "n_plain_words": (
        r"^[\p{Ps}\p{Pi}\"'¿¡]?[\pL\pM]+(['’-][\pL\pM]+)*[\p{Pe}\p{Pf}\"']?[.,;:!?…]?[\p{Pe}\p{Pf}\"']?$"
    ),
    "n_short_words": r"^\pL{1,3}\pP?$",
    "n_capital_words": r"^\P{Ll}*\p{Lu}{2}\P{Ll}*$",
    "n_letterless_words": r"^\PL+$",
    "n_emphatic_words": r"[!?]{2}",
    "n_sentence_ends": r"[^.!?][.!?。…][\p{Pe}\p{Pf}\"']?$",
}

MEASURES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_stutters",
    *WORD_PATTERNS,
)


def measure_text(text: Column | str) -> Column:
    """Return a struct of the ``MEASURES``, all 0 for null or empty text. Words are split on ASCII whitespace.

    ``word_chars`` counts the code points in words, and ``n_symbols`` those in ``SYMBOLS``. ``n_lines`` counts
    non-blank lines, and ``n_dup_lines`` those that duplicate an earlier line. ``n_repeat_words`` counts the words
    covered by a repeated 5-gram, and ``n_stutters`` the words identical to the previous word.
    """
    return map_texts(
        _measure_batch, ", ".join(f"{name} bigint" for name in MEASURES), text
    )


def _measure_batch(texts: pa.Array) -> pa.Array:
    words = split_words(texts)
    lines = split_lines(texts)
    text_indices = words.owners
    data, offsets = to_utf8_buffers(texts)
    is_symbol = np.frombuffer(
        data.tobytes().translate(bytes(byte in SYMBOLS for byte in range(256))), bool
    )
    distinct_line_text_indices = sorted_distinct(lines.owners << 32 | lines.ids) >> 32
    is_consecutive_duplicate = (np.diff(words.ids) == 0) & (np.diff(text_indices) == 0)
    counts = {
        "n_words": words.counts,
        "word_chars": words.total(pc.utf8_length(words.vocabulary)),
        "n_symbols": np.diff(np.searchsorted(np.flatnonzero(is_symbol), offsets)),
        "n_lines": lines.counts,
        "n_dup_lines": lines.counts
        - np.bincount(distinct_line_text_indices, minlength=len(texts)),
        "n_repeat_words": np.bincount(
            text_indices[_in_repeated_window(words, text_indices)], minlength=len(texts)
        ),
        "n_stutters": np.bincount(
            text_indices[1:][is_consecutive_duplicate], minlength=len(texts)
        ),
        **{
            name: words.total(pc.match_substring_regex(words.vocabulary, regex))
            for name, regex in WORD_PATTERNS.items()
        },
    }
    return pa.StructArray.from_arrays([counts[name] for name in MEASURES], MEASURES)


def _in_repeated_window(words: TokenizedTexts, text_indices: np.ndarray) -> np.ndarray:
    """For each word, whether it lies in a window that its text has more than once. Windows are told by 64 bits."""
    word_hashes = np.random.default_rng(0).integers(
        2**64, size=len(words.vocabulary), dtype=np.uint64
    )
    window_hashes = hash_windows(word_hashes[words.ids], REPEAT_WINDOW)
    starts = np.flatnonzero(
        text_indices[: len(window_hashes)] == text_indices[REPEAT_WINDOW - 1 :]
    )
    window_hashes = (
        window_hashes[starts] + text_indices[starts].astype(np.uint64) * HASH_MULTIPLIER
    )
    order = np.argsort(window_hashes)
    duplicates = np.flatnonzero(np.diff(window_hashes[order]) == 0)
    is_repeat_start = np.zeros(REPEAT_WINDOW - 1 + len(text_indices), bool)
    is_repeat_start[
        REPEAT_WINDOW - 1 + starts[order[np.concatenate([duplicates, duplicates + 1])]]
    ] = True
    cumulative_starts = prefix_sums(is_repeat_start)
    return cumulative_starts[REPEAT_WINDOW:] > cumulative_starts[:-REPEAT_WINDOW]
