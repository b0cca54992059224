"""Text normalization and tokenization."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a sequence of Unicode letters or digits. Underscores and combining marks act as delimiters.
WORD_CHARACTERS = r"\p{L}\p{Nd}"

# Portuguese accented letters and their ASCII equivalents, for accent-insensitive search.
ACCENTED_CHARS = "áàâãéêíóôõúüç"
UNACCENTED_CHARS = "aaaaeeiooouuc"

KEY_LENGTH = 32


def empty_to_null(text_col: str) -> Column:
    """Convert empty strings to null. Whitespace-only strings are preserved."""
    return F.when(F.col(text_col) != "", F.col(text_col))


def truncate_text(text_col: str, max_length: int) -> Column:
    """Truncate to ``max_length`` characters, converting empty strings to null."""
    return F.substring(empty_to_null(text_col), 1, max_length)


def normalize_hex_key(key_col: str) -> Column:
    """Normalize an id to 32 lowercase characters by removing dashes, then truncating or right-padding with zeros."""
    return F.lower(
        F.rpad(F.translate(empty_to_null(key_col), "-", ""), KEY_LENGTH, "0")
    )


def stable_uuid(entity_type: str, source_id_col: str) -> Column:
    """Generate a deterministic version 8 UUID from the SHA-256 hash of the entity type and source id."""
    digest = F.sha2(F.concat(F.lit(f"{entity_type}:"), source_id_col), 256)
    # Each UUID group is (prefix, digest position, length). The prefixes supply the version and variant digits.
    groups = (("", 1, 8), ("-", 9, 4), ("-8", 14, 3), ("-a", 18, 3), ("-", 21, 12))
    return F.concat(
        *(
            part
            for prefix, *span in groups
            for part in (F.lit(prefix), digest.substr(*span))
        )
    )


def strip_accents(text_col: Column | str) -> Column:
    return F.translate(text_col, ACCENTED_CHARS, UNACCENTED_CHARS)


def words(text_col: Column | str) -> Column:
    """Tokenize text into lowercase words, preserving order. Null input yields an empty array."""
    return F.regexp_extract_all(
        F.lower(F.coalesce(text_col, F.lit(""))), F.lit(f"[{WORD_CHARACTERS}]+"), 0
    )


def unaccented_words(text_col: Column | str) -> Column:
    """Tokenize like :func:`words`, with accents stripped."""
    return words(strip_accents(F.lower(text_col)))
