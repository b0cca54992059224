"""Trigram similarity for fuzzy matching that tolerates typos and ignores case, punctuation and word order.

Expressions are defined as SQL strings so that DataFrame code and the SQL routines can share them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feira.functions.text import WORD_CHARACTERS


def trigrams_sql(text_expr: str) -> str:
    padded = f"concat('  ', regexp_replace(lower({text_expr}), r'[^{WORD_CHARACTERS}]+', '  '), ' ')"
    # Use a lookahead to extract overlapping trigrams. Skip those ending in two spaces, which fall between words.
    return f"array_distinct(regexp_extract_all({padded}, '(?=(.(?!  )..)).', 1))"


def jaccard_sql(left: str, right: str) -> str:
    return f"(array_size(array_intersect({left}, {right})) / greatest(array_size(array_union({left}, {right})), 1))"


def trigrams(text_expr: str) -> Column:
    """Return the distinct character trigrams of the text's lowercased words, each padded as ``"  word "``."""
    return F.expr(trigrams_sql(text_expr))


def jaccard(left: str, right: str) -> Column:
    """Return the Jaccard similarity (intersection over union) of two arrays, or 0 if both are empty."""
    return F.expr(jaccard_sql(left, right))


def trigram_similarity(left: str, right: str) -> Column:
    """Return a similarity score from 0 (no shared trigrams) to 1 (same words), or null if either input is null."""
    return jaccard(trigrams_sql(left), trigrams_sql(right))
