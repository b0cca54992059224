"""Exact trigram similarity joins on names.

Prefix filtering sorts each name's trigrams from rare to common. Sufficiently similar names must share one of their first
few, so only those are join keys, and the most common trigrams generate no candidates (Xiao et al., WWW 2008). A bitmap
filter then prunes nearly all candidate pairs (Sandes et al., Information Systems 2020).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feira.functions.trigrams import trigrams
from feira.operators.groups import union_all
from feira.operators.sizing import (
    estimate_compute_heavy_tasks,
    materialize_unless_small,
)
from feira.sources.scratch import materialize

# Names that share a trigram are split into blocks of about this size, to spread the comparisons across tasks.
BLOCK_NAMES = 2_000

# Length of a name's bitmap, in 64-bit words.
BITMAP_WORDS = 4

# Tolerance that stops floating-point error from pushing an integer bound past its exact value.
_EPSILON = 1e-9

# Packs three 21-bit code points into one bigint, which is faster to compare than a string.
_PACKED_TRIGRAM = "ascii(gram) * 4398046511104L + ascii(substr(gram, 2)) * 2097152L + ascii(substr(gram, 3))"


def similarity_join(
    left: DataFrame, left_name: str, right: DataFrame, right_name: str, threshold: float
) -> DataFrame:
    """Return every pair of a left and a right row whose names meet ``threshold``, with its ``similarity``.

    Names must be unique within each side, and the sides must have no column name in common.
    """
    sides = [_explode_trigrams(left, left_name), _explode_trigrams(right, right_name)]
    gram_counts = _count_trigrams(*sides)
    pairs = _match_candidates(
        *(_build_prefix_index(grams, gram_counts, threshold) for grams in sides),
        threshold,
    )
    return pairs.select("left.*", "right.*", "similarity")


def find_similar_pairs(df: DataFrame, name: str, threshold: float) -> DataFrame:
    """Return each pair of distinct names with a similarity of at least ``threshold`` once, as ``left`` and ``right``."""
    grams = _explode_trigrams(df.select(name), name)
    prefixes = _build_prefix_index(grams, _count_trigrams(grams), threshold)
    # To match a name that is at least as long, a name must share more of its trigrams, so a shorter prefix suffices.
    short_prefixes = prefixes.where(
        F.size("rest") >= F.col("length") * (2 * threshold / (1 + threshold)) - _EPSILON
    )
    pairs = _match_candidates(
        short_prefixes,
        prefixes,
        threshold,
        "l.length < r.length OR (l.length = r.length AND l.entry < r.entry)",
    )
    return pairs.select(
        F.col("left")[name].alias("left"), F.col("right")[name].alias("right")
    )


def _explode_trigrams(df: DataFrame, name: str) -> DataFrame:
    """Explode each name into one row per trigram (``gram``), keeping the input row in the ``entry`` struct."""
    df = materialize_unless_small(df)
    entries = df.select(F.struct("*").alias("entry")).repartition(
        estimate_compute_heavy_tasks(df), "entry"
    )
    return entries.withColumn("gram", F.explode(trigrams(f"entry.{name}"))).withColumn(
        "gram", F.expr(_PACKED_TRIGRAM)
    )


def _count_trigrams(*sides: DataFrame) -> DataFrame:
    return materialize(
        union_all(side.select("gram") for side in sides).groupBy("gram").count()
    )


def _build_prefix_index(
    grams: DataFrame, gram_counts: DataFrame, threshold: float
) -> DataFrame:
    """Return one row per name and prefix ``gram``, with the name's trigrams split there into ``rarer`` and ``rest``.

    Each trigram flips one bit of the name's bitmap, so the Hamming distance between two bitmaps is a lower bound
    on the number of trigrams in which the names differ.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    bitmap = (
        F.expr(
            f"bit_xor(if(bit DIV 64 = {word}, shiftleft(1L, bit % 64), 0)) AS bits{word}"
        )
        for word in range(BITMAP_WORDS)
    )
    return (
        grams.join(gram_counts, "gram")
        .withColumn("bit", F.pmod(F.hash("gram"), F.lit(64 * BITMAP_WORDS)))
        .groupBy("entry")
        .agg(
            F.sort_array(F.collect_list(F.struct("count", "gram"))).alias("ranked"),
            *bitmap,
        )
        .selectExpr("*", "ranked.gram AS grams", "size(ranked) AS length")
        .selectExpr("*", "posexplode(ranked) AS (skipped, next)")
        .where(
            F.col("length") - F.col("skipped") >= F.col("length") * threshold - _EPSILON
        )
        .selectExpr(
            "* EXCEPT (ranked, grams, skipped, next)",
            "next.gram",
            "slice(grams, 1, skipped) AS rarer",
            "slice(grams, skipped + 1, length) AS rest",
            f"CAST(ceil(next.count / {BLOCK_NAMES}) AS int) AS blocks",
        )
    )


def _match_candidates(
    left: DataFrame, right: DataFrame, threshold: float, extra_condition: str = "true"
) -> DataFrame:
    """Join names that share a prefix trigram, applying the filters from cheapest to most expensive."""
    num_partitions = estimate_compute_heavy_tasks(left)
    left = left.selectExpr("*", "pmod(hash(entry), blocks) AS block").repartition(
        num_partitions, "gram", "block"
    )
    right = right.selectExpr(
        "*", "explode(sequence(0, blocks - 1)) AS block"
    ).repartition(num_partitions, "gram", "block")

    min_overlap = (
        f"((l.length + r.length) * {threshold / (1 + threshold)!r}D - {_EPSILON}D)"
    )
    hamming_distance = " + ".join(
        f"bit_count(l.bits{word} ^ r.bits{word})" for word in range(BITMAP_WORDS)
    )
    overlap = "size(array_intersect(l.rest, r.rest))"
    join_conditions = (
        "l.gram = r.gram AND l.block = r.block",
        f"{hamming_distance} <= l.length + r.length - 2 * {min_overlap}",
        f"least(size(l.rest), size(r.rest)) >= {min_overlap}",
        f"({extra_condition})",
        # Match a pair only on its rarest shared trigram to avoid duplicates.
        "NOT arrays_overlap(l.rarer, r.rarer)",
        f"{overlap} >= {min_overlap}",
    )
    pairs = left.alias("l").join(
        right.alias("r").hint("merge"), F.expr(" AND ".join(join_conditions))
    )
    similarity = f"{overlap} / (l.length + r.length - {overlap})"
    return pairs.selectExpr("l.entry", "r.entry", similarity).toDF(
        "left", "right", "similarity"
    )
