"""License text detection by diagonal voting, as in sequence search (Pearson and Lipman, PNAS 1988).

Word n-grams are joined to an index of template n-grams. Each hit votes for a diagonal: its position in the document
minus its offset in the template. An exact match puts all its votes on one diagonal, while insertions and deletions
shift subsequent votes to a nearby one. Bands of nearby diagonals are then verified by word-level alignment.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Sequence
from difflib import SequenceMatcher
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feira.llm.corpus import read_table
from feira.llm.license_templates import NOTICES, PHRASES, LicenseTemplate
from feira.operators.sizing import materialize_unless_small
from feira.sources.scratch import create_literal_df, materialize

# A word is a sequence of digits, letters and non-ASCII characters. Assumes ASCII letters are already lowercased.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

NGRAM_SIZE = 3

# Number of words stored with each hit, counted from its start, so that verification need not reread the documents.
CONTEXT_WORDS = 8

# Shorter templates must match exactly, since any edit could refer to a different license.
MIN_FUZZY_MATCH_WORDS = 12

# The template index is broadcast if it has at most this many n-grams.
MAX_BROADCAST_GRAMS = 1_000_000


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses mentioned in each row of the ``documents`` table."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def scan_licenses(
    docs: DataFrame,
    phrases: Sequence[LicenseTemplate] = PHRASES,
    notices: Sequence[LicenseTemplate] = NOTICES,
    min_score: float = 0.75,
) -> DataFrame:
    """Summarize :func:`license_spans` for each row of ``docs`` (doc_id, text).

    ``n_base`` counts the occurrences of ``phrases``; ``first_word`` and ``last_word`` are the start positions of the
    first and last occurrence, or null. ``base_labels`` lists their labels, and ``labels`` also includes those of
    matched ``notices``. ``score`` is the highest span score, or 0. Null text is treated as empty, and texts are never
    truncated. Each input row yields one output row, even if its id is null or duplicated. Other columns are ignored,
    and empty input yields empty output.
    """
    word_counts, spans = _scan(docs, [*phrases, *notices], min_score)
    is_phrase = F.col("template") < len(phrases)
    match_summary = spans.groupBy("row").agg(
        F.count_if(is_phrase).alias("n_base"),
        F.min(F.when(is_phrase, F.col("start_word"))).alias("first_word"),
        F.max(F.when(is_phrase, F.col("start_word"))).alias("last_word"),
        F.collect_set(F.when(is_phrase, F.col("label"))).alias("base_labels"),
        F.collect_set("label").alias("labels"),
        F.max("score").alias("score"),
    )
    return word_counts.join(
        materialize_unless_small(match_summary), "row", "left"
    ).select(
        "doc_id",
        "n_words",
        F.coalesce("n_base", F.lit(0)).alias("n_base"),
        "first_word",
        "last_word",
        *(
            F.concat_ws(",", F.sort_array(col_name)).alias(col_name)
            for col_name in ("base_labels", "labels")
        ),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )


def license_spans(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = (*PHRASES, *NOTICES),
    min_score: float = 0.75,
) -> DataFrame:
    """Return one row per template match: doc_id, ``label``, ``start_word`` (zero-based), ``end_word`` and ``score``.

    Matching ignores case and punctuation. The score is the number of words aligned between the span and the template,
    divided by the length of the longer of the two.
    """
    return _scan(docs, templates, min_score)[1].select(
        "doc_id", "label", "start_word", "end_word", "score"
    )


def _scan(
    docs: DataFrame, templates: Sequence[LicenseTemplate], min_score: float
) -> tuple[DataFrame, DataFrame]:
    """Return the per-document word counts and the verified spans, both keyed by a generated row id."""
    template_words = [
        re.findall(WORD_PATTERN, template.text.encode().lower().decode())
        for template in templates
    ]
    if not template_words or not all(template_words):
        raise ValueError("give at least one template, and words in each")
    hits = materialize(_find_ngram_hits(docs, template_words))

    template_length = _lookup_by_template([len(words) for words in template_words])
    exact_only = template_length < MIN_FUZZY_MATCH_WORDS
    num_ngrams = F.greatest(template_length - NGRAM_SIZE + 1, F.lit(1))
    max_gap = _lookup_by_template(
        [_max_diagonal_gap(len(words), min_score) for words in template_words]
    )
    votes = hits.where("template IS NOT NULL").withColumn(
        "diagonal", F.col("place") - F.col("offset")
    )
    diagonals = votes.repartition("row").groupBy(
        "row", "doc_id", "template", "diagonal"
    )
    diagonals = diagonals.agg(
        F.collect_list(F.struct("place", "offset", "context")).alias("hits")
    )
    window = Window.partitionBy("row", "template").orderBy("diagonal")
    is_new_band = F.col("diagonal") - F.lag("diagonal").over(window) > F.when(
        exact_only, 0
    ).otherwise(max_gap)
    bands = (
        diagonals.where(~exact_only | (F.size("hits") == num_ngrams))
        .withColumn("apart", is_new_band)
        .withColumn("band", F.count_if("apart").over(window))
        .groupBy("row", "doc_id", "template", "band")
        .agg(F.flatten(F.collect_list("hits")).alias("hits"))
        # An edited word removes at most one vote per n-gram that contains it.
        .where(
            F.size("hits")
            >= num_ngrams - NGRAM_SIZE * (1 - min_score) * template_length
        )
    )

    def verify_bands(template_ids: pa.Array, bands: pa.Array) -> pa.Array:
        pairs = zip(template_ids.to_pylist(), bands, strict=True)
        spans = [
            _find_spans(
                band.as_py(), template_words[i], templates[i].required, min_score
            )
            for i, band in pairs
        ]
        span_type = pa.struct(
            {"start_word": pa.int64(), "end_word": pa.int64(), "score": pa.float64()}
        )
        return pa.array(spans, pa.list_(span_type))

    verify_udf = F.arrow_udf(
        verify_bands, "array<struct<start_word bigint, end_word bigint, score double>>"
    )
    label = _lookup_by_template([template.label for template in templates]).alias(
        "label"
    )
    spans = bands.withColumn(
        "spans", verify_udf.asNondeterministic()("template", "hits")
    )
    spans = spans.withColumn("span", F.explode("spans")).select(
        "row", "doc_id", "template", label, "span.*"
    )
    return hits.where("place < 0").select("row", "doc_id", "n_words"), spans


def _max_diagonal_gap(template_length: int, min_score: float) -> float:
    """Return the maximum gap between diagonals in a band. More insertions or deletions would score too low."""
    return (
        float(math.ceil(template_length * (1 - min_score) / min_score))
        if min_score > 0
        else math.inf
    )


def _lookup_by_template(values: list) -> Column:
    return F.get(F.lit(values), "template")


def _find_ngram_hits(docs: DataFrame, template_words: list[list[str]]) -> DataFrame:
    """Find each document position (``place``) whose n-gram also occurs in a ``template`` at some ``offset``.

    Each document also emits a sentinel row with ``place`` -1 and a null template, so the texts are scanned only once.
    """
    index_rows = [
        (template_id, offset, tokens[offset : offset + NGRAM_SIZE])
        for template_id, tokens in enumerate(template_words)
        for offset in range(max(len(tokens) - NGRAM_SIZE + 1, 1))
    ]
    index = create_literal_df(
        docs.sparkSession, index_rows, "template int, offset int, run array<string>"
    )
    index = index.select("template", "offset", F.xxhash64("run").alias("gram"))

    lowercased = F.translate(
        F.coalesce("text", F.lit("")), string.ascii_uppercase, string.ascii_lowercase
    )
    words = F.regexp_extract_all(lowercased, F.lit(WORD_PATTERN), 0).alias("words")
    tokenized = docs.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", words
    )
    pos = F.col("place")
    width = F.col("width")
    widths = sorted({len(ngram) for _, _, ngram in index_rows})
    start = F.when(width == widths[0], -1).otherwise(0)
    positions = tokenized.withColumn("width", F.explode(F.lit(widths)))
    positions = positions.withColumn(
        "place",
        F.explode(F.sequence(start, F.greatest(F.size("words") - width, start))),
    )
    hashes = [
        F.when(
            width == size,
            F.xxhash64(*(F.get("words", pos + step) for step in range(size))),
        )
        for size in widths
    ]
    ngrams = positions.withColumn(
        "gram", F.when(pos.between(0, F.size("words") - width), F.coalesce(*hashes))
    )
    derived_columns = {
        "n_words": F.size("words").cast("bigint"),
        "context": F.when(pos >= 0, F.slice("words", pos + 1, CONTEXT_WORDS)),
    }
    is_hit_or_sentinel = F.col("template").isNotNull() | (pos < 0)
    if len(index_rows) <= MAX_BROADCAST_GRAMS:
        hits = (
            ngrams.join(F.broadcast(index), "gram", "left")
            .where(is_hit_or_sentinel)
            .withColumns(derived_columns)
        )
    else:
        hits = (
            ngrams.withColumns(derived_columns)
            .join(index, "gram", "left")
            .where(is_hit_or_sentinel)
        )
    return hits.select("row", "doc_id", "template", "place", "offset", *derived_columns)


def _find_spans(
    band: list[dict],
    template_words: list[str],
    required: Sequence[str],
    min_score: float,
) -> list[tuple[int, int, float]]:
    """Find the template matches in a band, which may contain several matches as well as spurious hits.

    Hits that fail verification are split at the largest diagonal gap. Hits before and after a match are rechecked.
    """
    spans, stack = [], [band]
    while stack:
        hits = stack.pop()
        start, end, score = _verify_alignment(hits, template_words, required)
        diagonals = sorted({hit["place"] - hit["offset"] for hit in hits})
        if score >= min_score:
            spans.append((start, end, score))
            before, after = [hit for hit in hits if hit["place"] < start], [
                hit for hit in hits if hit["place"] >= end
            ]
            stack += [part for part in (before, after) if 0 < len(part) < len(hits)]
        elif len(diagonals) > 1:
            split, _ = max(pairwise(diagonals), key=lambda gap: gap[1] - gap[0])
            stack += [
                [hit for hit in hits if (hit["place"] - hit["offset"] > split) == side]
                for side in (False, True)
            ]
    return spans


def _verify_alignment(
    hits: list[dict], template_words: list[str], required: Sequence[str]
) -> tuple[int, int, float]:
    """Align the hits' context words with the template and return the span's start, end and score."""
    words_by_pos = {
        hit["place"] + step: word
        for hit in hits
        for step, word in enumerate(hit["context"])
    }
    start = min(words_by_pos)
    end = max(
        hit["place"] + min(len(template_words) - hit["offset"], CONTEXT_WORDS)
        for hit in hits
    )
    doc_words = [words_by_pos.get(pos) for pos in range(start, end)]
    *blocks, _ = SequenceMatcher(
        None, doc_words, template_words, autojunk=False
    ).get_matching_blocks()
    matched_words = [
        word
        for block in blocks
        for word in template_words[block.b : block.b + block.size]
    ]
    if not matched_words or not set(required) <= set(matched_words):
        return start, end, 0.0
    start, end = start + blocks[0].a, start + blocks[-1].a + blocks[-1].size
    return start, end, len(matched_words) / max(len(template_words), end - start)
