"""Toxicity scoring, applied after normalising the obfuscated spellings used to evade filters.

The classifier is a noisy-OR model: each deobfuscated word is a cue (feature) that independently makes a text toxic with
some probability. An insult therefore has the same weight at any text length, and words that merely co-occur with
insults are explained away.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feira.llm.batches import (
    TokenizedTexts,
    to_list_array,
    map_texts,
    sorted_distinct,
    to_numpy,
)
from feira.llm.corpus import read_table, shuffle_cleanup
from feira.llm.deobfuscation import Deobfuscator, fit_character_model
from feira.sources.scratch import materialize_with_metrics

FOLDS = 5

# Minimum toxic examples per cue. A cue is then pruned unless the expected number it explains exceeds the discount.
_MIN_CUE_EXAMPLES = 2
_DISCOUNT = 0.75

# Down-weights the other cues in a text during training. Insults tend to co-occur,
# and at full weight a few of them would explain away all the rest.
_COMPETITION_FACTOR = 0.2

_EM_ITERATIONS = 300


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier: character model, per-cue toxicity probabilities and the base rate for texts without cues."""

    character_model: np.ndarray
    cues: dict[str, float]
    base_rate: float

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is toxic. Null or empty text gets the base rate."""
        deobfuscate = Deobfuscator(self.character_model)
        cues = pa.array(self.cues.keys(), pa.string())
        log_nontoxic = np.log1p(-np.array(list(self.cues.values())))
        log_base = np.log1p(-self.base_rate)

        def score_batch(texts: pa.Array) -> pa.Array:
            matches = _extract_cues(deobfuscate(texts), cues)
            return pa.array(
                -np.expm1(
                    log_base
                    + np.bincount(matches.owners, log_nontoxic[matches.ids], len(texts))
                )
            )

        return map_texts(score_batch, "double", text)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the ``labels`` outside the holdout set and score every row of ``documents``."""
    docs_df = read_table(spark, data_dir, "documents")
    return score_toxicity(
        docs_df, fit_toxicity(docs_df, read_table(spark, data_dir, "labels"))
    )


def score_toxicity(
    docs_df: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return doc_id, ``held_out``, ``score`` and ``predicted`` (1 or 0) for each row of ``docs_df`` (doc_id, text).

    The score depends only on the text, which is never truncated. Every row is scored, even with a null or duplicate id.
    Other columns are ignored, and empty input produces empty output.
    """
    scored_df = docs_df.select(
        "doc_id", is_held_out().alias("held_out"), model.score("text").alias("score")
    )
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic_documents(
    docs_df: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows whose text scores below ``threshold``, preserving all columns."""
    return docs_df.where(model.score("text") < threshold)


def is_held_out() -> Column:
    """Check whether a row's id hashes into the 20% holdout set used for evaluation. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS).eqNullSafe(
        0
    )


def fit_toxicity(
    docs_df: DataFrame,
    labels_df: DataFrame,
    max_examples: int = 50_000,
    max_cues: int = 200_000,
) -> ToxicityModel:
    """Fit the character model on all documents, and the cue weights on those in ``labels_df`` (doc_id, toxic).

    Held-out and null labels are ignored; an id with conflicting labels counts as toxic. Training uses a deterministic
    sample of at most ``max_examples`` ids and the ``max_cues`` most frequent cues in its toxic texts. Without toxic
    examples, every text gets the same low score.
    """
    character_model = fit_character_model(docs_df)
    train_df = (
        labels_df.select("doc_id", F.col("toxic").cast("boolean"))
        .dropna()
        .where(~is_held_out())
    )
    sample_df = (
        train_df.groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
    )
    examples_df = docs_df.select("doc_id", "text").join(
        F.broadcast(sample_df.limit(max_examples)), "doc_id"
    )
    deobfuscate = Deobfuscator(character_model)

    def extract_all_cues(texts: pa.Array) -> pa.Array:
        matches = _extract_cues(deobfuscate(texts))
        return to_list_array(matches.bounds, matches.vocabulary.take(matches.ids))

    def encode_candidate_cues(texts: pa.Array) -> pa.Array:
        matches = _extract_cues(deobfuscate(texts), candidates)
        return to_list_array(matches.bounds, matches.ids.astype(np.int32))

    with shuffle_cleanup(docs_df.sparkSession):
        words = map_texts(extract_all_cues, "array<string>", "text")
        toxic_cues_df = examples_df.where("toxic").select(
            F.explode_outer(words).alias("cue")
        )
        frequent_df = (
            toxic_cues_df.groupBy("cue")
            .agg(F.count("cue").alias("count"))
            .where(F.col("count") >= _MIN_CUE_EXAMPLES)
        )
        candidates = (
            frequent_df.orderBy(F.desc("count"), "cue")
            .limit(max_cues)
            .toArrow()["cue"]
            .combine_chunks()
        )
        encoded_df, metrics = materialize_with_metrics(
            examples_df.select(
                "doc_id",
                "toxic",
                map_texts(encode_candidate_cues, "array<int>", "text").alias("cues"),
            ),
            F.count_if("toxic").alias("toxic"),
            F.count("*").alias("all"),
        )
        occurrences_df = encoded_df.select(
            "doc_id", "toxic", F.explode("cues").alias("cue")
        )
        counts_df = occurrences_df.groupBy("cue").agg(
            F.count("*").alias("texts"), F.count_if("toxic").alias("toxic_texts")
        )
        # Non-toxic texts contribute to the fit only through these counts, which have at most max_cues rows.
        predictive_cues_df = F.broadcast(
            counts_df.where("2 * toxic_texts > texts").select("cue", "texts")
        )
        cue_stats = (
            occurrences_df.where("toxic")
            .join(predictive_cues_df, "cue")
            .groupBy("cue", "texts")
        )
        cue_stats = (
            cue_stats.agg(F.sort_array(F.collect_set("doc_id")).alias("examples"))
            .toArrow()
            .sort_by("cue")
        )

    weights, base_rate = _fit_noisy_or(cue_stats, metrics["toxic"], metrics["all"])
    cues = zip(
        candidates.take(cue_stats["cue"]).to_pylist(), weights.tolist(), strict=True
    )
    return ToxicityModel(
        character_model, {cue: weight for cue, weight in cues if weight > 0}, base_rate
    )


def _extract_cues(
    texts: pa.Array, vocabulary: pa.Array | None = None
) -> TokenizedTexts:
    """Extract the distinct words of each deobfuscated text, restricted to ``vocabulary`` if given."""
    words = pc.ascii_split_whitespace(texts)
    vocabulary = words.flatten().unique() if vocabulary is None else vocabulary
    word_ids = to_numpy(pc.index_in(words.flatten(), vocabulary).fill_null(-1))
    is_cue = (word_ids >= 0) & (word_ids != pc.index(vocabulary, "").as_py())
    packed = sorted_distinct(
        to_numpy(pc.list_parent_indices(words))[is_cue] << 32 | word_ids[is_cue]
    )
    return TokenizedTexts(
        vocabulary,
        packed & 0xFFFFFFFF,
        np.searchsorted(packed >> 32, np.arange(len(texts) + 1)),
    )


def _fit_noisy_or(
    cue_stats: pa.Table, num_toxic: int, num_examples: int
) -> tuple[np.ndarray, float]:
    """Fit cue weights and the base rate by expectation-maximisation, softly assigning each toxic text to its causes."""
    examples = cue_stats["examples"].combine_chunks()
    doc_freqs = cue_stats["texts"].to_numpy()
    cue_idx = to_numpy(pc.list_parent_indices(examples))
    example_idx = to_numpy(examples.flatten().dictionary_encode().indices)
    weights = np.full(len(doc_freqs), 0.1)
    base_rate = 0.01
    for _ in range(_EM_ITERATIONS):
        # Log-probabilities that a text stays non-toxic under the base rate, a single cue, and all of its cues.
        log_base = np.log1p(-base_rate)
        log_cue = np.log1p(-weights)[cue_idx]
        log_all_cues = np.bincount(example_idx, log_cue, num_toxic)
        p_toxic = -np.expm1(
            log_base
            + log_cue
            + _COMPETITION_FACTOR * (log_all_cues[example_idx] - log_cue)
        )
        weights = (
            np.maximum(
                weights * np.bincount(cue_idx, 1 / p_toxic, len(doc_freqs)) - _DISCOUNT,
                0,
            )
            / doc_freqs
        )
        base_rate = (np.sum(base_rate / -np.expm1(log_base + log_all_cues)) + 0.01) / (
            num_examples + 1
        )
        cue_idx, example_idx = (
            cue_idx[weights[cue_idx] > 0],
            example_idx[weights[cue_idx] > 0],
        )
    return weights, float(base_rate)
