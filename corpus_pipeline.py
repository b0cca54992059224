"""Pipeline from raw documents to training sequences: quality and toxicity filtering, deduplication, and packing.

Each stage takes the session, the previous stage's output, and the corpus directory. All but the last preserve the
input columns, including any extra ones. Empty input produces empty output, and there is no limit on text length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feira.llm.corpus import read_table
from feira.llm.line_dedup import remove_repeated_lines
from feira.llm.near_dedup import drop_near_duplicates
from feira.llm.packing import packing_manifest
from feira.llm.quality import filter_by_quality
from feira.llm.toxicity import drop_toxic_documents, fit_toxicity
from feira.session import configure_session
from feira.sources.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null and empty texts. Only ``text`` is evaluated."""
    configure_session(spark)
    return filter_by_quality(docs)


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents, keeping null and empty texts. Trains on the full corpus, which the labels reference."""
    model = fit_toxicity(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return drop_toxic_documents(docs, model)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate lines, recompute ``n_chars``, and drop documents that become blank.

    Rows with a null id or already null or blank text pass through unchanged. Duplicate rows get the same result.
    """
    configure_session(spark)
    nested_df = docs.select(F.struct("*").alias("row"))
    passthrough_struct = F.col("row").dropFields("text").alias("others")
    deduped_df = remove_repeated_lines(
        nested_df.select("row.doc_id", "row.text", passthrough_struct)
    )
    deduped_df = deduped_df.where(
        F.expr("n_exact_repeats + n_near_repeats = 0") | F.col("text").rlike(r"\S")
    )
    updated_cols = {"text": F.col("text"), "n_chars": F.length("text").cast("bigint")}
    return deduped_df.select(
        *(
            updated_cols.get(name, F.col("others")[name]).alias(name)
            for name in docs.columns
        )
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop duplicate rows and keep the lowest id per near-duplicate cluster (80% similarity on five-word shingles).

    Rows with a null id or no words are not clustered and are retained.
    """
    configure_session(spark)
    return drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and pack its chunks into 1,024-token sequences. Null or empty text yields one EOS token."""
    configure_session(spark)
    return packing_manifest(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("toxicity", filter_toxicity),
    ("line_dedup", deduplicate_lines),
    ("minhash_near_dedup", deduplicate_documents),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result to shared storage for the next stage to read."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
