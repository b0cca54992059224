"""Pack tokenized documents into training sequences with an island-model grouping genetic algorithm.

Chunks are sorted by length and assigned round-robin to shards of bounded size, so each shard has the same length
distribution as the corpus and packs just as efficiently. Each shard is evolved on several islands, each in its own
task. Between epochs, a shuffle migrates each island's best packing to the next island.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feira.llm.batches import to_list_array, map_texts, prefix_sums, to_numpy
from feira.llm.bin_evolution import Island
from feira.llm.byte_pairs import BytePairEncoder
from feira.llm.corpus import read_table, tokenizer_file
from feira.operators.ordering import with_position
from feira.operators.sizing import materialize_unless_small
from feira.session import shuffle_partitions
from feira.sources.scratch import materialize_with_metrics

ID_BYTES = 4

_POPULATION_SCHEMA = "shard bigint, island int, origin int, lengths array<int>, packings array<array<int>>, bins int"


@dataclass(frozen=True)
class EvolutionConfig:
    """Genetic algorithm search budget. Each of a shard's ``islands`` produces ``children`` offspring per epoch."""

    shard_size: int = 4096
    islands: int = 3
    epochs: int = 3
    population: int = 4
    children: int = 40


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the packing manifest for the ``documents`` table."""
    return packing_manifest(read_table(spark, data_dir, "documents"), tokenizer_dir)


def packing_manifest(
    docs: DataFrame, tokenizer_dir: str | None = None, capacity: int = 1024
) -> DataFrame:
    """Return the sequence and offset of each chunk of ``docs``, with an ``ids_crc32`` checksum instead of token ids."""
    chunks = tokenize_and_chunk(
        docs, tokenizer_file("byte_bpe_50k.json", tokenizer_dir), capacity
    )
    return assign_sequences(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity
    )


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_path: str, capacity: int = 1024, eos_id: int = 2
) -> DataFrame:
    """Tokenize each row of ``docs`` (doc_id, text), append ``eos_id`` and split into chunks of up to ``capacity``.

    Returns doc_id, ``piece`` (zero-based chunk index), ``start``, ``length`` and ``ids`` (little-endian uint32).
    Only documents that exceed the capacity are split, and only the first chunk may be partial. Null or empty text
    yields just the EOS id. Each row is chunked separately, even with a null or duplicate id. Other columns are ignored.
    """
    encode = BytePairEncoder(tokenizer_path)

    def chunk_batch(texts: pa.Array) -> pa.Array:
        encoded = encode(texts)
        ids = np.insert(
            to_numpy(encoded.values), to_numpy(encoded.offsets)[1:], eos_id
        ).astype(f"<u{ID_BYTES}")
        full_chunk_counts, remainders = np.divmod(
            to_numpy(encoded.value_lengths()), capacity
        )
        doc_offsets = prefix_sums(full_chunk_counts + 1)
        lengths = np.full(doc_offsets[-1], capacity)
        lengths[doc_offsets[:-1]] = remainders + 1
        byte_offsets = pa.array(prefix_sums(lengths) * ID_BYTES, pa.int32()).buffers()[
            1
        ]
        return to_list_array(
            doc_offsets,
            pa.Array.from_buffers(
                pa.binary(), len(lengths), [None, byte_offsets, pa.py_buffer(ids)]
            ),
        )

    chunked_docs = docs.select(
        "doc_id", map_texts(chunk_batch, "array<binary>", "text").alias("pieces")
    )
    first_chunk_length = (
        (F.length(F.col("pieces")[0]) / ID_BYTES).cast("bigint").alias("head")
    )
    chunks = chunked_docs.select(
        "doc_id", first_chunk_length, F.posexplode_outer("pieces").alias("piece", "ids")
    )
    start = F.greatest(
        F.col("head") + (F.col("piece").cast("bigint") - 1) * capacity, F.lit(0)
    )
    length = (F.length("ids") / ID_BYTES).cast("bigint")
    return chunks.select(
        "doc_id", "piece", start.alias("start"), length.alias("length"), "ids"
    )


def assign_sequences(
    chunks: DataFrame, capacity: int = 1024, config: EvolutionConfig = EvolutionConfig()
) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to each row of ``chunks`` (doc_id, piece, length).

    Chunks in a sequence are contiguous from offset 0. Existing columns with these two names are overwritten, and all
    others are preserved. Every row is assigned, including duplicates, and empty input produces empty output. A length
    outside 1 to ``capacity`` raises ValueError. No shard uses more sequences than best-fit decreasing would, and the
    result is deterministic regardless of partitioning or task retries.
    """
    sort_keys = [F.col("row.length"), F.col("row.doc_id"), F.col("row.piece")]
    rows, metrics = materialize_with_metrics(
        chunks.drop("sequence_id", "offset").select(F.struct("*").alias("row")),
        F.count_if(sort_keys[0] < capacity).alias("short"),
        F.count_if(~sort_keys[0].between(1, capacity).eqNullSafe(True)).alias("unfit"),
    )
    if metrics["unfit"]:
        raise ValueError(
            f"{metrics['unfit']} pieces have no length between 1 and {capacity}"
        )
    # A sequence's id is the position of its first chunk. A full chunk gets its own sequence.
    rows = with_position(rows, sort_keys)
    is_partial = F.col("row.length") < capacity
    full_chunks = rows.where(~is_partial).select(
        "row.*", F.col("position").alias("sequence_id"), F.lit(0).alias("offset")
    )
    assignments = _pack(
        rows.where(is_partial).select("position", "row.length"),
        metrics["short"],
        capacity,
        config,
    )
    return full_chunks.unionByName(
        rows.where(is_partial)
        .join(assignments, "position")
        .select("row.*", "sequence_id", "offset")
    )


def assemble_sequences(assigned_chunks: DataFrame) -> DataFrame:
    """Concatenate chunks into one row per sequence_id, with its ``ids`` and the chunks' ``doc_ids`` and ``offsets``."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("parts")
    ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, chunk_ids: F.concat(acc, chunk_ids)
    )
    sequences = (
        assigned_chunks.groupBy("sequence_id")
        .agg(sorted_chunks)
        .select("sequence_id", ids, "parts.doc_id", "parts.offset")
    )
    return sequences.toDF("sequence_id", "ids", "doc_ids", "offsets")


def _pack(
    items: DataFrame, item_count: int, capacity: int, config: EvolutionConfig
) -> DataFrame:
    """Bin-pack ``items`` (position, length) and return the sequence id and offset of each."""
    shard_count = max(-(-item_count // config.shard_size), 1)
    shard_items = F.sort_array(
        F.collect_list(
            F.struct("position", F.col("length").cast("int").alias("length"))
        )
    )
    shards = materialize_unless_small(
        items.groupBy((F.col("position") % shard_count).alias("shard")).agg(
            shard_items.alias("items")
        )
    )
    partition_count = min(
        shard_count * config.islands, shuffle_partitions(items.sparkSession)
    )

    def run_epoch(populations: DataFrame, epoch: int) -> DataFrame:
        islands = populations.repartition(partition_count, "shard", "island").groupBy(
            "shard", "island"
        )
        return islands.applyInArrow(
            lambda island_rows: _live(island_rows, epoch, capacity, config),
            _POPULATION_SCHEMA,
        )

    island_id = F.explode(F.sequence(F.lit(0), F.lit(config.islands - 1))).alias(
        "island"
    )
    populations = shards.select(
        "shard", island_id, F.col("items.length").alias("lengths")
    )
    for epoch in range(config.epochs):
        populations = run_epoch(populations, epoch)

    best_packing = F.min(F.struct("bins", "origin", F.col("packings")[0].alias("bin")))[
        "bin"
    ].alias("bin")
    packed_shards = shards.join(populations.groupBy("shard").agg(best_packing), "shard")
    binned_items = packed_shards.select(
        "shard", F.inline(F.arrays_zip("items", "bin"))
    ).select("shard", "bin", "items.*")
    bin_window = Window.partitionBy("shard", "bin").orderBy(F.desc("position"))
    offset = F.sum("length").over(bin_window) - F.col("length")
    return binned_items.select(
        "position",
        F.first("position").over(bin_window).alias("sequence_id"),
        offset.alias("offset"),
    )


def _live(
    island_rows: pa.Table, epoch: int, capacity: int, config: EvolutionConfig
) -> pa.Table:
    """Evolve one island for one epoch. Emit its population keyed to itself and its best packing keyed to the next."""
    shard_id = island_rows["shard"][0].as_py()
    island_id = island_rows["island"][0].as_py()
    island = Island(
        to_numpy(island_rows["lengths"][0].values),
        capacity,
        (shard_id, island_id, epoch),
    )
    if epoch:
        packings = [
            to_numpy(packing.values)
            for population in island_rows.sort_by("origin")["packings"]
            for packing in population
        ]
    else:
        packings = island.founders(config.population)
    packings = island.evolve(packings, config.population, config.children)
    return pa.table(
        {
            "shard": [shard_id] * 2,
            "island": pa.array(
                [island_id, (island_id + 1) % config.islands], pa.int32()
            ),
            "origin": pa.array([island_id] * 2, pa.int32()),
            "lengths": pa.array([island.lengths] * 2, pa.list_(pa.int32())),
            "packings": pa.array(
                [packings, packings[:1]], pa.list_(pa.list_(pa.int32()))
            ),
            "bins": pa.array([island.cost(packings[0])[0]] * 2, pa.int32()),
        }
    )
