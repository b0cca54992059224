"""Near-duplicate detection with a Chosen Path set similarity join (Christiani, Pagh and Sivertsen, ICDE 2018).

Each tree node samples MinHash positions and partitions its documents into one child per value at each position. It
samples just enough positions for a pair at the similarity threshold to share one child on average. Small nodes are
compared exhaustively, large nodes are split further, and independent trees raise recall to the target.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from feira.llm.batches import to_numpy
from feira.llm.corpus import read_table, shuffle_cleanup
from feira.llm.shingles import (
    MINHASH_BYTES,
    NUM_MINHASHES,
    are_similar,
    symmetric_difference_lower_bounds,
    compute_sketch,
)
from feira.operators.components import connected_components
from feira.operators.groups import top_per_key, union_all
from feira.operators.salting import SALTED_KEYS, salted_join
from feira.operators.sizing import materialize_unless_small
from feira.session import shuffle_partitions
from feira.sources.scratch import materialize, materialize_with_metrics

# A pair is almost certainly a match if its parity bitmaps differ by less than this fraction of the allowed difference.
_SAFE_MARGIN = 0.85

# Factor by which the per-document candidate limit grows on each pass.
_QUOTA_GROWTH = 32

# Number of leaves searched per document in the first pass. Later passes search all of them.
_INITIAL_LEAVES = 6

# Leaves are merged if each contains at least this fraction of the same component.
_MERGE_FRACTION = 0.25


@dataclass(frozen=True)
class ChosenPathConfig:
    """Similarity threshold and tree parameters for near-duplicate detection.

    Two documents match if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at least
    ``percent``. Each step expands the trees by ``levels_per_step`` levels and then computes node sizes. A node becomes
    a leaf once it has at most ``leaf_size`` documents, or after ``max_steps``, when further splits would not separate
    its documents. Oversized leaves are compared in blocks of about ``block_size``, which bounds task memory without
    affecting the result.
    """

    shingle_words: int = 5
    percent: int = 80
    recall: float = 0.999
    leaf_size: int = 128
    levels_per_step: int = 4
    max_steps: int = 2
    block_size: int = 1024

    def __post_init__(self) -> None:
        if not (0 < self.percent <= 100 and 0 < self.recall < 1):
            raise ValueError(
                "percent must lie between 1 and 100, and recall strictly between 0 and 1"
            )

    @property
    def trees(self) -> int:
        """Number of trees needed for a pair at the threshold to share a maximum-depth leaf with the target recall.

        All trees sample the same MinHash signature, so they are only conditionally independent given the number of
        matching hashes. The probability that every tree misses the pair is averaged over that binomial distribution.
        """
        similarity = self.percent / 100
        outcomes = [
            (
                math.comb(NUM_MINHASHES, matches)
                * similarity**matches
                * (1 - similarity) ** (NUM_MINHASHES - matches),
                self._lost(matches),
            )
            for matches in range(NUM_MINHASHES + 1)
        ]

        def meets_recall(num_trees: int) -> bool:
            return (
                sum(prob * miss_prob**num_trees for prob, miss_prob in outcomes)
                <= 1 - self.recall
            )

        num_trees = bisect_left(range(2**31), True, lo=1, key=meets_recall)
        if not meets_recall(num_trees):
            raise ValueError(
                f"{NUM_MINHASHES} tokens cannot give a recall of {self.recall} at {self.percent} percent"
            )
        return num_trees

    def _lost(self, matching_hashes: int) -> float:
        """Return the probability that a single tree misses a pair with the given number of matching MinHashes."""
        min_samples, extra_sample_prob = divmod(100 / self.percent, 1)
        miss_prob = 0.0
        for _ in range(self.levels_per_step * self.max_steps):
            child_miss_prob = 1 - matching_hashes / NUM_MINHASHES * (1 - miss_prob)
            miss_prob = child_miss_prob**min_samples * (
                1 - extra_sample_prob + extra_sample_prob * child_miss_prob
            )
        return miss_prob


def near_duplicate_documents(
    spark: SparkSession, data_dir: str, shingle_words: int = 3, percent: int = 85
) -> DataFrame:
    """Return the near-duplicate group of each row in the ``documents`` table."""
    return group_near_duplicates(
        read_table(spark, data_dir, "documents"),
        ChosenPathConfig(shingle_words, percent),
    )


def group_near_duplicates(
    docs: DataFrame, config: ChosenPathConfig = ChosenPathConfig()
) -> DataFrame:
    """Return doc_id, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs`` (doc_id, text).

    Matching documents form connected components. Each component is identified by its smallest doc_id, whose row is
    kept. Every match is verified on the full shingle sets, and documents with identical sets are always grouped.

    A row with a null id or no words matches nothing and is kept. Duplicate rows get the same result, and different
    texts with the same id share their matches. Other columns are ignored. Empty input produces empty output.
    """
    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    with shuffle_cleanup(docs.sparkSession):
        sketches = texts.select(
            "doc_id", compute_sketch("text", config.shingle_words).alias("set")
        ).select("doc_id", "set.*")
        valid_fingerprint = F.when(
            F.col("doc_id").isNotNull() & (F.col("size") > 0), F.col("fingerprint")
        )
        sketches = materialize(sketches.withColumn("fingerprint", valid_fingerprint))
        unique_sketches = sketches.where("fingerprint IS NOT NULL").groupBy(
            "fingerprint", "tokens"
        )
        unique_sketches = materialize(
            unique_sketches.agg(
                F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")
            )
        )
        components = _find_components(
            _build_leaves(unique_sketches, config), sketches, texts, config
        )
    representatives = unique_sketches.select(
        "fingerprint", F.col("doc_id").alias("node")
    ).join(components, "node", "left")
    component_id = F.coalesce("component", "node", "doc_id")
    fingerprint_counts = unique_sketches.select("fingerprint", "copies")
    return salted_join(
        sketches, representatives, ["fingerprint"], fingerprint_counts, "doc_id", "left"
    ).select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: ChosenPathConfig = ChosenPathConfig()
) -> DataFrame:
    """Return the rows kept by :func:`group_near_duplicates` with all columns, deduplicated on (doc_id, text)."""
    duplicate_ids = materialize(
        group_near_duplicates(docs, config).where("NOT kept").select("doc_id")
    )
    return docs.join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    ).dropDuplicates(["doc_id", "text"])


def _build_leaves(unique_sketches: DataFrame, config: ChosenPathConfig) -> DataFrame:
    """Return one row per ``leaf`` and doc_id for leaves with multiple documents, deduplicating identical leaves."""
    signatures = unique_sketches.select("doc_id", "tokens")
    frontier = signatures.withColumn(
        "node", F.explode(F.sequence(F.lit(1), F.lit(config.trees).cast("bigint")))
    )
    leaves = []
    for step in range(1, config.max_steps + 1):
        for _ in range(config.levels_per_step):
            frontier = _expand_frontier(frontier, config.percent)
        shared_nodes = _shared_nodes(frontier.select("node", "doc_id"))
        is_leaf = (F.col("members") <= config.leaf_size) | F.lit(
            step == config.max_steps
        )
        shared_nodes, metrics = materialize_with_metrics(
            shared_nodes, F.count_if(~is_leaf).alias("crowded")
        )
        leaves.append(shared_nodes.where(is_leaf))
        if not metrics["crowded"]:
            break
        nodes_to_split = (
            shared_nodes.where(~is_leaf)
            .groupBy("doc_id")
            .agg(F.collect_list("node").alias("node"))
        )
        frontier = nodes_to_split.join(signatures, "doc_id").withColumn(
            "node", F.explode("node")
        )
    return materialize(union_all(leaves).select("leaf", "members", "doc_id").distinct())


def _shared_nodes(frontier: DataFrame) -> DataFrame:
    """Return the rows of multi-document nodes, with the node size (``members``) and a membership hash (``leaf``).

    Salting adds a lookup and a column to every row, so it is only used if a node exceeds the average partition size.
    """
    observation = Observation()
    nodes = frontier.groupBy("node").agg(
        F.count("*").alias("members"), F.bit_xor(F.xxhash64("doc_id")).alias("leaf")
    )
    is_skewed = F.max("members") * shuffle_partitions(frontier.sparkSession) > F.sum(
        "members"
    )
    nodes = materialize(
        nodes.observe(observation, is_skewed.alias("uneven")).where("members > 1")
    )
    if observation.get["uneven"]:
        return salted_join(
            frontier, nodes, ["node"], nodes.select("node", "members"), "doc_id"
        )
    return frontier.join(nodes, "node")


def _salted_join(docs: DataFrame, groups: DataFrame, key: str) -> DataFrame:
    """Join documents to their leaf's row, salting keys with many ``members`` to spread them across tasks."""
    groups = materialize(groups)
    return salted_join(docs, groups, [key], groups.select(key, "members"), "doc_id")


def _expand_frontier(frontier: DataFrame, percent: int) -> DataFrame:
    """Expand the frontier by one level. Sampled positions are derived from the node id, so no shuffle is needed."""
    num_samples = F.floor((100 + F.pmod(F.xxhash64("node"), F.lit(percent))) / percent)
    samples = frontier.select(
        "doc_id",
        "tokens",
        "node",
        F.explode(F.sequence(F.lit(1), num_samples)).alias("choice"),
    )
    hash_index = F.pmod(F.hash("node", "choice"), F.lit(NUM_MINHASHES))
    minhash = F.substring("tokens", hash_index * MINHASH_BYTES + 1, MINHASH_BYTES)
    return samples.select(
        "doc_id", "tokens", F.xxhash64("node", "choice", minhash).alias("node")
    )


def _find_components(
    leaves: DataFrame, sketches: DataFrame, texts: DataFrame, config: ChosenPathConfig
) -> DataFrame:
    """Find the same connected components as verifying every pair in every leaf, with far fewer verifications.

    Parity bitmaps prune nearly all non-matching pairs, with no false negatives. The first pass verifies one candidate
    per document. Later passes only compare documents that are not yet connected, and stop once no document reaches
    the candidate limit.
    """
    leaf_doc_ids = materialize(leaves.select("doc_id").distinct())
    parities = sketches.select("doc_id", "size", "parity")
    texts = materialize(texts.join(leaf_doc_ids, "doc_id", "left_semi"))
    tiles = _build_initial_tiles(leaves, config.leaf_size)
    edges = []
    components = None
    for iteration in count():
        max_candidates = _QUOTA_GROWTH**iteration
        candidates = _generate_candidates(
            tiles.join(parities, "doc_id"), config.percent, max_candidates
        )
        candidates, candidate_metrics = materialize_with_metrics(
            candidates, F.max("position").alias("proposed")
        )
        if iteration and not candidate_metrics["proposed"]:
            break
        new_edges, edge_metrics = materialize_with_metrics(
            _verify_candidates(candidates, texts, config), F.count("*").alias("links")
        )
        if edge_metrics["links"] or not iteration:
            components = connected_components(union_all([new_edges, *edges]))
            edges = [components.toDF("left", "right")]
        if iteration and candidate_metrics["proposed"] < max_candidates:
            break
        leaves = _find_unresolved_leaves(leaves, components)
        tiles = _build_remaining_tiles(leaves, config.block_size)
    return components


def _build_initial_tiles(leaves: DataFrame, block_size: int) -> DataFrame:
    """Hash-partition each document's largest leaves into blocks, and pair each block with itself.

    A tile is a pair of blocks, ``first`` and ``second``. Near duplicates share many leaves, so a few leaves per
    document are enough to connect most of them.
    """
    top_leaves = top_per_key(
        leaves, ["doc_id"], [F.desc("members"), "leaf"], _INITIAL_LEAVES
    )
    block = F.pmod(F.xxhash64("leaf", "doc_id"), F.ceil(F.col("members") / block_size))
    return top_leaves.withColumns(
        {"label": F.col("doc_id"), "block": block, "first": block, "second": block}
    )


def _find_unresolved_leaves(leaves: DataFrame, components: DataFrame) -> DataFrame:
    """Return leaves spanning multiple components, with each member's ``label`` and whether it is ``inside`` the largest.

    Leaves that each contain a large fraction of the same component are merged to avoid redundant comparisons.
    """
    labelled = leaves.select("leaf", "doc_id").join(
        components.toDF("doc_id", "label"), "doc_id", "left"
    )
    labelled = materialize(labelled.withColumn("label", F.coalesce("label", "doc_id")))
    label_counts = (
        labelled.groupBy("leaf", F.col("label").alias("largest"))
        .count()
        .groupBy("leaf")
    )
    leaf_stats = label_counts.agg(
        F.max(F.struct("count", "largest")).alias("most"),
        F.sum("count").alias("members"),
    )
    component_sizes = components.groupBy(F.col("component").alias("largest")).agg(
        F.count("*").alias("size")
    )
    should_merge = F.col("count") >= _MERGE_FRACTION * F.coalesce("size", F.lit(1))
    merged_leaf_id = (
        F.when(should_merge, F.xxhash64(F.lit("merged"), "largest"))
        .otherwise(F.col("leaf"))
        .alias("merged")
    )
    leaf_stats = (
        leaf_stats.select("leaf", "members", "most.*")
        .where("count < members")
        .join(component_sizes, "largest", "left")
    )
    members = _salted_join(
        labelled,
        leaf_stats.select("leaf", "members", "largest", merged_leaf_id),
        "leaf",
    )
    return materialize(
        members.selectExpr(
            "merged AS leaf", "doc_id", "label", "label = largest AS inside"
        ).distinct()
    )


def _build_remaining_tiles(leaves: DataFrame, block_size: int) -> DataFrame:
    """Build tiles covering every pair of documents with different labels in each unresolved leaf.

    A leaf's largest component gets its own blocks, which are not compared with each other. The number of tiles
    therefore grows linearly with the size of a large near-duplicate group.
    """
    in_largest = F.col("inside")
    inner_blocks = F.col("inner")
    outer_blocks = F.col("outer")
    member_hash = F.xxhash64("leaf", "doc_id")
    block_counts = (
        F.ceil(F.count_if(condition) / block_size)
        for condition in (in_largest, ~in_largest)
    )
    leaf_stats = (
        leaves.groupBy("leaf")
        .agg(F.count("*"), *block_counts)
        .toDF("leaf", "members", "inner", "outer")
    )
    # Nearly all leaves have one inner and one outer block, so only the few larger leaves need a lookup.
    large_leaves, metrics = materialize_with_metrics(
        leaf_stats.where((inner_blocks != 1) | (outer_blocks != 1)),
        F.count("*").alias("leaves"),
    )
    if metrics["leaves"] <= SALTED_KEYS:
        members = leaves.join(F.broadcast(large_leaves), "leaf", "left")
    else:
        members = salted_join(
            leaves,
            large_leaves,
            ["leaf"],
            large_leaves.select("leaf", "members"),
            "doc_id",
            "left",
        )
    members = members.fillna(1, ["inner", "outer"])
    block = F.when(
        in_largest, outer_blocks + F.pmod(member_hash, inner_blocks)
    ).otherwise(F.pmod(member_hash, outer_blocks))
    other_blocks = F.explode(
        F.sequence(
            F.lit(0),
            F.when(in_largest, outer_blocks).otherwise(outer_blocks + inner_blocks) - 1,
        )
    )
    block_pairs = members.select(
        "leaf", "doc_id", "label", block.alias("block"), other_blocks.alias("partner")
    )
    return block_pairs.withColumns(
        {"first": F.least("block", "partner"), "second": F.greatest("block", "partner")}
    )


def _generate_candidates(
    tiles: DataFrame, percent: int, max_candidates: int
) -> DataFrame:
    """Return up to ``max_candidates`` candidates per document, ranked in ``position`` by confidence and then by id."""

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tile_results = [
                _compare_tile(tile.values, percent, max_candidates)
                for tile in batch["members"]
            ]
            yield pa.record_batch(
                list(map(np.concatenate, zip(*tile_results))),
                ["doc_id", "partner", "doubtful"],
            )

    side_flags = [
        (F.col("block") == F.col(side)).alias(side) for side in ("first", "second")
    ]
    member = F.struct("doc_id", "label", "size", "parity", *side_flags)
    tile_members = tiles.groupBy("leaf", "first", "second").agg(
        F.sort_array(F.collect_list(member)).alias("members")
    )
    candidates = tile_members.select("members").mapInArrow(
        compare_batches, "doc_id bigint, partner bigint, doubtful boolean"
    )
    candidates = candidates.groupBy("doc_id", "partner").agg(
        F.max("doubtful").alias("doubtful")
    )
    return top_per_key(candidates, ["doc_id"], ["doubtful", "partner"], max_candidates)


def _compare_tile(
    members: pa.StructArray, percent: int, max_candidates: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compare a tile's two blocks pairwise and keep the top ``max_candidates`` for each document in the first."""
    ids, labels, sizes, parities, in_first, in_second = map(to_numpy, members.flatten())
    max_differences = (
        (100 - percent) * (sizes[in_first, None] + sizes[in_second]) // (100 + percent)
    )
    differences = np.abs(sizes[in_first, None] - sizes[in_second])
    is_candidate = (differences <= max_differences) & (
        labels[in_first, None] != labels[in_second]
    )
    # Bitmaps are folded to the narrowest width in a comparison, so process very different document sizes separately.
    size_buckets = np.where(is_candidate.any(axis=1), np.frexp(sizes[in_first])[1], -1)
    for bucket in set(size_buckets.tolist()) - {-1}:
        rows = size_buckets == bucket
        columns = is_candidate[rows].any(axis=0)
        differences[np.ix_(rows, columns)] = symmetric_difference_lower_bounds(
            parities[in_first][rows], parities[in_second][columns]
        )
    priorities = np.where(
        is_candidate & (differences <= max_differences),
        differences > _SAFE_MARGIN * max_differences,
        np.int8(2),
    )
    # Members are sorted by id. Rows with the same id are one candidate and must count only once towards the limit.
    candidate_ids, starts = np.unique(ids[in_second], return_index=True)
    if len(candidate_ids) < priorities.shape[1]:
        priorities = np.minimum.reduceat(priorities, starts, axis=1)
    top_indices = np.argsort(priorities, axis=1, kind="stable")[:, :max_candidates]
    rows, ranks = np.nonzero(np.take_along_axis(priorities, top_indices, axis=1) < 2)
    return (
        ids[in_first][rows],
        candidate_ids[top_indices[rows, ranks]],
        priorities[rows, top_indices[rows, ranks]] == 1,
    )


def _verify_candidates(
    candidates: DataFrame, texts: DataFrame, config: ChosenPathConfig
) -> DataFrame:
    """Return the candidate pairs (``left``, ``right``) that meet the similarity threshold."""
    pairs = candidates.select(
        F.least("doc_id", "partner").alias("left"),
        F.greatest("doc_id", "partner").alias("right"),
    )
    # The smaller id is a skewed join key. Join on it last, when rows are wide enough for Spark to detect and split it.
    pairs = (
        materialize_unless_small(pairs.distinct())
        .join(texts.toDF("right", "other"), "right")
        .join(texts.toDF("left", "one"), "left")
    )
    return pairs.where(
        are_similar("one", "other", config.shingle_words, config.percent)
    ).select("left", "right")
