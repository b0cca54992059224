"""Embedding near-duplicate detection: an exact cosine similarity join by dual traversal of a distributed cover tree.

The top-level tree is built from a bounded sample of pivots, with radii computed over all vectors. The vectors are
partitioned into bounded-size shards, each with its own cover tree. Traversing the top-level tree prunes shard pairs,
and tasks traverse the remaining candidates. A task handles all candidate pairs between two blocks of adjacent shards,
so a shard is shuffled once per block rather than once per pair. The sample affects pruning, never the results. Pruning
requires clustered data or a low intrinsic dimension: on uniform high-dimensional vectors, the cost is quadratic.
"""

from __future__ import annotations

import math
import pickle
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feira.llm import cover_tree
from feira.llm.batches import prefix_sums, to_numpy
from feira.llm.corpus import read_table, shuffle_cleanup
from feira.operators.components import connected_components
from feira.operators.salting import salted_join
from feira.operators.sizing import materialize_unless_small
from feira.session import shuffle_partitions
from feira.sources.scratch import materialize

_PIVOT_ROWS = 2048

# Maximum number of vector elements per block of shards, unless a single shard already exceeds it.
_BLOCK_VALUES = 2**22


class _Shard(NamedTuple):
    """A cover tree with the id and occurrence count of each of its points."""

    tree: cover_tree.CoverTree
    ids: np.ndarray
    copies: np.ndarray


def embedding_groups(
    spark: SparkSession, data_dir: str, threshold: float = 0.9
) -> DataFrame:
    """Assign each row of the ``embeddings`` table to a near-duplicate group."""
    return group_embeddings(read_table(spark, data_dir, "embeddings"), threshold)


def group_embeddings(
    vectors: DataFrame,
    threshold: float = 0.9,
    *,
    shard_size: int = 4096,
    max_pivots: int = 1024,
) -> DataFrame:
    """Return vec_id, ``n_links``, ``component_id`` and ``kept`` for each row of ``vectors`` (vec_id, embedding).

    Two rows are linked if their double-precision cosine similarity is at least ``threshold``. Each connected component
    is identified by its minimum id, whose row is kept. Exact duplicates and dense clusters are counted in aggregate,
    without enumerating their pairs.

    Vectors that are null, empty or zero, or that contain a null or non-finite value, have no links. Vectors of
    different dimensions are never linked. Rows with a null id have no links and are kept. Duplicate rows are linked to
    each other; distinct vectors with the same id share a component and a total link count. Other columns are ignored.
    """
    fingerprinted = _with_fingerprint(vectors)
    with shuffle_cleanup(vectors.sparkSession):
        distinct, tiles = _build_index(fingerprinted, threshold, shard_size, max_pivots)
        schema = "original bigint, links bigint, leader bigint"
        link_counts = materialize(
            _map_shard_pairs(
                tiles, lambda a, b: [_aggregate_links(a, b, threshold)], schema
            )
        )
        edges = (
            link_counts.where("original != leader")
            .select("original", "leader")
            .toDF("left", "right")
        )
        components = connected_components(edges).toDF("original", "component")
        totals = materialize_unless_small(
            link_counts.groupBy("original").agg(F.sum("links").alias("links"))
        )
    canonical = (
        distinct.select("fingerprint", "original")
        .join(totals, "original")
        .join(components, "original", "left")
    )
    component_id = F.coalesce("component", "original", "vec_id")
    fingerprint_counts = distinct.select("fingerprint", "copies")
    return salted_join(
        fingerprinted, canonical, ["fingerprint"], fingerprint_counts, "vec_id", "left"
    ).select(
        "vec_id",
        F.coalesce(F.col("links") - 1, F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def similar_pairs(
    vectors: DataFrame,
    threshold: float = 0.9,
    *,
    shard_size: int = 4096,
    max_pivots: int = 1024,
) -> DataFrame:
    """Return one (``left``, ``right``) row per pair of distinct vectors linked by :func:`group_embeddings`.

    Exact duplicates are represented by their minimum id.
    """

    def emit_pairs(left_shard: _Shard, right_shard: _Shard) -> Iterator[pa.RecordBatch]:
        for rows, columns in cover_tree.find_similar_points(
            left_shard.tree, right_shard.tree, threshold
        ):
            is_unique_pair = (rows < columns) | (left_shard is not right_shard)
            left_ids = left_shard.ids[rows[is_unique_pair]]
            right_ids = right_shard.ids[columns[is_unique_pair]]
            yield pa.record_batch(
                {
                    "left": np.minimum(left_ids, right_ids),
                    "right": np.maximum(left_ids, right_ids),
                }
            )

    _, tiles = _build_index(
        _with_fingerprint(vectors), threshold, shard_size, max_pivots
    )
    return _map_shard_pairs(tiles, emit_pairs, "left bigint, right bigint")


def _with_fingerprint(vectors: DataFrame) -> DataFrame:
    """Add a 128-bit fingerprint for exact deduplication. It is null for rows with an invalid vector or a null id."""
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_valid = (
        is_finite
        & F.exists("embedding", lambda value: value != 0)
        & F.col("vec_id").isNotNull()
    )
    hashes = (
        F.xxhash64(F.lit(seed), "embedding").alias(f"half{seed}") for seed in (0, 1)
    )
    fingerprint = F.when(is_valid, F.struct(*hashes)).alias("fingerprint")
    return vectors.select(F.col("vec_id").cast("bigint"), "embedding", fingerprint)


def _build_index(
    df: DataFrame, threshold: float, shard_size: int, max_pivots: int
) -> tuple[DataFrame, DataFrame]:
    """Return the deduplicated vectors and the tiles containing the trees of all candidate shard pairs."""
    if not -1 < threshold < 1:
        raise ValueError("the threshold must lie between -1 and 1")
    spark = df.sparkSession
    distinct = df.where("fingerprint IS NOT NULL").groupBy("fingerprint", "embedding")
    distinct = materialize(
        distinct.agg(F.min("vec_id").alias("original"), F.count("*").alias("copies"))
    )
    sample = [
        row.embedding
        for row in distinct.orderBy("fingerprint").select("embedding").take(max_pivots)
    ] or [[1.0]]
    [(dim, _)] = Counter(map(len, sample)).most_common(1)
    pivots = _l2_normalize(
        np.array([vector for vector in sample if len(vector) == dim])
    )

    region_udf = F.arrow_udf(
        lambda embeddings: _nearest_pivot(embeddings, pivots),
        "region int, distance double",
    )
    routed = materialize(
        distinct.withColumn("route", region_udf("embedding")).select(
            *distinct.columns, "route.*"
        )
    )
    regions = (
        routed.groupBy("region")
        .agg(F.count("*").alias("size"), F.max("distance").alias("radius"))
        .toArrow()
    )
    layout, shard_ranges = _plan_shards(pivots, regions, threshold, shard_size)

    # The layout has one row per pivot and per mismatched dimension. Large regions span multiple shards.
    position = F.col("start") + F.pmod("fingerprint.half1", "size")
    sharded = routed.join(spark.createDataFrame(layout), "region").withColumn(
        "shard", F.floor(position / shard_size)
    )
    shards = sharded.select("shard", "original", "copies", "embedding").repartition(
        shuffle_partitions(spark), "shard"
    )
    trees = shards.groupBy("shard").applyInArrow(
        lambda shard: _build_shard_tree(shard, threshold), "shard bigint, tree binary"
    )
    shard_pairs = (
        spark.createDataFrame(shard_ranges)
        .withColumn("one", F.explode(F.sequence("one_first", "one_last")))
        .select(
            "one", F.explode(F.sequence("other_first", "other_last")).alias("other")
        )
        .where("one <= other")
    )
    # Make blocks as large as memory allows while leaving at least one block pair per core.
    num_shards = int(to_numpy(shard_ranges["one_last"]).max(initial=0)) + 1
    num_blocks = math.ceil(math.sqrt(2 * spark.sparkContext.defaultParallelism))
    block_size = max(
        min(math.ceil(num_shards / num_blocks), _BLOCK_VALUES // (shard_size * dim)), 1
    )
    num_tasks = min(
        math.comb(math.ceil(num_shards / block_size) + 1, 2),
        max(shuffle_partitions(spark), num_blocks**2),
    )
    return distinct, _build_tiles(shard_pairs, block_size).join(
        trees, "shard"
    ).repartitionById(num_tasks, "tile")


def _build_tiles(shard_pairs: DataFrame, block_size: int) -> DataFrame:
    """Return one row per ``tile`` (block pair) and ``shard`` it needs, listing the ``partners`` to compare it with."""
    left_block, right_block = (
        F.floor(F.col(side) / block_size) for side in ("one", "other")
    )
    tile = (
        (F.shiftright(right_block * (right_block + 1), 1) + left_block)
        .cast("int")
        .alias("tile")
    )
    tile_shards = shard_pairs.select(
        tile, "one", "other", F.explode(F.array("one", "other")).alias("shard")
    )
    return tile_shards.groupBy("tile", "shard").agg(
        F.expr("collect_set(if(shard = one, other, NULL)) AS partners")
    )


def _map_shard_pairs(
    tiles: DataFrame,
    func: Callable[[_Shard, _Shard], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each shard pair. For a shard paired with itself, both arguments are the same object."""

    def process_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shards, pairs = {}, []
        for batch in batches:
            for row in batch.to_pylist():
                shards[row["shard"]] = _deserialize_shard(row["tree"])
                pairs += [(row["shard"], partner) for partner in row["partners"]]
        for left_id, right_id in sorted(pairs):
            yield from func(shards[left_id], shards[right_id])

    return tiles.groupBy("tile").applyInArrow(process_tile, schema)


def _to_matrix(embeddings: pa.Array) -> np.ndarray:
    """Convert equal-length vectors to a matrix with one row per vector, preserving their dtype."""
    return to_numpy(embeddings.flatten()).reshape(len(embeddings), -1)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize the rows in double precision, scaling them first to avoid overflow when squaring."""
    points = vectors.astype(np.float64)
    points /= np.abs(points).max(axis=1, keepdims=True)
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def _nearest_pivot(embeddings: pa.Array, pivots: np.ndarray) -> pa.Array:
    """Assign each vector a region: its nearest pivot, or its negated dimension if that differs from the pivots'."""
    regions = -to_numpy(embeddings.value_lengths()).astype(np.int32)
    distances = np.zeros(len(embeddings))
    same_dim_rows = np.flatnonzero(regions == -pivots.shape[1])
    for start in range(0, len(same_dim_rows), _PIVOT_ROWS):
        rows = same_dim_rows[start : start + _PIVOT_ROWS]
        similarities = _l2_normalize(_to_matrix(embeddings.take(rows))) @ pivots.T
        regions[rows], distances[rows] = similarities.argmax(
            axis=1
        ), cover_tree.distance(similarities.max(axis=1))
    return pa.StructArray.from_arrays([regions, distances], ["region", "distance"])


def _plan_shards(
    pivots: np.ndarray, regions: pa.Table, threshold: float, shard_size: int
) -> tuple[pa.Table, pa.Table]:
    """Lay out the regions in top-level tree order and find the pairs of shard ranges that cannot be pruned."""
    region_ids, sizes, radii = (
        column.to_numpy() for column in regions.sort_by("region").columns
    )
    same_dim, other_dim = np.flatnonzero(region_ids >= 0), np.flatnonzero(
        region_ids < 0
    )
    region_pairs = [(other_dim, other_dim)]
    if len(same_dim):
        tree = cover_tree.build(
            pivots[region_ids[same_dim]], threshold, radii[same_dim] + cover_tree.SLACK
        )
        same_dim = same_dim[tree.order]
        region_pairs += [
            (same_dim[i], same_dim[j])
            for i, j in cover_tree.find_similar_points(tree, tree, threshold)
        ]

    # Vectors whose dimension differs from the pivots' get dedicated shards.
    padded_sizes = np.where(region_ids < 0, -(-sizes // shard_size) * shard_size, sizes)
    region_order = np.concatenate([other_dim, same_dim])
    starts = np.zeros(len(region_ids), np.int64)
    starts[region_order] = prefix_sums(padded_sizes[region_order])[:-1]
    ranges, range_ids = np.unique(
        np.column_stack([starts, starts + sizes - 1]) // shard_size,
        axis=0,
        return_inverse=True,
    )
    is_candidate = np.zeros((len(ranges), len(ranges)), bool)
    for left, right in region_pairs:
        is_candidate[range_ids[left], range_ids[right]] = True
    left, right = np.nonzero(is_candidate)
    shard_ranges = pa.table(
        [*ranges[left].T, *ranges[right].T],
        ["one_first", "one_last", "other_first", "other_last"],
    )
    return (
        pa.table({"region": region_ids, "start": starts, "size": sizes}),
        shard_ranges,
    )


def _build_shard_tree(shard: pa.Table, threshold: float) -> pa.Table:
    """Build and serialize a shard's cover tree. It stores the raw vectors, which are often half the size of float64."""
    shard = shard.sort_by("original")
    vectors = _to_matrix(shard["embedding"].combine_chunks())
    order, _, bounds, radii = cover_tree.build(_l2_normalize(vectors), threshold)
    ids, copies = (shard[name].to_numpy()[order] for name in ("original", "copies"))
    serialized = pickle.dumps((order, vectors[order], bounds, radii, ids, copies))
    return pa.table({"shard": shard["shard"][:1], "tree": [serialized]})


def _deserialize_shard(serialized: bytes) -> _Shard:
    order, vectors, bounds, radii, ids, copies = pickle.loads(serialized)
    return _Shard(
        cover_tree.CoverTree(order, _l2_normalize(vectors), bounds, radii), ids, copies
    )


def _aggregate_links(left: _Shard, right: _Shard, threshold: float) -> pa.RecordBatch:
    """Return each linked point's count of similar rows and the minimum id in its component within this shard pair."""
    offset = 0 if left is right else len(left.ids)
    ids = np.concatenate([left.ids[:offset], right.ids])
    link_counts = np.zeros(len(ids), np.int64)
    roots = np.arange(len(ids))
    for level, rows, columns, is_linked in cover_tree.find_similar_nodes(
        left.tree, right.tree, threshold
    ):
        # Within a single shard, the traversal already visits every pair in both directions.
        sides = [
            (left, rows, 0, right, columns, is_linked),
            (right, columns, offset, left, rows, is_linked.T),
        ]
        for shard, nodes, shard_offset, partner, partner_nodes, adjacency in sides[
            : 2 if offset else 1
        ]:
            weights = np.add.reduceat(partner.copies, partner.tree.bounds[level][:-1])[
                partner_nodes
            ]
            points, node_indices = shard.tree.descendants(level, nodes)
            link_counts[shard_offset + points] += (adjacency @ weights)[node_indices]
            _union_sets(
                roots,
                shard_offset + points,
                shard_offset + shard.tree.bounds[level][nodes[node_indices]],
            )
        row_roots = roots[left.tree.bounds[level][rows]]
        col_roots = roots[offset + right.tree.bounds[level][columns]]
        row, column = np.nonzero(is_linked & (row_roots[:, None] != col_roots))
        _union_sets(roots, row_roots[row], col_roots[column])
    min_ids = ids.copy()
    np.minimum.at(min_ids, roots, ids)
    return pa.record_batch(
        {"original": ids, "links": link_counts, "leader": min_ids[roots]}
    ).filter(link_counts > 0)


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the union-find sets of each (left, right) pair in place. Paths are fully compressed on entry and exit."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots[:] = roots[roots]
