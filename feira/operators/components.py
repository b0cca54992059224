"""Connected components using randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feira.operators.salting import auto_salted_join, salted_join
from feira.operators.sizing import materialize_unless_small
from feira.session import max_group_rows
from feira.sources.scratch import materialize, materialize_with_metrics

EDGES_PER_TASK = 100_000


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each ``node`` in the (``left``, ``right``) edge list with the smallest node id in its ``component``.

    Each node is first contracted into its smallest neighbour, which resolves stars and cliques immediately. While edges
    remain, each node is contracted into the neighbour with the smallest hash. This shrinks even a long chain by a
    constant factor, so the iteration count is logarithmic. No task holds an entire component or adjacency list.
    """
    edges_df, num_partitions = _materialize_edges(edges_df.select("left", "right"))
    initial_labels_df, edges_df = _contract(edges_df, num_partitions, F.col("leader"))
    label_mappings = []
    while (remaining := _materialize_edges(edges_df))[1]:
        labels_df, edges_df = _contract(
            *remaining, F.xxhash64(F.lit(len(label_mappings)), "leader")
        )
        label_mappings.append(labels_df)
    if not label_mappings:
        return initial_labels_df.toDF("node", "component")
    merged_df = _coalesce_and_materialize(
        reduce(lambda acc, df: _propagate_labels(df, acc), reversed(label_mappings)),
        num_partitions,
    )
    component_ids_df = materialize_unless_small(
        merged_df.groupBy("leader").agg(F.min("node").alias("name"))
    )
    final_labels_df = auto_salted_join(merged_df, component_ids_df, ["leader"]).select(
        "node", F.col("name").alias("leader")
    )
    return _coalesce_and_materialize(
        _propagate_labels(initial_labels_df, final_labels_df).toDF("node", "component"),
        num_partitions,
    )


def _materialize_edges(edges_df: DataFrame) -> tuple[DataFrame, int]:
    """Return the materialized edges and their target partition count (0 if empty). Late iterations need very few."""
    edges_df, metrics = materialize_with_metrics(edges_df, F.count("*").alias("count"))
    num_partitions = math.ceil(
        metrics["count"] / min(EDGES_PER_TASK, max_group_rows(edges_df.sparkSession))
    )
    return edges_df.coalesce(max(num_partitions, 1)), num_partitions


def _coalesce_and_materialize(df: DataFrame, num_partitions: int) -> DataFrame:
    return materialize(df.coalesce(max(num_partitions, 1)))


def _contract(
    edges_df: DataFrame, num_partitions: int, rank: Column
) -> tuple[DataFrame, DataFrame]:
    """Return each node's ``leader`` (lowest ``rank`` among itself and its neighbours) and the edges between leaders."""
    endpoints = F.explode(F.array("left", "right"))
    neighbours_df = edges_df.withColumn("node", endpoints).select(
        "node", endpoints.alias("leader")
    )
    nodes_df = _coalesce_and_materialize(
        neighbours_df.groupBy("node").agg(
            F.min_by("leader", rank).alias("leader"), F.count("*")
        ),
        num_partitions,
    )
    labels_df = nodes_df.select("node", "leader")
    degrees_df = nodes_df.drop("leader")
    edge = F.struct("left", "right")
    for join_key, label_col in {"left": "one", "right": "other"}.items():
        lookup_df = labels_df.toDF(join_key, label_col)
        edges_df = (
            salted_join(edges_df, lookup_df, [join_key], degrees_df, edge)
            if num_partitions > 1
            else edges_df.join(lookup_df, join_key)
        )
    contracted_df = edges_df.where("one != other").select(
        F.least("one", "other"), F.greatest("one", "other")
    )
    return labels_df, contracted_df.toDF("left", "right").distinct()


def _propagate_labels(labels_df: DataFrame, next_labels_df: DataFrame) -> DataFrame:
    """Remap each leader in ``labels_df`` through ``next_labels_df``, leaving unmatched leaders unchanged."""
    joined_df = auto_salted_join(
        labels_df, next_labels_df.toDF("leader", "successor"), ["leader"], "left"
    )
    return joined_df.select("node", F.coalesce("successor", "leader").alias("leader"))
