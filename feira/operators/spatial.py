"""Nearest-neighbour and radius joins between two large sets of points on the WGS84 ellipsoid.

Targets are aggregated into a hierarchical grid index. Each origin traverses it with one equi-join per
level, expanding only the cells that can be neither pruned nor accepted in full. A dense city is therefore
processed as a few cells rather than point by point. Cells are tested by their bounding box in Earth-centred
(ECEF) coordinates, so the poles and the antimeridian need no special handling.

Origins and targets have the columns ``lng`` and ``lat``. Target points must be unique.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feira.functions.geodesy import to_ecef, chord_bounds, max_candidate_chord
from feira.operators.geodesics import with_geodesic_metres
from feira.operators.sizing import (
    estimate_compute_heavy_tasks,
    materialize_unless_small,
)
from feira.sources.scratch import materialize_with_metrics

# Each level splits its parent cells 8 by 8. Cells span 45 degrees at the first level and 4 cm at the last.
BITS_PER_LEVEL = 3
LEVELS = 10

# Traversal stops at the first level with at most this many targets in every cell.
CELL_POINTS = 64

_AXES = ("x", "y", "z")
_ORIGIN = ("lng", "lat", *_AXES)


def _vector_norm_sql(template: str) -> str:
    """Build SQL for the Euclidean norm of a vector whose components are ``template`` formatted with each axis."""
    components = (template.format(axis) for axis in _AXES)
    return (
        f"sqrt({' + '.join(f'{component} * {component}' for component in components)})"
    )


_MIN_BOX_DISTANCE = _vector_norm_sql("greatest(min_{0} - {0}, {0} - max_{0}, 0D)")
_MAX_BOX_DISTANCE = _vector_norm_sql("greatest({0} - min_{0}, max_{0} - {0})")
_TARGET_DISTANCE = _vector_norm_sql("({0} - target_{0})")


def _cell_id_sql(level: str) -> str:
    """Build SQL for the ID of a point's cell at the given grid level."""
    level_bits = f"({level}) * {BITS_PER_LEVEL}"
    max_bits = LEVELS * BITS_PER_LEVEL
    column, row = (
        f"shiftright(CAST(pmod({angle}, 360D) / 360D * {2**max_bits} AS bigint), {max_bits} - {level_bits})"
        for angle in ("lng + 180D", "lat + 90D")
    )
    return f"shiftleft({column}, {level_bits}) + {row}"


class _GridIndex:
    """Index of the non-empty cells at every level, each with the bounding box and total weight of its targets."""

    def __init__(self, targets: DataFrame, weight: str = "1"):
        self._targets = materialize_unless_small(targets).withColumns(
            to_ecef("lng", "lat")
        )
        cells = (
            self._targets.selectExpr("*", f"explode(sequence(1, {LEVELS})) AS level")
            .groupBy(
                "level",
                F.expr(f"{_cell_id_sql('level - 1')} AS cell"),
                F.expr(f"{_cell_id_sql('level')} AS child"),
            )
            .agg(
                F.expr("count(*) AS points"),
                F.expr(f"sum({weight}) AS child_weight"),
                *(
                    F.expr(f"{agg_func}({axis}) AS {agg_func}_{axis}")
                    for axis in _AXES
                    for agg_func in ("min", "max")
                ),
            )
        )
        self._cells, metrics = materialize_with_metrics(
            cells,
            F.expr(f"max(if(points > {CELL_POINTS}, level, 0)) AS crowded_level"),
            F.expr("collect_set(if(level = 1, child, NULL)) AS top_cells"),
        )
        self._depth = min((metrics["crowded_level"] or 0) + 1, LEVELS)
        self._top_cells = sorted(metrics["top_cells"])

    def start(self, origins: DataFrame) -> DataFrame:
        """Pair each distinct origin with every non-empty top-level ``cell``, of which there are at most 40."""
        distinct_origins = (
            origins.select("lng", "lat")
            .repartition(estimate_compute_heavy_tasks(origins), "lng", "lat")
            .distinct()
        )
        top_cells = F.lit(self._top_cells).cast("array<bigint>")
        return distinct_origins.withColumns(to_ecef("lng", "lat")).withColumn(
            "cell", F.explode(top_cells)
        )

    def children(self) -> Iterator[DataFrame]:
        """Yield the cells of each level below the top, with their ID as ``child`` and their parent's as ``cell``."""
        for level in range(2, self._depth + 1):
            yield self._cells.where(F.col("level") == level)

    def targets(self) -> DataFrame:
        """Return the targets with their ``cell`` at the deepest level traversed."""
        indexed_targets = self._targets.withColumn(
            "cell", F.expr(_cell_id_sql(str(self._depth)))
        )
        return indexed_targets.withColumnsRenamed(
            {name: f"target_{name}" for name in _ORIGIN}
        )


def find_nearest_target(
    origins: DataFrame, targets: DataFrame, label: str
) -> DataFrame:
    """Return each origin point with the ``label`` of its nearest target and the distance in ``metres``.

    Ties are broken by the smallest label.
    """
    grid_index = _GridIndex(targets)
    origin_window = Window.partitionBy("lng", "lat")

    def prune_candidates(
        candidates: DataFrame, min_distance: str, max_distance: str
    ) -> DataFrame:
        """Drop the candidates that are guaranteed to be farther than another candidate for the same origin."""
        return (
            candidates.selectExpr(
                "*", f"{min_distance} AS least", f"{max_distance} AS most"
            )
            .where("least <= bound")
            .withColumn("bound", max_candidate_chord(F.min("most").over(origin_window)))
            .where("least <= bound")
        )

    frontier = grid_index.start(origins).withColumn("bound", F.lit(float("inf")))
    for children in grid_index.children():
        candidate_cells = prune_candidates(
            frontier.join(children, "cell"), _MIN_BOX_DISTANCE, _MAX_BOX_DISTANCE
        )
        frontier = candidate_cells.selectExpr(*_ORIGIN, "bound", "child AS cell")
    candidate_targets = prune_candidates(
        frontier.join(grid_index.targets(), "cell"), _TARGET_DISTANCE, _TARGET_DISTANCE
    )
    distances = with_geodesic_metres(
        candidate_targets, ("lng", "lat"), ("target_lng", "target_lat")
    )
    nearest = distances.groupBy("lng", "lat").agg(
        F.min(F.struct("metres", label)).alias("nearest")
    )
    return nearest.select("lng", "lat", "nearest.*")


def sum_weight_within_radius(
    origins: DataFrame, targets: DataFrame, weight: str, radius_metres: float
) -> DataFrame:
    """Return each origin point with the total ``weight`` of the targets at most ``radius_metres`` away.

    Origins with no target within the radius may be omitted.
    """
    grid_index = _GridIndex(targets, weight)
    inner_chord, outer_chord = chord_bounds(radius_metres)

    # A cell fully within the radius is not expanded: it keeps its weight and gets a negative ID that matches no join key.
    frontier = grid_index.start(origins).selectExpr("*", "0L AS settled")
    for children in grid_index.children():
        frontier = (
            frontier.join(children, "cell", "left")
            .where(f"cell < 0 OR {_MIN_BOX_DISTANCE} <= {outer_chord!r}D")
            .selectExpr("*", f"{_MAX_BOX_DISTANCE} <= {inner_chord!r}D AS whole")
            .selectExpr(
                *_ORIGIN,
                "if(whole, -1 - child, coalesce(child, cell)) AS cell",
                "if(whole, child_weight, settled) AS settled",
            )
        )

    # Chord distance classifies all targets except those near the boundary. Only those need a geodesic distance.
    pairs = (
        frontier.join(grid_index.targets(), "cell", "left")
        .where(f"cell < 0 OR {_TARGET_DISTANCE} <= {outer_chord!r}D")
        .selectExpr("*", f"cell < 0 OR {_TARGET_DISTANCE} <= {inner_chord!r}D AS sure")
    )
    start, end = (
        (f"if(sure, NULL, {prefix}lng)", f"if(sure, NULL, {prefix}lat)")
        for prefix in ("", "target_")
    )
    return (
        with_geodesic_metres(pairs, start, end)
        .where(F.col("sure") | (F.col("metres") <= radius_metres))
        .groupBy("lng", "lat")
        .agg(F.expr(f"sum(if(cell < 0, settled, {weight})) AS {weight}"))
    )
