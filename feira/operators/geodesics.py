"""Geodesic distances on the WGS84 ellipsoid, using Vincenty's inverse method (1975).

The method iteratively refines ``omega``, the longitude difference on an auxiliary sphere, until it corresponds to
the difference on the ellipsoid. Each step is a separate projection, so the calculation stays in codegen and every
term is evaluated once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from feira.functions.geodesy import (
    EQUATORIAL_RADIUS,
    FLATTENING,
    POLAR_RADIUS,
    SECOND_ECCENTRICITY_SQUARED,
    Point,
    coordinates_sql,
)

# Each iteration adds about 2.5 digits of precision, and the final correction doubles the number of correct digits.
VINCENTY_ITERATIONS = 2

_F = f"{FLATTENING!r}D"
_ENDPOINT_COLUMNS = ("sin_u1", "cos_u1", "sin_u2", "cos_u2", "lng_span")

_ARC = (
    "hypot(cos_u2 * sin(omega), cos_u1 * sin_u2 - sin_u1 * cos_u2 * cos(omega)) AS sin_arc",
    "sin_u1 * sin_u2 + cos_u1 * cos_u2 * cos(omega) AS cos_arc",
    "atan2(sin_arc, cos_arc) AS arc",
    "if(sin_arc = 0, 0D, cos_u1 * cos_u2 * sin(omega) / sin_arc) AS sin_azimuth",
    "1 - sin_azimuth * sin_azimuth AS cos2_azimuth",
    "if(cos2_azimuth <= 0, 0D, cos_arc - 2 * sin_u1 * sin_u2 / cos2_azimuth) AS cos_mid",
    "cos_arc * (2 * cos_mid * cos_mid - 1) AS second_term",
)

_C = f"({_F} / 16 * cos2_azimuth * (4 + {_F} * (4 - 3 * cos2_azimuth)))"
_NEXT_OMEGA = f"lng_span + (1 - {_C}) * {_F} * sin_azimuth * (arc + {_C} * sin_arc * (cos_mid + {_C} * second_term))"

_SERIES = (
    f"cos2_azimuth * {SECOND_ECCENTRICITY_SQUARED!r}D AS u_squared",
    "1 + u_squared / 16384 * (4096 + u_squared * (u_squared * (320 - 175 * u_squared) - 768)) AS series_a",
    "u_squared / 1024 * (256 + u_squared * (u_squared * (74 - 47 * u_squared) - 128)) AS series_b",
    "cos_mid * (4 * sin_arc * sin_arc - 3) * (4 * cos_mid * cos_mid - 3) AS third_term",
)

# Geodesic length for the current omega, corrected for the longitude residual using Clairaut's relation.
_METRES = (
    f"{POLAR_RADIUS!r}D * series_a"
    " * (arc - series_b * sin_arc * (cos_mid + series_b / 4 * (second_term - series_b / 6 * third_term)))"
    f" + {EQUATORIAL_RADIUS!r}D * sin_azimuth * ({_NEXT_OMEGA} - omega)"
)


def with_geodesic_metres(pairs_df: DataFrame, start: Point, end: Point) -> DataFrame:
    """Add a ``metres`` column with the geodesic distance from ``start`` to ``end``, or null if any coordinate is null.

    Accurate to 0.1 mm, except for nearly antipodal points.
    """
    (lng1, lat1), (lng2, lat2) = coordinates_sql(start), coordinates_sql(end)
    reduced_latitudes = (
        f"{function}(atan((1 - {_F}) * tan(radians({lat})))) AS {function}_{name}"
        for name, lat in (("u1", lat1), ("u2", lat2))
        for function in ("sin", "cos")
    )
    delta_lng = f"radians({lng2} - {lng1})"
    df = pairs_df.selectExpr(
        "*",
        _with_optimizer_barrier(
            *reduced_latitudes, f"{delta_lng} AS lng_span", f"{delta_lng} AS omega"
        ),
    )
    for _ in range(VINCENTY_ITERATIONS):
        df = df.selectExpr("*", *_ARC).selectExpr(
            *pairs_df.columns, *_ENDPOINT_COLUMNS, f"{_NEXT_OMEGA} AS omega"
        )
    return df.selectExpr("*", *_ARC, *_SERIES).selectExpr(
        *pairs_df.columns, _with_optimizer_barrier(f"{_METRES} AS metres")
    )


def _with_optimizer_barrier(*columns: str) -> str:
    """Wrap the columns in a generator expression, which is opaque to the optimizer.

    With constant points or a filter on the result, Catalyst would otherwise collapse all projections into a single
    expression that inlines each term at every use, growing about 100x per iteration.
    """
    return f"inline(array(struct({', '.join(columns)})))"
