"""Point-in-polygon search over the stored places collection."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from feira.functions.polygons import polygon_contains
from feira.plans.geography import PLACES, POINT, ZIP, build_place_documents
from feira.sources.tables import Tables

# South-east Brazil excluding central Sao Paulo, as [longitude, latitude] pairs.
SOUTH_EAST_POLYGON = {
    "type": "Polygon",
    "coordinates": [
        [[-52, -28], [-42.5, -23], [-39, -12], [-46, -21], [-51, -15], [-52, -28]],
        [
            [-46.7, -23.7],
            [-46.7, -23.4],
            [-46.4, -23.4],
            [-46.4, -23.7],
            [-46.7, -23.7],
        ],
    ],
}


def places_within(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    zone: Mapping[str, object] = SOUTH_EAST_POLYGON,
) -> DataFrame:
    """Return the places inside a GeoJSON polygon, such as a carrier's service area.

    Publishes the places collection first if it is missing from the store.
    """
    tables = Tables(spark, data_dir)
    store = tables.store(store_dir)
    if PLACES not in store.snapshot():
        store.publish(PLACES, build_place_documents(tables["geolocation"]))
    points_df = store.read(PLACES).selectExpr(
        ZIP, "location.coordinates[0] AS lng", "location.coordinates[1] AS lat"
    )
    return points_df.where(polygon_contains(zone, *POINT))
