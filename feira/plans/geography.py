"""Geospatial queries on customer locations and their distances to warehouses and sellers.

Customers and sellers are geocoded by postal prefix. Geometry is computed once per prefix and then joined to
customers, so its cost does not grow with the customer count. Distances are geodesics on the WGS84 ellipsoid unless
noted otherwise. Warehouses are read from the stored warehouse table unless the caller provides them.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import asdict, replace

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from feira.domain import (
    CITY_MAX_LENGTH,
    BRAZIL_BBOX,
    BRAZIL_BBOX_WITH_MARGIN,
    MAIN_WAREHOUSE,
    STATE_MAX_LENGTH,
    WAREHOUSES,
    Warehouse,
)
from feira.functions.constants import struct_array_literal
from feira.functions.geodesy import (
    MIN_CURVATURE_RADIUS,
    geojson_point,
    great_circle_metres,
    great_circle_sql,
)
from feira.functions.text import truncate_text
from feira.operators.geodesics import with_geodesic_metres
from feira.operators.groups import first_per_key, top_per_key
from feira.operators.ordering import with_position
from feira.operators.quantiles import Quantile, group_quantiles
from feira.operators.sizing import materialize_unless_small
from feira.operators.spatial import find_nearest_target, sum_weight_within_radius
from feira.sources.scratch import create_literal_df, materialize
from feira.sources.tables import Tables

ZIP = "zip_code_prefix"
POINT = ("lng", "lat")
PLACES = "places"
NEARBY_KM = 50

WAREHOUSE_TABLE = "warehouses"
_WAREHOUSE_SCHEMA = (
    "name string, lng double, lat double, active boolean,"
    " address struct<street:string,city:string,state:string,zip_code:string,country:string>"
)

# Maximum number of sites for a brute-force comparison against every prefix.
FEW_SITES = 256

# Shipping costs a base fee plus a rate per kilometre.
BASE_FEE = 5.00
FEE_PER_KM = 0.50


def get_address_samples(geolocation: DataFrame) -> DataFrame:
    """Return the geolocation table with the ``geolocation_`` prefix stripped from its column names."""
    return geolocation.toDF(
        *(name.removeprefix("geolocation_") for name in geolocation.columns)
    )


def compute_median_points(geolocation: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute the median latitude and longitude per prefix. Medians are robust to outliers."""
    medians = {"lat": Quantile("lat", 0.5), "lng": Quantile("lng", 0.5)}
    return group_quantiles(
        get_address_samples(geolocation), [ZIP], medians, *extra_aggs
    )


def compute_prefix_points(geolocation: DataFrame) -> DataFrame:
    """Compute median coordinates per postal prefix, keeping those inside Brazil's bounding box."""
    return compute_median_points(geolocation).where(BRAZIL_BBOX.holds("lat", "lng"))


def get_or_compute_prefix_points(tables: Tables) -> DataFrame:
    """Return the stored coordinates per postal prefix if available, otherwise compute them from the raw samples."""
    if (
        tables.is_stored("geolocation")
        and ZIP in (stored_points := tables.stored.read("geolocation")).columns
    ):
        return stored_points.select(ZIP, "lat", "lng")
    return compute_prefix_points(tables["geolocation"])


def build_place_documents(geolocation: DataFrame) -> DataFrame:
    """Build one GeoJSON document per postal prefix from its first sample inside Brazil's padded bounding box."""
    valid_samples = get_address_samples(geolocation).where(
        BRAZIL_BBOX_WITH_MARGIN.holds("lat", "lng")
    )
    return first_per_key(valid_samples, [ZIP], "line_no").select(
        ZIP,
        truncate_text("city", CITY_MAX_LENGTH).alias("city"),
        truncate_text("state", STATE_MAX_LENGTH).alias("state"),
        geojson_point("lng", "lat").alias("location"),
    )


def create_warehouse_df(
    spark: SparkSession, warehouses: Sequence[Warehouse]
) -> DataFrame:
    """Create a DataFrame with the warehouse table schema, deduplicating by name and keeping the first occurrence."""
    rows_by_name = {
        warehouse.name: list(asdict(warehouse).values())
        for warehouse in reversed(warehouses)
    }
    return create_literal_df(spark, rows_by_name.values(), _WAREHOUSE_SCHEMA)


def get_active_warehouses(
    tables: Tables, warehouses: Sequence[Warehouse] | None = None
) -> DataFrame:
    """Return each active ``warehouse`` with its coordinates.

    Uses ``warehouses`` if provided, falling back to the stored table and then to the three default warehouses.
    """
    if warehouses is None:
        sites = tables.stored_or(
            WAREHOUSE_TABLE, lambda: create_warehouse_df(tables.spark, WAREHOUSES)
        )
    else:
        sites = create_warehouse_df(tables.spark, warehouses)
    return sites.where("active").selectExpr("name AS warehouse", *POINT)


def compute_prefix_distances(points: DataFrame, sites: DataFrame) -> DataFrame:
    """Compute the distance in ``metres`` from each prefix to each ``warehouse``.

    Up to ``FEW_SITES`` sites are inlined in the query plan as literals. Larger sets are joined in hash buckets.
    """
    sites = sites.toDF("warehouse", "site_lng", "site_lat")
    if len(site_rows := sites.take(FEW_SITES + 1)) <= FEW_SITES:
        pairs = points.select(
            "*", F.inline(_warehouse_literals([Warehouse(*site) for site in site_rows]))
        )
    else:
        num_blocks = math.ceil(sites.count() / FEW_SITES)
        replicated_points = points.withColumn(
            "block", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
        )
        pairs = replicated_points.join(
            sites.withColumn("block", F.pmod(F.hash("warehouse"), F.lit(num_blocks))),
            "block",
        )
    return with_geodesic_metres(pairs, POINT, ("site_lng", "site_lat")).select(
        ZIP, "warehouse", "metres"
    )


def find_nearest_warehouses(points: DataFrame, sites: DataFrame) -> DataFrame:
    """Find each prefix's nearest ``warehouse`` and its distance in ``metres``. Ties are broken by name, ascending."""
    if len(sites.take(FEW_SITES + 1)) <= FEW_SITES:
        return top_per_key(
            compute_prefix_distances(points, sites), [ZIP], ["metres", "warehouse"], 1
        ).drop("position")
    points = materialize(points)
    sites = sites.groupBy(*POINT).agg(F.min("warehouse").alias("warehouse"))
    return points.join(
        find_nearest_target(points, sites, "warehouse"), list(POINT)
    ).select(ZIP, "warehouse", "metres")


def warehouse_distances(
    spark: SparkSession, data_dir: str, warehouses: Sequence[Warehouse] | None = None
) -> DataFrame:
    """Return the distance from every geocoded customer to every active warehouse, ranked nearest first.

    The ranking gives dispatch a fallback order when the nearest warehouse is out of stock. A customer is
    geocoded if their postal prefix has coordinates.
    """
    tables = Tables(spark, data_dir)
    position = F.row_number().over(
        Window.partitionBy(ZIP).orderBy("metres", "warehouse")
    )
    prefix_distances = compute_prefix_distances(
        get_or_compute_prefix_points(tables), get_active_warehouses(tables, warehouses)
    ).withColumn("position", position)
    output_cols = (
        "customer_id",
        "warehouse",
        "customer_state",
        "distance_m",
        "distance_km",
        "position",
    )
    return _join_customer_distances(tables, prefix_distances).select(*output_cols)


def nearest_warehouse(
    spark: SparkSession, data_dir: str, warehouses: Sequence[Warehouse] | None = None
) -> DataFrame:
    """Return the nearest active warehouse for each geocoded customer, with no distance limit."""
    tables = Tables(spark, data_dir)
    customer_distances = _join_customer_distances(
        tables,
        find_nearest_warehouses(
            get_or_compute_prefix_points(tables),
            get_active_warehouses(tables, warehouses),
        ),
    )
    return customer_distances.select(
        "customer_id", "customer_state", "warehouse", "distance_m", "distance_km"
    )


def _join_customer_distances(tables: Tables, prefix_distances: DataFrame) -> DataFrame:
    distance_exprs = (
        "metres AS distance_m",
        "CAST(metres / 1000 AS decimal(10,2)) AS distance_km",
    )
    return get_customer_locations(tables).join(
        materialize_unless_small(
            prefix_distances.selectExpr("* EXCEPT (metres)", *distance_exprs)
        ),
        ZIP,
    )


def customers_near_warehouse(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse = MAIN_WAREHOUSE,
    radius_km: float = NEARBY_KM,
) -> DataFrame:
    """Return the customers within ``radius_km`` of a warehouse, with their distances.

    These customers could be served by a local courier. Location is based on postal prefix, not the entered city name.
    """
    tables = Tables(spark, data_dir)
    lat_delta = math.degrees(radius_km * 1000 / MIN_CURVATURE_RADIUS)
    candidates = get_or_compute_prefix_points(tables).where(
        F.col("lat").between(warehouse.lat - lat_delta, warehouse.lat + lat_delta)
    )
    distances = with_geodesic_metres(candidates, POINT, warehouse.point)
    nearby = distances.where(F.col("metres") <= radius_km * 1000).selectExpr(
        ZIP, "metres / 1000 AS dist_km"
    )
    return (
        get_customer_locations(tables)
        .join(materialize_unless_small(nearby), ZIP)
        .drop(ZIP)
    )


def places_near(
    spark: SparkSession,
    data_dir: str,
    lng: float = MAIN_WAREHOUSE.lng,
    lat: float = MAIN_WAREHOUSE.lat,
    radius_km: float = NEARBY_KM,
) -> DataFrame:
    """Return the places within ``radius_km`` of a point by great-circle distance, ranked nearest first."""
    tables = Tables(spark, data_dir)
    nearby = (
        tables.stored_or(PLACES, lambda: build_place_documents(tables["geolocation"]))
        .selectExpr(
            ZIP, "location.coordinates[0] AS lng", "location.coordinates[1] AS lat"
        )
        .withColumn("distance_m", great_circle_metres((lng, lat), POINT))
        .where(F.col("distance_m") <= radius_km * 1000)
    )
    return with_position(nearby, ["distance_m", ZIP])


def shipping_cost_sql(distance_km: str) -> str:
    """Build the SQL expression for shipping cost by distance. A null distance yields the base fee."""
    return f"CAST({BASE_FEE}D + {FEE_PER_KM}D * coalesce({distance_km}, 0D) AS decimal(10,2))"


def compute_shipping_distances(
    tables: Tables, warehouses: Sequence[Warehouse] | None = None
) -> DataFrame:
    """Compute ``nearest_km`` and ``km_from`` (a map of active warehouse to distance) for each prefix."""
    return (
        compute_prefix_distances(
            get_or_compute_prefix_points(tables),
            get_active_warehouses(tables, warehouses),
        )
        .groupBy(ZIP)
        .agg(
            F.expr("min(metres) / 1000 AS nearest_km"),
            F.expr(
                "map_from_entries(collect_list(struct(warehouse, metres / 1000))) AS km_from"
            ),
        )
    )


def quote_shipping(
    requests: DataFrame, tables: Tables, warehouses: Sequence[Warehouse] | None = None
) -> DataFrame:
    """Add ``km`` and ``cost`` columns to requests containing ``customer_id`` and ``warehouse``.

    A null ``warehouse`` selects the nearest one. The cost defaults to the base fee for an unknown customer, an
    unknown prefix or an inactive warehouse.
    """
    return (
        requests.join(
            get_customer_locations(tables).select("customer_id", ZIP),
            "customer_id",
            "left",
        )
        .join(
            materialize_unless_small(compute_shipping_distances(tables, warehouses)),
            ZIP,
            "left",
        )
        .selectExpr(
            *requests.columns,
            "if(warehouse IS NULL, nearest_km, km_from[warehouse]) AS km",
        )
        .selectExpr("*", f"{shipping_cost_sql('km')} AS cost")
    )


def shipping_costs(
    spark: SparkSession,
    data_dir: str,
    chosen: str = "RJ",
    warehouses: Sequence[Warehouse] | None = None,
) -> DataFrame:
    """Compute each customer's shipping cost from the nearest warehouse and from the ``chosen`` warehouse.

    Customers who cannot be geocoded have null distances and pay the base fee.
    """
    tables = Tables(spark, data_dir)
    origins = ("nearest", "chosen")
    prefix_costs = (
        compute_shipping_distances(tables, warehouses)
        .select(ZIP, "nearest_km", F.col("km_from")[chosen].alias("chosen_km"))
        .selectExpr(
            "*",
            *(
                f"{shipping_cost_sql(f'{origin}_km')} AS {origin}_cost"
                for origin in origins
            ),
        )
    )
    cost_exprs = (
        f"coalesce({origin}_cost, {shipping_cost_sql('NULL')}) AS {origin}_cost"
        for origin in origins
    )
    customer_costs = get_customer_locations(tables).join(
        materialize_unless_small(prefix_costs), ZIP, "left"
    )
    return customer_costs.selectExpr(
        "customer_id", "nearest_km", "chosen_km", *cost_exprs
    )


def nearest_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nearest seller for each geocoded customer, with no distance limit.

    Ties are broken by lowest seller ID. Both sides can be large, so they are deduplicated by coordinates before
    the spatial join.
    """
    tables = Tables(spark, data_dir)
    points = materialize(get_or_compute_prefix_points(tables))
    min_seller_ids = (
        _get_seller_locations(tables)
        .groupBy(ZIP)
        .agg(F.min("seller_id").alias("seller_id"))
    )
    seller_points = (
        points.join(min_seller_ids, ZIP)
        .groupBy(*POINT)
        .agg(F.min("seller_id").alias("seller_id"))
    )
    nearest = points.join(
        find_nearest_target(points, seller_points, "seller_id"), list(POINT)
    )
    nearest_by_prefix = nearest.selectExpr(
        ZIP, "seller_id", "metres / 1000 AS distance_km"
    )
    return (
        get_customer_locations(tables)
        .join(materialize_unless_small(nearest_by_prefix), ZIP)
        .select("customer_id", "seller_id", "distance_km")
    )


def seller_reach(
    spark: SparkSession, data_dir: str, radius_km: int = NEARBY_KM
) -> DataFrame:
    """Count the customers within ``radius_km`` of each geocoded seller.

    This measures a seller's local market. A customer counts towards every seller in range, but individual
    customer-seller pairs are never generated.
    """
    tables = Tables(spark, data_dir)
    points = materialize(get_or_compute_prefix_points(tables))
    sellers = _get_seller_locations(tables)
    seller_points = points.join(sellers.select(ZIP).distinct(), ZIP, "left_semi")
    customer_points = (
        points.join(count_customers_per_prefix(tables), ZIP)
        .groupBy(*POINT)
        .agg(F.sum("customers").alias("customers"))
    )
    nearby_counts = sum_weight_within_radius(
        seller_points, customer_points, "customers", radius_km * 1000.0
    )
    counts_by_prefix = seller_points.join(
        nearby_counts, list(POINT), "left"
    ).selectExpr(ZIP, f"coalesce(customers, 0) AS customers_within_{radius_km}km")
    return sellers.join(materialize_unless_small(counts_by_prefix), ZIP).select(
        "seller_id", *counts_by_prefix.columns
    )


def warehouse_siting(
    spark: SparkSession,
    data_dir: str,
    warehouses: Sequence[Warehouse] | None = None,
    moves: int = 10,
) -> DataFrame:
    """Optimise warehouse locations by iteratively moving each to the centroid of its assigned customers.

    Runs up to ``moves`` iterations of k-means with great-circle distance, using one weighted point per prefix.
    Warehouses with no assigned customers keep their location.
    """
    tables = Tables(spark, data_dir)
    customer_points = materialize(
        get_or_compute_prefix_points(tables).join(
            count_customers_per_prefix(tables), ZIP
        )
    )
    sites = [
        Warehouse(*site)
        for site in sorted(get_active_warehouses(tables, warehouses).collect())
    ]
    centroids = {}
    for _ in range(moves):
        centroids = _compute_centroids(customer_points, sites)
        updated_sites = [
            (
                replace(
                    site, lng=centroids[site.name].lng, lat=centroids[site.name].lat
                )
                if site.name in centroids
                else site
            )
            for site in sites
        ]
        if updated_sites == sites:
            break
        sites = updated_sites
    rows = [
        (
            site.name,
            *site.point,
            centroids[site.name].customers if site.name in centroids else 0,
        )
        for site in sites
    ]
    return create_literal_df(
        spark, rows, "warehouse string, lng double, lat double, customers bigint"
    )


def _compute_centroids(
    customer_points: DataFrame, sites: Sequence[Warehouse]
) -> dict[str, Row]:
    """Assign customers to their nearest site and return each non-empty cluster's customer count and centroid."""
    distance_sql = great_circle_sql(POINT, ("site.site_lng", "site.site_lat"))
    nearest_site_sql = f"array_min(transform(sites, site -> named_struct('metres', {distance_sql}, 'name', site.warehouse))).name"
    # Decimal sums are independent of row order, so the convergence check can use exact equality.
    weighted_sums = {
        axis: f"sum(CAST({axis} AS decimal(18,15)) * CAST(customers AS decimal(12,0)))"
        for axis in POINT
    }
    means = (
        F.expr(f"CAST({total} AS double) / sum(customers) AS {axis}")
        for axis, total in weighted_sums.items()
    )
    clusters = customer_points.withColumn("sites", _warehouse_literals(sites)).groupBy(
        F.expr(nearest_site_sql).alias("warehouse")
    )
    return {
        row.warehouse: row
        for row in clusters.agg(F.sum("customers").alias("customers"), *means).collect()
    }


def get_customer_locations(tables: Tables) -> DataFrame:
    return tables["customers"].selectExpr(
        "customer_id", "customer_state", f"customer_zip_code_prefix AS {ZIP}"
    )


def count_customers_per_prefix(tables: Tables) -> DataFrame:
    return (
        get_customer_locations(tables).groupBy(ZIP).agg(F.count("*").alias("customers"))
    )


def _get_seller_locations(tables: Tables) -> DataFrame:
    return tables["sellers"].selectExpr("seller_id", f"seller_zip_code_prefix AS {ZIP}")


def _warehouse_literals(warehouses: Sequence[Warehouse]) -> Column:
    records = (
        {"warehouse": site.name, "site_lng": site.lng, "site_lat": site.lat}
        for site in warehouses
    )
    return struct_array_literal(
        records, "warehouse string, site_lng double, site_lat double"
    )
