"""DuckDB SQL versions of the geospatial queries, computing distances for all candidate point pairs."""

from __future__ import annotations

PREFIX_POINTS = """(
    SELECT geolocation_zip_code_prefix AS zip, median(geolocation_lat) AS lat, median(geolocation_lng) AS lng
    FROM geolocation GROUP BY 1 HAVING lat BETWEEN -33.75 AND 5.27 AND lng BETWEEN -73.99 AND -34.73
)"""

FIRST_PLAUSIBLE_SAMPLES = """(
    SELECT geolocation_zip_code_prefix AS zip_code_prefix, geolocation_lat AS lat, geolocation_lng AS lng,
        geolocation_city AS city, geolocation_state AS state
    FROM geolocation WHERE lat BETWEEN -34 AND 5.3 AND lng BETWEEN -74 AND -34
    QUALIFY row_number() OVER (PARTITION BY geolocation_zip_code_prefix ORDER BY line_no) = 1
)"""

_WAREHOUSES = """(
    VALUES ('SP', -46.6333e0, -23.5505e0), ('RJ', -43.2096e0, -22.9035e0), ('BH', -43.9352e0, -19.9167e0)
) warehouses(warehouse, lng2, lat2)"""

_SPHERE_METRES = """2 * 6378100 * asin(sqrt(
    pow(sin(radians(lat2 - lat) / 2), 2) + cos(radians(lat)) * cos(radians(lat2)) * pow(sin(radians(lng2 - lng) / 2), 2)
))"""


def _geodesic_distance_sql(pairs: str) -> str:
    """Build SQL that adds the Vincenty distance in ``metres`` from (lng, lat) to (lng2, lat2) to ``pairs``."""
    return f"""(
    WITH RECURSIVE pairs AS MATERIALIZED (SELECT *, row_number() OVER () AS pair FROM ({pairs})),
    steps(pair, step, u1, u2, span, lam, metres) AS (
        SELECT pair, 0, atan((1 - f) * tan(radians(lat))), atan((1 - f) * tan(radians(lat2))),
            radians(lng2 - lng), radians(lng2 - lng), 0e0
        FROM (SELECT *, 1 / 298.257223563e0 AS f FROM pairs)
        UNION ALL
        SELECT pair, step + 1, u1, u2, span,
            span + (1 - c) * f * az * (arc + c * s * (m + c * cos(arc) * (2 * m * m - 1))),
            6378137 * (1 - f) * a * (arc - b * s * (m + b / 4 * (
                cos(arc) * (2 * m * m - 1) - b / 6 * m * (4 * s * s - 3) * (4 * m * m - 3))))
        FROM (
            SELECT *, (1 + k * k / 4) / (1 - k) AS a, k * (1 - 3 * k * k / 8) AS b FROM (
                SELECT *, cos(arc) - 2 * sin(u1) * sin(u2) / (1 - az * az) AS m,
                    f / 16 * (1 - az * az) * (4 + f * (1 + 3 * az * az)) AS c,
                    1 - 2 / (sqrt(1 + (1 - az * az) * (pow(1 - f, -2) - 1)) + 1) AS k
                FROM (
                    SELECT *, atan2(s, sin(u1) * sin(u2) + cos(u1) * cos(u2) * cos(lam)) AS arc,
                        if(s = 0, 0, cos(u1) * cos(u2) * sin(lam) / s) AS az
                    FROM (
                        SELECT *, 1 / 298.257223563e0 AS f, sqrt(
                            pow(cos(u2) * sin(lam), 2) + pow(cos(u1) * sin(u2) - sin(u1) * cos(u2) * cos(lam), 2)) AS s
                        FROM steps WHERE step < 8))))
    )
    SELECT pairs.*, metres FROM pairs JOIN steps USING (pair) WHERE step = 8
    )"""


_PREFIX_DISTANCES = _geodesic_distance_sql(f"FROM {PREFIX_POINTS}, {_WAREHOUSES}")
_CUSTOMER_DISTANCES = (
    f"customers JOIN {_PREFIX_DISTANCES} ON zip = customer_zip_code_prefix"
)

_SELLER_POINTS = f"""(
    SELECT zip AS shop_zip, lng AS lng2, lat AS lat2, min(seller_id) AS seller_id
    FROM sellers JOIN {PREFIX_POINTS} ON zip = seller_zip_code_prefix GROUP BY 1, 2, 3
)"""

# Great-circle distance is within 1% of the ellipsoidal distance, so it can be used to prune most pairs.
_APPROX_DISTANCE_PAIRS = (
    f"SELECT *, {_SPHERE_METRES} AS rough FROM {PREFIX_POINTS}, {_SELLER_POINTS}"
)

WAREHOUSE_DISTANCES = f"""
SELECT customer_id, warehouse, customer_state, metres AS distance_m,
    CAST(metres / 1000 AS DECIMAL(10,2)) AS distance_km,
    row_number() OVER (PARTITION BY customer_id ORDER BY metres, warehouse) AS position
FROM {_CUSTOMER_DISTANCES}
"""

NEAREST_WAREHOUSE = f"""
SELECT customer_id, customer_state, warehouse, distance_m, distance_km FROM ({WAREHOUSE_DISTANCES}) WHERE position = 1
"""

CUSTOMERS_NEAR_WAREHOUSE = f"""
SELECT customer_id, customer_state, metres / 1000 AS dist_km
FROM {_CUSTOMER_DISTANCES} WHERE warehouse = 'SP' AND metres <= 50000
"""

WAREHOUSE_COVERAGE = f"""
SELECT warehouse, 'POINT(' || lng2 || ' ' || lat2 || ')' AS location_text, metres / 1000 AS km_from_sp,
    coalesce(nearby, 0) AS customers_within_50km
FROM {_geodesic_distance_sql(f"SELECT *, -46.6333e0 AS lng, -23.5505e0 AS lat FROM {_WAREHOUSES}")}
    LEFT JOIN (SELECT warehouse, count(*) AS nearby FROM {_CUSTOMER_DISTANCES} WHERE metres <= 50000 GROUP BY 1)
    USING (warehouse)
"""

PLACES_NEAR = f"""
SELECT *, row_number() OVER (ORDER BY distance_m, zip_code_prefix) AS position FROM (
    SELECT zip_code_prefix, lng, lat, {_SPHERE_METRES} AS distance_m
    FROM (SELECT *, -46.6333e0 AS lng2, -23.5505e0 AS lat2 FROM {FIRST_PLAUSIBLE_SAMPLES})
) WHERE distance_m <= 50000
"""

SHIPPING_COSTS = f"""
SELECT *, CAST(5 + 0.5 * coalesce(nearest_km, 0) AS DECIMAL(10,2)) AS nearest_cost,
    CAST(5 + 0.5 * coalesce(chosen_km, 0) AS DECIMAL(10,2)) AS chosen_cost
FROM (
    SELECT customer_id, min(metres) / 1000 AS nearest_km, min(metres) FILTER (warehouse = 'RJ') / 1000 AS chosen_km
    FROM customers LEFT JOIN {_PREFIX_DISTANCES} ON zip = customer_zip_code_prefix GROUP BY 1
)
"""

NEAREST_SELLER = f"""
SELECT customer_id, seller_id, metres / 1000 AS distance_km FROM customers JOIN (
    FROM {_geodesic_distance_sql(f"FROM ({_APPROX_DISTANCE_PAIRS}) QUALIFY rough <= 1.02 * min(rough) OVER (PARTITION BY zip)")}
    QUALIFY row_number() OVER (PARTITION BY zip ORDER BY metres, seller_id) = 1
) ON zip = customer_zip_code_prefix
"""

SELLER_REACH = f"""
SELECT seller_id, zip AS zip_code_prefix, CAST(coalesce(reached, 0) AS BIGINT) AS customers_within_50km
FROM sellers JOIN {PREFIX_POINTS} ON zip = seller_zip_code_prefix LEFT JOIN (
    SELECT shop_zip, sum(residents) AS reached
    FROM (
        SELECT zip, shop_zip FROM ({_APPROX_DISTANCE_PAIRS}) WHERE rough < 49500
        UNION ALL
        SELECT zip, shop_zip FROM {_geodesic_distance_sql(f"FROM ({_APPROX_DISTANCE_PAIRS}) WHERE rough BETWEEN 49500 AND 50500")}
        WHERE metres <= 50000
    ) JOIN (SELECT customer_zip_code_prefix AS zip, count(*) AS residents FROM customers GROUP BY 1) USING (zip)
    GROUP BY 1
) ON shop_zip = zip
"""
