"""Marketplace domain constants and types: allowed values, locations and reporting periods."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from feira.functions.dates import utc

# Valid order statuses and payment types.
ORDER_STATUSES = (
    "delivered",
    "shipped",
    "canceled",
    "approved",
    "processing",
    "unavailable",
    "invoiced",
    "created",
)
PAYMENT_TYPES = ("credit_card", "debit_card", "boleto", "voucher", "not_defined")

PURCHASE_TIMESTAMP_COL = "order_purchase_timestamp"

# Composite key: order_id is unique within an export, but a later export may reuse it for another purchase.
ORDER_KEY = ("order_id", PURCHASE_TIMESTAMP_COL)

# All order columns except order_id.
ORDER_FIELDS = (
    "customer_id",
    "order_status",
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)

# Maximum lengths in characters. Longer values are truncated on load.
CITY_MAX_LENGTH = 60
STATE_MAX_LENGTH = 2
CATEGORY_MAX_LENGTH = 100
PAYMENT_TYPE_MAX_LENGTH = 15

# Timestamps of the table export and of the end of the subsequent change feed.
EXPORTED_AT = utc(2019, 1, 15)
FEED_ENDS_AT = utc(2019, 3, 1)


@dataclass(frozen=True)
class BoundingBox:
    """Inclusive latitude and longitude bounds, in degrees."""

    south: float
    north: float
    west: float
    east: float

    def holds(self, lat_col: str, lng_col: str) -> Column:
        """Return whether the box contains the point, or null if a null coordinate makes the result unknown."""
        return F.col(lat_col).between(self.south, self.north) & F.col(lng_col).between(
            self.west, self.east
        )


# Brazil's bounding box, and a version rounded outwards for validating individual address samples.
BRAZIL_BBOX = BoundingBox(south=-33.75, north=5.27, west=-73.99, east=-34.73)
BRAZIL_BBOX_WITH_MARGIN = BoundingBox(south=-34.0, north=5.3, west=-74.0, east=-34.0)


@dataclass(frozen=True)
class Address:
    """A postal address. All fields are optional."""

    street: str | None = None
    city: str | None = None
    state: str | None = None
    zip_code: str | None = None
    country: str | None = "BR"


@dataclass(frozen=True)
class Warehouse:
    """A warehouse that orders ship from."""

    name: str
    lng: float
    lat: float
    active: bool = True
    address: Address = Address()

    @property
    def point(self) -> tuple[float, float]:
        return self.lng, self.lat


# Warehouses in São Paulo (main), Rio de Janeiro and Belo Horizonte.
WAREHOUSES = (
    Warehouse("SP", -46.6333, -23.5505, address=Address(city="São Paulo", state="SP")),
    Warehouse(
        "RJ", -43.2096, -22.9035, address=Address(city="Rio de Janeiro", state="RJ")
    ),
    Warehouse(
        "BH", -43.9352, -19.9167, address=Address(city="Belo Horizonte", state="MG")
    ),
)
MAIN_WAREHOUSE = WAREHOUSES[0]


@dataclass(frozen=True)
class Period:
    """A named half-open time interval ``[start, end)``. Open-ended if ``end`` is None."""

    name: str
    start: datetime
    end: datetime | None = None

    def holds(self, timestamp_col: str) -> Column:
        on_or_after_start = F.col(timestamp_col) >= self.start
        return (
            on_or_after_start
            if self.end is None
            else on_or_after_start & (F.col(timestamp_col) < self.end)
        )


def in_any_period(periods: Sequence[Period], timestamp_col: str) -> Column:
    """Return whether the timestamp falls in any of the periods. Supports Parquet predicate pushdown."""
    return reduce(operator.or_, (period.holds(timestamp_col) for period in periods))


def matching_period_names(periods: Sequence[Period], timestamp_col: str) -> Column:
    """Return an array with one element per period: its name if it contains the timestamp, otherwise null."""
    return F.array(
        *(F.when(period.holds(timestamp_col), period.name) for period in periods)
    )


# Nested subsets of the order history, used to measure how metrics and response times scale with data volume.
CUMULATIVE_PERIODS = (
    Period("A", utc(2016), utc(2017)),
    Period("B", utc(2016), utc(2018)),
    Period("C", utc(2016), utc(2019)),
)
