"""A small marketplace dataset consisting mostly of edge cases. All names, addresses and texts are synthetic.

Values are sampled from short lists, so ties, nulls, duplicates and boundary values are frequent. Keys are skewed: one
zip prefix, customer, seller, product, review and order each account for about a third of their table.
"""

from __future__ import annotations

import random
from datetime import timedelta
from functools import cache

from tests.support import parse_utc

CITIES = [
    "sao paulo",
    "São Paulo",
    "SAO PAULO",
    "sao  paulo ",
    "paulo sao",
    "sa\u0303o paulo",
    "sao paolo",
    "santo andre",
    "santo andré",
    "rio",
    "rio de janeiro",
    "rio de janiero",
    "poço d'água",
    "---",
    "!!",
    " ",
    "",
    None,
    "📦" * 70,
]
STATES = ["SP", "SP", "SP", "RJ", "MG", "sp", " SP", "SPX", "SP\n", "", None]
STATUSES = ["delivered"] * 12 + [
    "shipped",
    "canceled",
    "DELIVERED",
    " delivered",
    "lost",
    "",
    None,
]
PAYMENT_TYPES = [
    "credit_card",
    "credit_card",
    "boleto",
    "voucher",
    "BOLETO",
    "credit_card_and_much_more",
    "",
    None,
]
AMOUNTS = [
    "0.00",
    "0.01",
    "0.05",
    "9.99",
    "10.00",
    "10.00",
    "33.33",
    "150.00",
    "500.00",
    "1999.95",
    "-0.05",
    "-20.00",
]
PURCHASE_TIMES = [
    "2015-12-31 23:59:59.999999",
    "2016-01-01",
    "2016-12-31 23:00",
    "2017-01-01",
    "2017-10-15 03:00",
    "2018-01-01",
    "2018-01-01 02:00",
    "2018-05-31 23:59:59",
    "2018-06-01",
    "2018-07-01",
    "2018-11-04 02:30",
    "2018-12-31",
    "2018-12-31 00:00:00.000001",
    "2019-01-01",
    "2021-03-01 12:00",
]
CHANGE_TIMES = [
    "2019-01-16 09:59:59.999999",
    "2019-01-16 10:00",
    "2019-01-16 10:30",
    "2019-01-31",
    "2019-02-01",
    "2019-02-01 00:00:00.000001",
    "2019-02-17 02:00",
    "2019-02-28 23:00",
]
REVIEW_TIMES = [
    "2018-01-05 10:00:00",
    "2018-06-30 23:59:59",
    "2018-07-01 00:00:00",
    "2018-11-04 00:30:00",
    "2018-02-30 00:00:00",
    "2018-01-05",
    "2018-1-5 10:00:00",
    "2018-01-05 24:00:00",
    " 2018-01-05 10:00:00",
    "",
    None,
]
TEXTS = [
    "Atraso na ENTREGA, péssimo!",
    "atraso_atraso atraso2",
    'disse "defeito", e\\ saiu\\',
    "linha\num\r\ndois\r",
    " 📦 ótimo ",
    "entregas atrasadas",
    '"',
    ",",
    "#nota",
    " ",
    "",
    None,
    "bom " * 3000 + "defeito",
]
SPECIFICATIONS = {
    "celular": '{"warranty_months": 12.0, "colors": ["ocre", "azul", "verde"]}',
    "telefonia": '{ "warranty_months" : "12", "box": {"layers": 2, "fragile": true} }',
    "telefone_fixo": '{"w\\u0061rranty_months":12,\n"colors": ["verde"], "box": {"fragile": "true"}}',
    "esporte": "{}",
    "esporte_lazer": '[{"warranty_months": 12}]',
    "casa_decoracao": '{"warranty_months": 12',
    "eletronicos": None,
}
CATEGORY_NAMES = [
    *SPECIFICATIONS,
    "Celular",
    "celular ",
    "telefonai",
    "x" * 100,
    "x" * 120,
    "___",
    "",
    None,
]

# (longitude, latitude) pairs. Two prefixes share a point, one is on the country's boundary and two are outside it.
ZIP_PREFIX_COORDINATES = {
    1000: (-46.6333, -23.5505),
    1001: (-46.6333, -23.5505),
    1002: (-46.3, -23.3),
    1003: (-46.15, -23.55),
    20000: (-43.2, -22.9),
    30000: (-43.9, -19.9),
    69900: (-73.99, 5.27),
    999: (-34.5, -8.0),
    100000: (10.0, 50.0),
}


@cache
def tables() -> dict[str, list[dict]]:
    return _MarketGenerator(seed=7).tables()


class _MarketGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def tables(self) -> dict[str, list[dict]]:
        orders = [{"order_id": f"o{n}", **self.order()} for n in range(150)]
        return {
            "geolocation": self.shuffled([self.address(3 * n) for n in range(160)]),
            "categories": [self.category(name) for name in SPECIFICATIONS],
            "customers": [self.customer(n) for n in range(60)],
            "sellers": [self.seller(n) for n in range(14)],
            "products": [self.product(n) for n in range(45)],
            "shop_orders": orders,
            "order_items": self.with_copies(
                [self.item(*line) for line in self.lines()]
            ),
            "order_payments": self.with_copies(
                [self.payment(*line) for line in self.lines()]
            ),
            "order_reviews": self.shuffled([self.review(2 * n) for n in range(260)]),
            "order_changes": self.with_copies(
                [self.change(5 * n, orders) for n in range(180)]
            ),
            "promotions": [self.promotion(n) for n in range(260)],
            "query_timings": [self.timing(n) for n in range(600)],
        }

    def shuffled(self, rows: list[dict]) -> list[dict]:
        return self.random.sample(rows, len(rows))

    def with_copies(self, rows: list[dict]) -> list[dict]:
        return self.shuffled(rows + self.random.sample(rows, 20) + [rows[0]] * 30)

    def foreign_key(
        self, id_prefix: str, parent_count: int, nullable: bool = True
    ) -> str | None:
        """Generate a skewed foreign key. About a third reference the first row, and some are orphaned."""
        if nullable and self.random.random() < 0.05:
            return None
        return (
            f"{id_prefix}0"
            if self.random.random() < 1 / 3
            else f"{id_prefix}{self.random.randrange(parent_count + parent_count // 8)}"
        )

    def prefix(self) -> int | None:
        return self.pick([*ZIP_PREFIX_COORDINATES, 1002, 1002, 1002, 55555, None])

    def lines(self) -> list[tuple[str, int]]:
        line_number_choices = [[], [1], [1], [1, 2], [3, 1, 2], [-1, 0, 7]]
        return [
            (f"o{n}", line)
            for n in range(165)
            for line in (self.pick(line_number_choices) if n else range(1, 60))
        ]

    def address(self, line_no: int) -> dict:
        prefix = self.pick([*ZIP_PREFIX_COORDINATES, 1002, 1002, 1002])
        lng, lat = ZIP_PREFIX_COORDINATES[prefix]
        if prefix in (1002, 20000):
            lng = lng + self.random.random() / 50
            lat = lat + self.random.random() / 50
        lng, lat = self.pick(
            [(lng, lat)] * 12 + [(lat, lng), (0.0, 0.0), (None, lat), (lng, None)]
        )
        values = {
            "zip_code_prefix": prefix,
            "lat": lat,
            "lng": lng,
            "city": self.pick(CITIES),
        }
        values["state"] = self.pick(STATES)
        return {"line_no": line_no} | {
            f"geolocation_{name}": value for name, value in values.items()
        }

    def category(self, name: str) -> dict:
        english_name = {"celular": "phones", "telefonia": "phones", "esporte": ""}.get(
            name, name.upper()
        )
        return {
            "product_category_name": name,
            "product_category_name_english": english_name,
            "specifications": SPECIFICATIONS[name],
        }

    def customer(self, index: int) -> dict:
        return {
            "customer_id": f"c{index}",
            "customer_unique_id": self.pick(["AB-cd-12", "f" * 40, "---", "", None]),
            "customer_zip_code_prefix": self.prefix() if index else 1002,
            "customer_city": self.pick(CITIES),
            "customer_state": self.pick(STATES) if index else "SP",
            "login_email": self.pick(
                [
                    "a@example.com",
                    "A.b+c@Example.ORG",
                    "a@example.com\n",
                    "é@example.com",
                    None,
                ]
            ),
        }

    def seller(self, index: int) -> dict:
        return {
            "seller_id": f"s{index}",
            "seller_zip_code_prefix": self.prefix(),
            "seller_city": self.pick(CITIES),
            "seller_state": self.pick(STATES),
        }

    def product(self, index: int) -> dict:
        integer_fields = ("name_lenght", "description_lenght", "photos_qty", "weight_g")
        return {
            "product_id": f"p{index}",
            "product_category_name": CATEGORY_NAMES[index % len(CATEGORY_NAMES)],
            **{
                f"product_{name}": self.pick([None, -1, 0, 1, 2, 5, 6, 900])
                for name in integer_fields
            },
            **{
                f"product_{dimension}_cm": self.pick([None, "0.10", "16.55"])
                for dimension in ("length", "height", "width")
            },
            "updated_at": self.pick(["1969-12-31", *CHANGE_TIMES]),
        }

    def order(self) -> dict:
        purchased_at = parse_utc(self.pick(PURCHASE_TIMES))
        timestamp_fields = (
            "approved_at",
            "delivered_carrier_date",
            "delivered_customer_date",
            "estimated_delivery_date",
        )
        hour_offsets = {
            name: self.pick([None, -12, 0, 12, 24, 47, 240, 241, 3000])
            for name in timestamp_fields
        }
        return {
            "customer_id": self.foreign_key("c", 60),
            "order_status": self.pick(STATUSES),
            "order_purchase_timestamp": purchased_at,
            **{
                f"order_{name}": (
                    None if n is None else purchased_at + timedelta(hours=n)
                )
                for name, n in hour_offsets.items()
            },
        }

    def item(self, order_id: str, item_id: int) -> dict:
        return {
            "order_id": order_id,
            "order_item_id": item_id,
            "product_id": self.foreign_key("p", 45),
            "seller_id": self.foreign_key("s", 14),
            "shipping_limit_date": self.pick(PURCHASE_TIMES),
            "price": self.pick(AMOUNTS),
            "freight_value": self.pick(AMOUNTS),
        }

    def payment(self, order_id: str, sequence_number: int) -> dict:
        return {
            "order_id": order_id,
            "payment_sequential": sequence_number,
            "payment_type": self.pick(PAYMENT_TYPES),
            "payment_installments": self.pick([-1, 0, 1, 1, 1, 2, 10]),
            "payment_value": self.pick(AMOUNTS),
        }

    def review(self, line_no: int) -> dict:
        return {
            "line_no": line_no,
            "review_id": self.foreign_key("r", 200, nullable=False),
            "order_id": self.foreign_key("o", 150),
            "review_score": self.pick([None, 0, 1, 2, 3, 4, 5, 5, 5, 6]),
            "review_comment_title": self.pick(TEXTS),
            "review_comment_message": self.pick(TEXTS),
            "review_creation_date": self.pick(REVIEW_TIMES),
            "review_answer_timestamp": self.pick(REVIEW_TIMES),
        }

    def change(self, change_id: int, orders: list[dict]) -> dict:
        changed_order = {
            "order_id": self.foreign_key("o", 150, nullable=False),
            **self.order(),
        }
        row = self.pick(
            [changed_order, changed_order, changed_order, self.pick(orders)]
        )
        return row | {
            "change_id": change_id,
            "operation": self.pick(["INSERT", "UPDATE", "UPDATE", "UPDATE", "DELETE"]),
            "updated_at": parse_utc(self.pick(CHANGE_TIMES)),
            "customer_id": row["customer_id"] or "c1",
            "order_status": row["order_status"] or "created",
        }

    def promotion(self, index: int) -> dict:
        lower = parse_utc(self.pick(PURCHASE_TIMES)) - timedelta(
            days=self.pick([0, 0, 1, 10, 20])
        )
        upper = lower + timedelta(days=self.pick([-1, 0, 1, 1, 10, 10, 30, 200]))
        lower, upper = self.pick(
            [(lower, upper)] * 30 + [(None, upper), (lower, None), (None, None)]
        )
        return {
            "promotion_id": f"m{index}",
            "product_id": self.foreign_key("p", 45, nullable=False),
            "discount_pct": self.pick(
                ["0", "10", "10", "12.5", "33.33", "50", "100", "100.01", "-5"]
            ),
            "period": {"lower": lower, "upper": upper},
            "created_at": self.pick(PURCHASE_TIMES),
        }

    def timing(self, op_id: int) -> dict:
        tuning_labels = [
            f"{query}_{phase}"
            for query in ("PG_Q1_range", "MDB_Q22_a_ANTES_b", "PG_Q3_", "pg_Q1_range")
            for phase in ("ANTES", "DESPUES", "DESPUES\n")
        ]
        suite, labels, concurrency_levels = self.pick(
            [("concurrency", ["point", "complex"], [1, 5, 10, 30])] * 2
            + [
                ("scalability", ["A", "B", "C", "D"], [10]),
                ("tuning", tuning_labels, [1]),
            ]
        )
        step = {
            "run_id": self.pick([1, 1, 2, 3]),
            "suite": suite,
            "engine": self.pick(["relational", "document"]),
            "label": self.pick(labels),
            "concurrency": self.pick(concurrency_levels),
        }
        hot_step = {
            "run_id": 1,
            "suite": "concurrency",
            "engine": "document",
            "label": "point",
            "concurrency": 10,
        }
        return self.pick([step, step, hot_step]) | {
            "op_id": op_id,
            "started_at": "2019-03-01",
            "latency_ms": self.pick(
                [None, 0.0, 1.0, 3.0, self.random.random(), 1000 * self.random.random()]
            ),
            "error_message": self.pick([None] * 12 + ["timeout", ""]),
            "docs_examined": self.pick([None, 0, 7, 100]),
            "docs_returned": self.pick([None, 0, 1, 3]),
        }
