"""Row factories with valid defaults, so tests specify only the relevant fields. All values are synthetic."""

from __future__ import annotations


def address(
    line_no: int,
    zip_prefix: int,
    lng: float | None,
    lat: float | None,
    city: str | None = "vila",
) -> dict:
    values = {
        "zip_code_prefix": zip_prefix,
        "lng": lng,
        "lat": lat,
        "city": city,
        "state": "SP",
    }
    return {"line_no": line_no} | {
        f"geolocation_{name}": value for name, value in values.items()
    }


def customer(
    customer_id: str = "c1", zip_prefix: int | None = 1000, city: str | None = "vila"
) -> dict:
    values = {
        "id": customer_id,
        "zip_code_prefix": zip_prefix,
        "city": city,
        "state": "SP",
    }
    return {f"customer_{name}": value for name, value in values.items()}


def product(
    product_id: str = "p1",
    category: str | None = "cama",
    updated_at: str = "2019-01-01",
) -> dict:
    return {
        "product_id": product_id,
        "product_category_name": category,
        "updated_at": updated_at,
    }


def order(
    order_id: str,
    status: str = "delivered",
    customer_id: str = "c1",
    purchased: str = "2018-03-01",
) -> dict:
    return {
        "order_id": order_id,
        "customer_id": customer_id,
        "order_status": status,
        "order_purchase_timestamp": purchased,
    }


def change(
    change_id: int, updated_at: str, row: dict, operation: str = "UPDATE"
) -> dict:
    return row | {
        "change_id": change_id,
        "operation": operation,
        "updated_at": updated_at,
    }


def item(
    order_id: str,
    item_id: int,
    price: float,
    freight: float = 0,
    product_id: str = "p1",
) -> dict:
    return {
        "order_id": order_id,
        "order_item_id": item_id,
        "product_id": product_id,
        "seller_id": "s1",
        "shipping_limit_date": "2018-03-05",
        "price": price,
        "freight_value": freight,
    }


def payment(
    order_id: str, sequence_no: int, value: float, payment_type: str | None = "boleto"
) -> dict:
    values = {
        "sequential": sequence_no,
        "type": payment_type,
        "installments": 1,
        "value": value,
    }
    return {"order_id": order_id} | {
        f"payment_{name}": value for name, value in values.items()
    }


def review(
    line_no: int,
    title: str | None,
    message: str | None,
    score: int = 3,
    day: str = "2018-03-09",
) -> dict:
    values = {
        "id": f"r{line_no}",
        "score": score,
        "comment_title": title,
        "comment_message": message,
    }
    values["creation_date"] = f"{day} 00:00:00"
    return {"line_no": line_no, "order_id": "o1"} | {
        f"review_{name}": value for name, value in values.items()
    }
