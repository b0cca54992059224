"""Embed small sets of parameters in the query plan as literals, so each row can iterate over them without a join."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def struct_array_literal(
    records: Iterable[Mapping[str, object]], schema: str
) -> Column:
    """Build a literal array of structs with the given DDL ``schema``, such as ``"name string, weight double"``."""
    return F.from_json(
        F.lit(json.dumps(list(records))),
        f"array<struct<{schema}>>",
        {"mode": "FAILFAST"},
    )
