"""Data quality checks: named row-level conditions, key uniqueness and referential integrity."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feira.operators.groups import union_all


class ForeignKey(NamedTuple):
    """A reference from the ``child`` table to the ``parent`` table through a shared ``column``."""

    child: str
    parent: str
    column: str


def matching_condition_names(conditions: Mapping[str, str]) -> Column:
    """Return the names of the SQL conditions that a row satisfies, in the order given."""
    name_exprs = ", ".join(
        f"if({condition}, '{name}', NULL)" for name, condition in conditions.items()
    )
    # Unlike array_compact, array_except supports whole-stage codegen.
    return F.expr(
        f"array_except(CAST(array({name_exprs}) AS array<string>), array(CAST(NULL AS string)))"
    )


def count_where(df: DataFrame, conditions: Mapping[str, str]) -> DataFrame:
    """Return one row per SQL condition with its ``name`` and ``total`` and ``matching`` counts, in a single scan."""
    result_exprs = ", ".join(
        f"named_struct('name', '{name}', 'total', count(*), 'matching', count_if({condition}))"
        for name, condition in conditions.items()
    )
    return df.selectExpr(f"array({result_exprs}) AS results").selectExpr(
        "inline(results)"
    )


def count_duplicate_keys(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return one row of uniqueness statistics for ``key_cols``, ignoring rows with a null in any key column."""
    key_counts_df = (
        df.dropna(subset=key_cols).groupBy(*key_cols).agg(F.count("*").alias("_rows"))
    )
    return key_counts_df.selectExpr(
        "coalesce(sum(_rows), 0) AS rows_checked",
        "count(*) AS distinct_keys",
        "count_if(_rows > 1) AS repeated_keys",
        "coalesce(max(_rows), 0) AS most_rows_of_one_key",
    )


def count_orphans(
    tables: Mapping[str, DataFrame], foreign_keys: Sequence[ForeignKey]
) -> DataFrame:
    """Return one row per foreign key: ``child``, ``parent``, and the child's ``total`` and ``orphans`` row counts.

    Null keys count as orphans. Keys from all tables are aggregated in one shuffle instead of being joined, so
    a parent with several children is scanned once, and partial aggregation reduces a hot key to one row per task.
    """
    parents = list(dict.fromkeys((fk.parent, fk.column) for fk in foreign_keys))

    def select_keys(table: str, parent: tuple[str, str], source_id: int) -> DataFrame:
        parent_id = parents.index(parent)
        column = parent[1]
        return tables[table].selectExpr(
            f"{parent_id} AS kind",
            f"CAST({column} AS string) AS key",
            f"{source_id} AS source",
        )

    parent_keys = [
        select_keys(parent[0], parent, -1).where("key IS NOT NULL")
        for parent in parents
    ]
    child_keys = [
        select_keys(fk.child, (fk.parent, fk.column), index)
        for index, fk in enumerate(foreign_keys)
    ]
    key_counts_df = (
        union_all(parent_keys + child_keys)
        .groupBy("kind", "key")
        .agg(
            F.expr("min(source) >= 0 AS orphaned"),
            *(
                F.expr(f"count_if(source = {index}) AS rows_{index}")
                for index in range(len(foreign_keys))
            ),
        )
    )
    result_exprs = ", ".join(
        f"named_struct('child', '{fk.child}', 'parent', '{fk.parent}', 'total', coalesce(sum(rows_{index}), 0),"
        f" 'orphans', coalesce(sum(rows_{index}) FILTER (WHERE orphaned), 0))"
        for index, fk in enumerate(foreign_keys)
    )
    return key_counts_df.selectExpr(f"array({result_exprs}) AS results").selectExpr(
        "inline(results)"
    )
