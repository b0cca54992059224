"""Data profiling for the raw exports: size, missing values, duplicate rows and numeric ranges.

The data is not cleaned first, so duplicates and invalid values are included. Null and empty values count as missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feira.functions.numbers import percentage, rounded_ratio
from feira.operators.checks import count_where, matching_condition_names
from feira.operators.groups import union_all
from feira.operators.quantiles import Quantile, quantiles_from_counts
from feira.sources import schemas
from feira.sources.tables import Tables

SUMMARY_STATS_TABLES = ("order_items", "order_payments", "order_reviews", "products")
QUARTILES = {
    "p25": Quantile("value", 0.25),
    "p50": Quantile("value", 0.5),
    "p75": Quantile("value", 0.75),
}


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows, columns, missing values and exact duplicate rows in each export.

    Run this on a new batch of files to see how much cleaning they need.
    """
    tables = Tables(spark, data_dir)
    profiles = union_all(
        profile_table(_read_as_exported(tables, table), table)
        for table in schemas.EXPORTS
    )
    null_pct = rounded_ratio(
        F.col("null_cells") * 100, F.col("row_count") * F.col("column_count"), 5, 2
    )
    return profiles.select(
        "table_name",
        "row_count",
        "column_count",
        "null_cells",
        null_pct.alias("null_pct"),
        "duplicate_rows",
    )


def profile_table(df: DataFrame, table_name: str) -> DataFrame:
    """Compute a one-row profile of any table in a single pass, aggregating duplicates before the shuffle.

    Only a 128-bit fingerprint of each row is shuffled. Even with a trillion rows, the probability of a hash
    collision is about one in 10**15.
    """
    # xxhash64 skips nulls, so include null flags in the fingerprint to capture their positions.
    null_flags = [f"CAST({column} IS NULL AS int)" for column in df.columns]
    hash_exprs = (
        f"xxhash64({seed}, {', '.join(df.columns + null_flags)})" for seed in (1, 2)
    )
    fingerprints = df.selectExpr(*hash_exprs, " + ".join(null_flags)).toDF(
        "high", "low", "nulls"
    )
    return (
        fingerprints.groupBy(*fingerprints.columns)
        .agg(F.count("*").alias("copies"))
        .selectExpr(
            f"'{table_name}' AS table_name",
            "coalesce(sum(copies), 0) AS row_count",
            f"{len(df.columns)} AS column_count",
            "coalesce(sum(copies * nulls), 0) AS null_cells",
            "coalesce(sum(copies - 1), 0) AS duplicate_rows",
        )
    )


def null_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the export columns that have missing values by descending null percentage."""
    tables = Tables(spark, data_dir)
    null_counts = union_all(
        count_where(
            _read_as_exported(tables, table),
            {column: f"{column} IS NULL" for column in schemas.exported_columns(table)},
        ).selectExpr(
            f"'{table}' AS table_name",
            "name AS column_name",
            "matching AS nulls",
            "total",
        )
        for table in schemas.EXPORTS
    )
    # There is only one row per column at this point, so an unpartitioned window is safe.
    rank_window = Window.orderBy(F.desc("null_pct"), "table_name", "column_name")
    return (
        null_counts.where("nulls > 0")
        .withColumn(
            "null_pct", rounded_ratio(F.col("nulls") * 100, F.col("total"), 5, 2)
        )
        .withColumn("position", F.row_number().over(rank_window))
        .drop("total")
    )


def null_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each export by combination of missing columns. Complete rows have an empty list.

    This distinguishes nulls with a common cause, such as all measurements of an unweighed product, from isolated ones.
    """
    tables = Tables(spark, data_dir)

    def count_patterns(table: str) -> DataFrame:
        columns = schemas.exported_columns(table)
        null_flags = _read_as_exported(tables, table).selectExpr(
            *(f"{column} IS NULL AS {column}" for column in columns)
        )
        missing_columns = matching_condition_names(
            {column: column for column in columns}
        ).alias("missing_columns")
        counts = null_flags.groupBy(*columns).agg(F.count("*").alias("row_count"))
        return counts.select(
            F.lit(table).alias("table_name"), missing_columns, "row_count"
        )

    table_row_count = F.sum("row_count").over(Window.partitionBy("table_name"))
    return union_all(map(count_patterns, schemas.EXPORTS)).withColumn(
        "share_pct", percentage("row_count", table_row_count)
    )


def describe_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min, max and exact quartiles of each numeric column.

    Each table is scanned once to build per-column value counts; all statistics are derived from those counts.
    """
    tables = Tables(spark, data_dir)
    group_key = ["table_name", "column_name"]
    numeric_columns = {
        table: _get_numeric_columns(table) for table in SUMMARY_STATS_TABLES
    }

    def unpivot_table(table: str) -> DataFrame:
        stack_args = ", ".join(
            f"'{column}', CAST({column} AS decimal(12,2))"
            for column in numeric_columns[table]
        )
        return tables[table].selectExpr(
            f"'{table}' AS table_name",
            f"stack({len(numeric_columns[table])}, {stack_args}) AS (column_name, value)",
        )

    value_counts = (
        union_all(map(unpivot_table, SUMMARY_STATS_TABLES))
        .where("value IS NOT NULL")
        .groupBy(*group_key, "value")
        .count()
    )
    stats = quantiles_from_counts(
        value_counts,
        group_key,
        QUARTILES,
        F.expr("sum(count) AS n"),
        F.expr("CAST(sum(value * count) AS decimal(26,2)) AS total"),
        F.expr("sum(value * value * count) AS squares"),
        F.expr("CAST(min(value) AS double) AS min"),
        F.expr("CAST(max(value) AS double) AS max"),
    )
    # Centre the sum of squares near the mean using exact decimals to avoid catastrophic floating-point cancellation.
    centred_stats = stats.selectExpr(
        "*", "CAST(total / n AS decimal(12,2)) AS centre"
    ).selectExpr(
        "*",
        "CAST(total - n * centre AS double) AS offset",
        "CAST(squares - centre * (2 * total - n * centre) AS double) AS spread",
    )
    table_column_pairs = ", ".join(
        f"('{table}', '{column}')"
        for table in SUMMARY_STATS_TABLES
        for column in numeric_columns[table]
    )
    return (
        spark.sql(f"VALUES {table_column_pairs} AS columns(table_name, column_name)")
        .join(centred_stats, group_key, "left")
        .selectExpr(
            *group_key,
            "coalesce(n, 0) AS n",
            "CAST(total AS double) / n AS mean",
            "sqrt(try_divide(greatest(spread - offset * offset / n, 0D), n - 1)) AS std",
            "min",
            *QUARTILES,
            "max",
        )
    )


def _get_numeric_columns(table: str) -> list[str]:
    column_types = schemas.COLUMNS[table]
    return [
        column
        for column in schemas.exported_columns(table)
        if column_types[column].startswith(("int", "decimal"))
    ]


def _read_as_exported(tables: Tables, table: str) -> DataFrame:
    """Select the exported columns and convert empty strings to null, matching a read of the table's CSV file."""
    column_types = schemas.COLUMNS[table]
    return tables[table].selectExpr(
        *(
            (
                f"nullif({column}, '') AS {column}"
                if column_types[column] == "string"
                else column
            )
            for column in schemas.exported_columns(table)
        )
    )
