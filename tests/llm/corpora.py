"""Small test corpora and shared helpers. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feira.sources.scratch import create_literal_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "x",
    " two  words ",
    "tab\tfeed\fvertical\vreturn\r\nend",
    "no break  wide \u0085next \x1cfile nul\x00byte",
    "Ünï ÇÖDÉ İ ß é 日本語のテキスト 👩‍👩‍👧 \U0010ffff",
    "it's  they'LL 12,345.6 <|endoftext|> </s> a▁b",
]

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "row",
    "id",
    "lines",
    "tags",
    "exact",
    "words",
    "set",
    "size",
    "measures",
    "score",
    "kept",
    "at",
    "a.b",
)


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences of random pseudo-words mixed with frequent stop words."""
    rng = random.Random(seed)
    syllables = [
        "ka",
        "lo",
        "min",
        "ter",
        "su",
        "an",
        "pre",
        "di",
        "ost",
        "ur",
        "ve",
        "nal",
    ]
    words = [
        (
            rng.choice(["of", "a", "the", "in"])
            if rng.random() < 0.3
            else "".join(rng.choices(syllables, k=3))
        )
        for _ in range(num_words)
    ]
    return " ".join(
        f"{word}." if index % 11 == 10 else word for index, word in enumerate(words)
    )


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def create_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a (doc_id, text) DataFrame with extra columns to expose column name collisions in operators."""
    return with_conflicting_columns(
        create_literal_df(spark, rows, "doc_id bigint, text string")
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def read_sample_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def run_sql_on_dataframes(sql: str, **tables: DataFrame) -> list[dict]:
    """Run a DuckDB query on the given DataFrames and return the rows as dicts."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name, df in tables.items():
            connection.register(name, df.toArrow())
        result = connection.execute(sql)
        column_names = [column[0] for column in result.description]
        return [dict(zip(column_names, row, strict=True)) for row in result.fetchall()]


def connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def uses_python_worker(df: DataFrame) -> bool:
    return bool(
        re.search(
            "Python|Pandas|InArrow", df._jdf.queryExecution().executedPlan().toString()
        )
    )
