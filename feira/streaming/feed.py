"""Consume the order change feed: the files that arrive in the ``order_changes`` table.

Each micro-batch is one commit, which also records progress per change rather than per batch. Results are therefore
independent of batch size, late arrival and redelivery. Processing is idempotent: replaying a batch after a crash,
or the whole feed after losing a checkpoint, has no effect. No watermark is needed, and there is no lateness limit.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feira.operators.lookups import matching
from feira.plans.orders import CHANGE_VERSION_COLUMNS, get_latest_changes
from feira.sources.store import Store, Transaction
from feira.sources.tables import Tables

BatchHandler = Callable[[Transaction, DataFrame], None]


@dataclass(frozen=True)
class Pace:
    """Trigger settings. By default a job processes the available files and exits; with ``interval`` it runs until stopped."""

    max_files_per_batch: int | None = None
    interval: str | None = None


def follow(
    tables: Tables,
    store_dir: str | None,
    target: str,
    apply_batch: BatchHandler,
    trigger: Pace,
) -> DataFrame:
    """Stream changes into the initially empty ``target`` table and return it once the query terminates."""
    store = tables.store(store_dir)
    run_stream(tables, store, target, apply_batch, trigger)
    if target not in store.snapshot():
        with store.transaction() as transaction:
            apply_batch(transaction, tables["order_changes"].limit(0))
    return store.read(target)


def run_stream(
    tables: Tables,
    store: Store,
    stream_name: str,
    apply_batch: BatchHandler,
    trigger: Pace,
) -> None:
    """Run the named stream from its checkpoint, applying each new micro-batch in its own transaction."""

    def commit_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with store.transaction() as transaction:
            apply_batch(transaction, batch_df)

    query = (
        tables.stream("order_changes", trigger.max_files_per_batch)
        .writeStream.foreachBatch(commit_batch)
        .option("checkpointLocation", f"{store.root}/checkpoints/{stream_name}")
        .trigger(
            **(
                {"processingTime": trigger.interval}
                if trigger.interval
                else {"availableNow": True}
            )
        )
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def applied_changes_table(target: str) -> str:
    """Return the name of the state table holding the latest change applied to ``target`` per order, including deletes."""
    return f"{target}_applied"


def record_newer_changes(
    transaction: Transaction, target: str, batch_df: DataFrame
) -> DataFrame | None:
    """Record and return each order's latest change in the batch if newer than the one applied, or None if there are none."""
    state_table = applied_changes_table(target)
    latest_df = get_latest_changes(batch_df)
    if state_table in transaction:
        applied_df = matching(
            transaction.read(state_table),
            batch_df.select("order_id").distinct(),
            ["order_id"],
        )
        joined_df = latest_df.join(
            applied_df.select(
                "order_id", F.struct(*CHANGE_VERSION_COLUMNS).alias("applied")
            ),
            "order_id",
            "left",
        )
        latest_df = joined_df.where(
            F.col("applied").isNull()
            | (F.struct(*CHANGE_VERSION_COLUMNS) > F.col("applied"))
        )
    result = transaction.upsert(
        state_table, latest_df.select(*batch_df.columns), ["order_id"]
    )
    return result.read().select(*batch_df.columns) if result.count else None
