"""Record refunds from a stream of refund notices, once per refund id.

Refunds are merged by id without a time limit, so a notice delivered again
records nothing twice and one that lands months late is not lost.  A batch writes
only the refunds it adds.  They are kept apart from profit figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from profitloom.operators.refunds import REFUND_COLUMNS, issued_refunds
from profitloom.streaming.snapshots import SnapshotStore
from profitloom.streaming.sources import landed_stream, run_available


def stream_refund_events(spark: SparkSession, landing_dir: str, state_dir: str, checkpoint: str,
                         refunds: DataFrame) -> SnapshotStore:
    """Consume every landed file of notices, adding new ones to ``refunds`` under ``state_dir``."""
    store = SnapshotStore(spark, state_dir, added=["refunds"])
    if store.latest() is None:
        store.write({"refunds": refunds.select(*REFUND_COLUMNS)}, 0)

    def handle(batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        known = store.read("refunds", store.latest(before=version)).select("refund_id")
        store.write({"refunds": issued_refunds(batch).join(known, "refund_id", "left_anti")}, version)

    run_available(landed_stream(spark, landing_dir, "refund_events"), handle, checkpoint)
    return store
