"""Helpers for starting streaming queries and awaiting their termination."""

import logging
from collections import Counter
from collections.abc import Callable, Iterator
from concurrent.futures import Future
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

logger = logging.getLogger(__name__)

_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"

# State grows with cities, minutes and voters, so keep it on disk in RocksDB and checkpoint only the changelog.
_DEFAULT_STREAMING_CONF = {
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_REPORT_INTERVAL_SECONDS = 2


@dataclass(frozen=True)
class Run:
    """Checkpoint location and trigger settings for a streaming query.

    With an ``interval`` such as ``"5 seconds"``, the query runs on that trigger until it is stopped.
    Without one, it processes the available data and terminates. A query started with the same
    ``checkpoint`` resumes; with a new one, it replays its input from the start.
    """

    checkpoint: str
    interval: str | None = None

    def part(self, name: str) -> "Run":
        """Return a copy that checkpoints to subfolder ``name``, for queries that share a checkpoint folder."""
        return replace(self, checkpoint=f"{self.checkpoint}/{name}")

    def start(
        self, stream_df: DataFrame, write_batch: Callable[[DataFrame, str], object]
    ) -> StreamingQuery:
        """Start a query that passes each batch's new or updated rows to ``write_batch``, with a batch label.

        A retried batch keeps the same label, which tables and logs use to make their writes
        idempotent.
        """
        query_id: Future[str] = Future()
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = stream_df.writeStream.outputMode("update").trigger(**trigger)
        writer = writer.foreachBatch(
            lambda df, batch_id: write_batch(df, f"{query_id.result()}-{batch_id}")
        )
        with _streaming_defaults(stream_df.sparkSession):
            query = writer.start(checkpointLocation=self.checkpoint)
        query_id.set_result(query.id)
        return query


def await_queries(
    *queries: StreamingQuery, meanwhile: Callable[[], object] = lambda: None
) -> Counter:
    """Wait for the queries to terminate, logging running totals of their observed metrics.

    Returns those totals. The ``meanwhile`` callback is called every few seconds. If it or a query fails, or the
    wait is interrupted, all queries are stopped.
    """
    totals = Counter()
    last_batch_ids = {query.id: -1 for query in queries}
    pending = list(queries)
    try:
        while pending:
            query = pending.pop(0)
            if not query.awaitTermination(_REPORT_INTERVAL_SECONDS):
                pending.append(query)
                meanwhile()
            for progress in query.recentProgress:
                if (
                    progress.observedMetrics
                    and progress.batchId > last_batch_ids[query.id]
                ):
                    last_batch_ids[query.id] = progress.batchId
                    for metrics in progress.observedMetrics.values():
                        totals.update(metrics.asDict())
                    logger.info("Progress: %s", dict(totals))
    finally:
        for query in queries:
            query.stop()
    return totals


@contextmanager
def _streaming_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset config keys while a query starts and copies the session config."""
    defaults = dict(_DEFAULT_STREAMING_CONF)
    # Every batch commits every state partition, so use one partition per core when the core count is fixed.
    if spark.conf.get("spark.dynamicAllocation.enabled", "false").lower() != "true":
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
