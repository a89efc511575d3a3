"""Replay an archived table as a stream, to run a streaming job on data from a past election day."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhall.core import storage
from tallyhall.core.tables import BatchFolder
from tallyhall.sources.logs import UNLIMITED_FILE_AGE

_DELIVERY_COLUMN = "delivery"
_MIN_FILE_BYTES = 4 << 20


@dataclass(frozen=True)
class Replay:
    """Replays ``rows`` one batch at a time, ordered by the ``arrival`` columns.

    Each batch holds about ``bytes_per_core`` of Parquet per core, so the batch count grows with the table.
    Each iteration moves the next batch into the source directory and yields the stream; the caller should
    then process all available data. A new replay with the same ``folder`` resumes where the last one stopped.
    """

    rows: DataFrame
    arrival: Sequence[str]
    folder: str
    min_batches: int = 3
    bytes_per_core: int = 32 << 20

    def __iter__(self) -> Iterator[DataFrame]:
        spark = self.rows.sparkSession
        inbox_path = f"{self.folder}/inbox"
        staging = BatchFolder(spark, f"{self.folder}/staged")
        if not staging.batches():
            staging.commit(self._write_batches)
        storage.make_folder(spark, inbox_path)
        reader = spark.readStream.schema(self.rows.schema)
        stream_df = reader.options(
            maxFileAge=UNLIMITED_FILE_AGE, recursiveFileLookup=True
        ).parquet(inbox_path)
        if storage.list_names(spark, inbox_path, _DELIVERY_COLUMN):
            yield stream_df
        pending_path = staging.latest_path()
        for name in storage.list_names(spark, pending_path, _DELIVERY_COLUMN):
            storage.rename(spark, f"{pending_path}/{name}", f"{inbox_path}/{name}")
            yield stream_df

    def _write_batches(self, path: str) -> None:
        spark = self.rows.sparkSession
        num_cores = spark.sparkContext.defaultParallelism
        with storage.scratch_folder(spark, "replay") as temp_dir:
            df = storage.materialize(self.rows, f"{temp_dir}/rows")
            size_bytes = storage.get_size_bytes(spark, temp_dir)
            num_batches = max(
                self.min_batches,
                math.ceil(size_bytes / (num_cores * self.bytes_per_core)),
            )
            files_per_batch = min(
                num_cores, math.ceil(size_bytes / num_batches / _MIN_FILE_BYTES)
            )
            # Salt with a row hash to spread rows with the same arrival value across several files.
            partitioned_df = df.repartitionByRange(
                num_batches * files_per_batch, *self.arrival, F.xxhash64(*df.columns)
            )
            batch_number = F.format_string(
                "%09d", F.floor(F.spark_partition_id() / files_per_batch)
            )
            partitioned_df.withColumn(_DELIVERY_COLUMN, batch_number).write.partitionBy(
                _DELIVERY_COLUMN
            ).parquet(path)
