"""Staging of streaming input to bound micro-batch size, regardless of the size of the backlog or its files.

A streaming aggregation holds every key of a batch in memory, and its checkpoint fixes the number of tasks. When
nearly every row has a new key, the only way to shrink a task is to shrink the batch. Spark never splits a file
across batches, so rows are first staged as small files, which the downstream query then reads.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tallyhall.core import storage
from tallyhall.core.tables import BatchFolder
from tallyhall.schemas import TEXT, struct
from tallyhall.sources.logs import file_stream_reader
from tallyhall.streaming.runtime import Run

ROWS_PER_FILE = 100_000
BYTES_PER_TASK = 16 << 20


def start_staging(
    stream_df: DataFrame, folder: BatchFolder, run: Run
) -> StreamingQuery:
    """Append the stream's output to ``folder`` as small files, to be read by ``stream_staged_rows``."""

    def append_batch(batch_df: DataFrame, batch_label: str) -> None:
        folder.commit(
            batch_df.write.option("maxRecordsPerFile", ROWS_PER_FILE).parquet,
            batch_label,
        )

    return run.start(stream_df, append_batch)


def stream_staged_rows(folder: BatchFolder, schema: StructType) -> DataFrame:
    """Read the staged rows as a stream, limiting each batch to about ``BYTES_PER_TASK`` of Parquet per task."""
    spark = folder.spark
    storage.make_folder(spark, folder.path)
    num_tasks = min(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    reader = file_stream_reader(spark).option(
        "maxBytesPerTrigger", num_tasks * BYTES_PER_TASK
    )
    return (
        reader.schema(struct(*schema, batch=TEXT))
        .parquet(folder.path)
        .select(*schema.names)
    )
