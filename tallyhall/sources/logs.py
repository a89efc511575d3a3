"""Message logs: the topics that connect the publisher, validator, counters and loader."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import DataType, StructType

from tallyhall.core import storage
from tallyhall.core.tables import BatchFolder, empty_frame
from tallyhall.functions.basics import total
from tallyhall.schemas import MESSAGE, TEXT, struct, drop_fields
from tallyhall.sources.progress import Backlog, Progress

# Sort columns that define the arrival order of messages across partitions.
ARRIVAL_ORDER = ("msg_time", "partition_no", "msg_offset")

UNLIMITED_FILE_AGE = "36500d"

_KAFKA_SCHEME = "kafka://"
_BATCH_BYTES_PER_CORE = 512 << 20
_BATCH_MESSAGES_PER_CORE = 1_000_000

# monotonically_increasing_id stores the row number within a partition in its lower 33 bits.
_OFFSETS_PER_BATCH = 1 << 33


def file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Return a stream reader that accepts files of any age and sizes micro-batches to the cluster."""
    batch_bytes = spark.sparkContext.defaultParallelism * _BATCH_BYTES_PER_CORE
    return spark.readStream.options(
        maxFileAge=UNLIMITED_FILE_AGE, maxBytesPerTrigger=batch_bytes
    )


def stream_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet directory or single file as a stream."""
    if storage.is_file(spark, path):
        # The file stream source rejects a path to a single file, but accepts a glob that matches it.
        folder, slash, name = path.rpartition("/")
        path = f"{folder}{slash}{{{name}}}"
    return file_stream_reader(spark).schema(schema).parquet(path)


@dataclass(frozen=True)
class FolderLog:
    """A message log stored as Parquet under ``path/batch=.../topic=...``.

    Appends are atomic across topics, and labelled appends are idempotent. A plain Parquet table
    of messages can also be read as a log.
    """

    spark: SparkSession
    path: str

    def read(self, *topics: str, **extra_columns: DataType) -> DataFrame:
        """Read messages from the given topics (all by default), including any ``extra_columns``."""
        schema = struct(*MESSAGE, **extra_columns)
        if not storage.exists(self.spark, self.path):
            return empty_frame(self.spark, schema)
        messages_df = self.spark.read.schema(schema).parquet(self.path)
        return _filter_topics(messages_df, topics).select(*schema.names)

    def stream(self, *topics: str, **extra_columns: DataType) -> DataFrame:
        """Stream the given topics (all by default) from the earliest message. The log may still be empty."""
        # Partition columns must come last, even while the log is empty and Spark cannot discover them.
        schema = struct(
            *drop_fields(MESSAGE, "topic"), **extra_columns, batch=TEXT, topic=TEXT
        )
        if not storage.exists(self.spark, self.path):
            storage.make_folder(self.spark, self.path)
        messages_df = stream_parquet(self.spark, self.path, schema)
        return _filter_topics(messages_df, topics).select(
            *MESSAGE.names, *extra_columns
        )

    def backlog(self, progress: Progress, *topics: str) -> Backlog:
        """Return a query's backlog. Files older than its oldest unprocessed file are listed but never opened."""
        if not storage.exists(self.spark, self.path):
            return Backlog(0, None)
        listing_df = (
            self.spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(self.path)
        )
        since_micros = (
            progress.unread(listing_df, "path")
            .agg(F.unix_micros(F.min("modificationTime")))
            .first()[0]
        )
        if since_micros is None:
            return Backlog(0, None)
        mtime = F.col("_metadata.file_modification_time")
        messages_df = (
            self.spark.read.schema(MESSAGE)
            .parquet(self.path)
            .filter(mtime >= F.timestamp_micros(F.lit(since_micros)))
        )
        file_counts_df = (
            _filter_topics(messages_df, topics)
            .groupBy("_metadata.file_path", mtime.alias("written"))
            .count()
        )
        unprocessed_df = progress.unread(file_counts_df, "file_path")
        return Backlog(
            *unprocessed_df.agg(total("count"), F.unix_micros(F.min("written"))).first()
        )

    def append(self, messages_df: DataFrame, label: str | None = None) -> str:
        """Append rows with ``topic``, ``msg_key`` and ``msg_value`` columns, and return the batch name.

        Forwarded messages keep their partition, offset and timestamp. New messages get the partition
        ID of the writing task and offsets greater than those of all previous appends.
        """
        folder = BatchFolder(self.spark, self.path)
        if "msg_offset" not in messages_df.columns:
            base_offset = folder.next_number() * _OFFSETS_PER_BATCH
            messages_df = messages_df.withColumns(
                {
                    "msg_offset": base_offset
                    + F.monotonically_increasing_id() % _OFFSETS_PER_BATCH,
                    "partition_no": F.spark_partition_id(),
                    "msg_time": F.current_timestamp(),
                }
            )
        output_df = messages_df.withColumn("msg_key", F.col("msg_key").cast("binary"))
        return folder.commit(output_df.write.partitionBy("topic").parquet, label)


@dataclass(frozen=True)
class KafkaLog:
    """A message log backed by Kafka. Requires Spark's Kafka connector; retried appends write duplicates."""

    spark: SparkSession
    servers: str

    def read(self, *topics: str) -> DataFrame:
        """Read messages from the given topics."""
        reader = self.spark.read.format("kafka").options(**self._subscription(topics))
        return from_kafka_records(reader.load())

    def stream(self, *topics: str) -> DataFrame:
        """Stream the given topics from the earliest offset."""
        reader = self.spark.readStream.format("kafka").options(
            **self._subscription(topics)
        )
        batch_size = (
            self.spark.sparkContext.defaultParallelism * _BATCH_MESSAGES_PER_CORE
        )
        return from_kafka_records(
            reader.option("maxOffsetsPerTrigger", batch_size).load()
        )

    def backlog(self, progress: Progress, *topics: str) -> Backlog:
        """Return a query's backlog by reading from its checkpointed offsets."""
        options = self._subscription(topics) | {
            "startingOffsets": progress.position() or "earliest"
        }
        records_df = self.spark.read.format("kafka").options(**options).load()
        return Backlog(
            *records_df.agg(F.count("*"), F.unix_micros(F.min("timestamp"))).first()
        )

    def append(self, messages_df: DataFrame, label: str | None = None) -> None:
        """Publish rows with ``topic``, ``msg_key`` and ``msg_value`` columns. ``label`` is ignored for Kafka."""
        writer = to_kafka_records(messages_df).write.format("kafka")
        writer.option("kafka.bootstrap.servers", self.servers).save()

    def _subscription(self, topics: tuple[str, ...]) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": ",".join(topics),
            "startingOffsets": "earliest",
        }


MessageLog = FolderLog | KafkaLog


def open_log(spark: SparkSession, location: str) -> MessageLog:
    """Open the message log at a ``kafka://host:port,...`` URI or a directory path."""
    if location.startswith(_KAFKA_SCHEME):
        return KafkaLog(spark, location.removeprefix(_KAFKA_SCHEME))
    return FolderLog(spark, location)


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to the message schema."""
    return records_df.select(
        F.col("offset").alias("msg_offset"),
        F.col("partition").alias("partition_no"),
        "topic",
        F.col("timestamp").alias("msg_time"),
        F.col("key").alias("msg_key"),
        F.col("value").cast("string").alias("msg_value"),
    )


def to_kafka_records(messages_df: DataFrame) -> DataFrame:
    """Convert messages to the schema expected by Spark's Kafka sink."""
    return messages_df.select(
        "topic", F.col("msg_key").alias("key"), F.col("msg_value").alias("value")
    )


def _filter_topics(messages_df: DataFrame, topics: tuple[str, ...]) -> DataFrame:
    return messages_df.filter(F.col("topic").isin(*topics)) if topics else messages_df
