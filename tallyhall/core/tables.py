"""Parquet tables that support append, replace and upsert with concurrent readers.

Each write is staged in a hidden directory and then renamed to ``batch=<number>-<label>``. Readers
therefore never see partial writes, labelled writes are idempotent, and files are never
overwritten. Like Spark's own checkpoints, this requires a file system with atomic renames.
"""

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhall.core import storage
from tallyhall.core.grouping import latest_per_key
from tallyhall.core.joins import flag_possible_matches
from tallyhall.schemas import TEXT, struct

_BATCH_PREFIX = "batch="
_FULL_SUFFIX = "-full"
_MERGED_SUFFIX = "-merged"
_ARCHIVE_DIR = ".superseded"


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame with the given schema."""
    return spark.range(0).select(F.lit(None).cast(schema).alias("row")).select("row.*")


@dataclass(frozen=True)
class BatchFolder:
    """A directory of numbered batches. A *full* batch is a snapshot that supersedes all earlier batches."""

    spark: SparkSession
    path: str

    def batches(self) -> list[str]:
        """Return all batch names, oldest first."""
        names = storage.list_names(self.spark, self.path, _BATCH_PREFIX)
        return [name.removeprefix(_BATCH_PREFIX) for name in names]

    def current_batches(self, *extra_full_suffixes: str) -> list[str]:
        """Return the latest full batch and all later batches. Older ones may be archived at any time.

        Batches whose label ends with one of ``extra_full_suffixes`` are also treated as full.
        """
        batches = self.batches()
        full_indices = [
            i
            for i, name in enumerate(batches)
            if name.endswith((_FULL_SUFFIX, *extra_full_suffixes))
        ]
        return batches[max(full_indices, default=0) :]

    def path_of(self, batch: str) -> str:
        """Return the directory of the given batch."""
        return f"{self.path}/{_BATCH_PREFIX}{batch}"

    def latest_path(self) -> str:
        """Return the directory of the latest batch."""
        batches = self.batches()
        if not batches:
            raise FileNotFoundError(f"Nothing has been written to {self.path}")
        return self.path_of(batches[-1])

    def next_number(self) -> int:
        """Return the sequence number of the next batch."""
        return _next_batch_number(self.batches())

    def commit(
        self,
        write_fn: Callable[[str], None],
        label: str | None = None,
        full: bool = False,
    ) -> str:
        """Write a new batch with ``write_fn``, commit it atomically and return its name.

        If a batch with this label already exists, it is kept and the new one is discarded. The write
        still runs, because a stateful stream only saves state for the batches it computes.
        """
        suffix = f"-{label or uuid.uuid4().hex}{_FULL_SUFFIX if full else ''}"
        with storage.scratch_folder(self.spark, "_writing", self.path) as staging_dir:
            write_fn(f"{staging_dir}/batch")
            batches = self.batches()
            for batch in batches:
                if batch.lstrip("0123456789") == suffix:
                    return batch
            batch = f"{_next_batch_number(batches):09d}{suffix}"
            storage.rename(self.spark, f"{staging_dir}/batch", self.path_of(batch))
            return batch

    def publish(self, write_fn: Callable[[str], None]) -> str:
        """Write a full batch with ``write_fn``, make it the only one external readers see, and return its path.

        Earlier batches are archived in the hidden ``.superseded`` directory, which readers ignore.
        """
        latest_batch = self.commit(write_fn, full=True)
        for batch in self.batches():
            if batch < latest_batch:
                storage.make_folder(self.spark, f"{self.path}/{_ARCHIVE_DIR}")
                storage.rename(
                    self.spark,
                    self.path_of(batch),
                    f"{self.path}/{_ARCHIVE_DIR}/{batch}",
                )
        return self.path_of(latest_batch)

    def append(self, df: DataFrame, label: str | None = None) -> DataFrame:
        """Append rows to the table and return the committed batch."""
        return self.read(df.schema, [self.commit(df.write.parquet, label)])

    def replace(self, df: DataFrame, label: str | None = None) -> DataFrame:
        """Replace the table's contents and return the committed batch."""
        return self.read(df.schema, [self.commit(df.write.parquet, label, full=True)])

    def read(
        self, schema: StructType, batches: Sequence[str] | None = None
    ) -> DataFrame:
        """Read the given batches, or the current ones. ``schema`` may include the ``batch`` partition column."""
        batches = self.current_batches() if batches is None else batches
        if not batches:
            return empty_frame(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*map(self.path_of, batches)).select(*schema.names)


def _next_batch_number(batches: list[str]) -> int:
    return int(batches[-1].split("-")[0]) + 1 if batches else 0


@dataclass(frozen=True)
class KeyedLayout:
    """Schema, primary key and sort order of a keyed table.

    An upsert may omit the ``sticky`` columns, which then retain their existing values.
    """

    schema: StructType
    keys: tuple[str, ...]
    descending: tuple[str, ...] = ()
    versioned_by: tuple[str, ...] = ()
    sticky: tuple[str, ...] = ()

    def order(self) -> list[Column]:
        """Return the key columns as sort expressions."""
        return [
            F.desc(key) if key in self.descending else F.asc(key) for key in self.keys
        ]


class KeyedTable:
    """A merge-on-read table with one row per key, where write cost scales with the rows changed.

    For each key, the row with the highest ``versioned_by`` values wins, with ties going to the latest
    write. Only one writer is supported at a time. A read never spans more than ``compact_after``
    batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: KeyedLayout,
        compact_after: int = 16,
    ):
        self.folder = BatchFolder(spark, path)
        self.layout = layout
        self._compact_after = compact_after

    def create(self, df: DataFrame | None = None) -> None:
        """Create the table if it does not exist, optionally seeding it from rows with unique keys."""
        storage.make_folder(self.folder.spark, self.folder.path)
        if df is not None and not self.folder.batches():
            self._write_whole(df)

    def upsert(self, df: DataFrame, label: str | None = None) -> None:
        """Insert or update rows. Keys must be unique within ``df``."""
        self.folder.commit(
            df.sortWithinPartitions(*self.layout.order()).write.parquet, label
        )
        batches = self._live_batches()
        if len(batches) >= self._compact_after and not self.compact(min_share=1):
            merged_df = self._clustered(self._latest(self._numbered(batches[1:])))
            self.folder.commit(
                merged_df.write.parquet, f"{uuid.uuid4().hex}{_MERGED_SUFFIX}"
            )

    def read(self) -> DataFrame:
        """Return the current rows. Filters on key columns are pushed down to the Parquet scan.

        Only the deltas and the base rows that may conflict with them are shuffled.
        """
        batches = self._live_batches()
        if len(batches) <= 1:
            return self.folder.read(self.layout.schema, batches)
        delta_df = self._numbered(batches[1:])
        base_df = flag_possible_matches(
            self._numbered(batches[:1]), delta_df.select(*self.layout.keys), "contested"
        )
        merged_df = self._latest(
            base_df.filter("contested").drop("contested").union(delta_df)
        )
        return (
            base_df.filter("NOT contested").drop("contested", "batch").union(merged_df)
        )

    def compact(self, min_share: float = 0) -> bool:
        """Compact into one batch if the deltas reach ``min_share`` of the base size; return whether it ran.

        Merged deltas also count toward the threshold, so merging never costs more than the rewrite it defers.
        """
        spark = self.folder.spark
        batches = self.folder.current_batches()
        if len(batches) <= 1:
            return False
        base_size, *delta_sizes = (
            storage.get_size_bytes(spark, self.folder.path_of(batch))
            for batch in batches
        )
        should_compact = sum(delta_sizes) >= min_share * base_size
        if should_compact:
            self._write_whole(self.read())
        return should_compact

    def _live_batches(self) -> list[str]:
        """Return the base batch and the delta batches from the latest merge onward."""
        batches = self.folder.current_batches()
        merged_indices = [
            i for i, name in enumerate(batches) if name.endswith(_MERGED_SUFFIX)
        ]
        return batches[:1] + batches[max(merged_indices, default=1) :]

    def _numbered(self, batches: list[str]) -> DataFrame:
        df = self.folder.read(struct(*self.layout.schema, batch=TEXT), batches)
        return df.withColumn("batch", F.substring_index("batch", "-", 1).cast("long"))

    def _latest(self, df: DataFrame) -> DataFrame:
        layout = self.layout
        return latest_per_key(
            df, layout.keys, [*layout.versioned_by, "batch"], layout.sticky
        ).drop("batch")

    def _clustered(self, df: DataFrame) -> DataFrame:
        return df.repartitionByRange(*self.layout.order()).sortWithinPartitions(
            *self.layout.order()
        )

    def _write_whole(self, df: DataFrame) -> None:
        self.folder.commit(self._clustered(df).write.parquet, full=True)
