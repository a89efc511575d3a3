"""The three serving tables, which organize the same counts for lookups by city, candidate or department."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhall import schemas
from tallyhall.core.grouping import latest_per_key
from tallyhall.core.session import cached, run_concurrently
from tallyhall.core.tables import KeyedLayout, KeyedTable
from tallyhall.operators import updates
from tallyhall.schemas import Serving

_COMPACTION_THRESHOLD = 0.1


def _build_layout(schema: StructType) -> KeyedLayout:
    # Each row stores the version of its last update, so late or replayed updates cannot overwrite newer ones.
    # It also stores its `initial` count, which is null unless the row was present at table creation.
    version_fields = (schemas.MESSAGE[name] for name in updates.UPDATE_ORDER)
    return KeyedLayout(
        schemas.struct(
            *schema, *version_fields, initial=schemas.struct(schema["votes_count"])
        ),
        keys=tuple(schemas.drop_fields(schema, "votes_count").names),
        descending=("minute_bucket",),
        versioned_by=updates.UPDATE_ORDER,
        sticky=("initial",),
    )


TABLE_NAMES = Serving(
    "votes_by_city_minute", "votes_by_candidate_city", "votes_by_department_block"
)
TABLE_LAYOUTS = Serving(
    _build_layout(schemas.CITY_MINUTE),
    _build_layout(schemas.CANDIDATE_CITY),
    _build_layout(schemas.DEPARTMENT_BLOCK),
)


class ServingStore:
    """Manages the serving tables stored under one directory."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self.tables = Serving._make(
            KeyedTable(spark, f"{folder}/{name}", layout)
            for name, layout in zip(TABLE_NAMES, TABLE_LAYOUTS)
        )

    def create(self, initial: Serving[DataFrame | None] | None = None) -> None:
        """Create any missing tables, either empty or seeded from ``initial``."""
        seed_dfs = (
            rows and rows.withColumn("initial", F.struct("votes_count"))
            for rows in initial or [None] * 3
        )
        run_concurrently(
            self._spark,
            (partial(table.create, rows) for table, rows in zip(self.tables, seed_dfs)),
        )

    def apply(self, valid_updates_df: DataFrame, label: str | None = None) -> None:
        """Upsert decoded city and department updates.

        If one write fails, retrying with the same updates completes the remaining writes.
        """
        with cached(valid_updates_df):
            upsert_cities = partial(
                self.apply_to_cities,
                updates.select_city_updates(valid_updates_df),
                label,
            )
            departments_df = updates.select_department_updates(valid_updates_df)
            run_concurrently(
                self._spark,
                (
                    upsert_cities,
                    partial(self.apply_to_departments, departments_df, label),
                ),
            )

    def apply_to_cities(self, updates_df: DataFrame, label: str | None = None) -> None:
        """Upsert city updates into both city tables."""
        city_tables = (self.tables.city_minute, self.tables.candidate_city)
        with cached(_latest_updates(updates_df, TABLE_LAYOUTS.city_minute)) as rows:
            run_concurrently(
                self._spark,
                (partial(_upsert, table, rows, label) for table in city_tables),
            )

    def apply_to_departments(
        self, updates_df: DataFrame, label: str | None = None
    ) -> None:
        """Upsert department updates into the department table."""
        self.tables.department_block.upsert(
            _latest_updates(updates_df, TABLE_LAYOUTS.department_block), label
        )

    def settle(self) -> None:
        """Compact heavily updated tables after a catch-up run, so reports avoid merge-on-read."""
        run_concurrently(
            self._spark,
            (partial(table.compact, _COMPACTION_THRESHOLD) for table in self.tables),
        )

    def read(self) -> Serving[DataFrame]:
        """Read the current keys and counts of each table."""
        return Serving._make(
            table.read().drop(*updates.UPDATE_ORDER, "initial") for table in self.tables
        )


def describe_merge(table: KeyedTable) -> DataFrame:
    """Return each row of a serving table with its merge outcome since the table was created.

    ``outcome`` is inserted, replaced or kept; ``old_count`` is the row's count at table creation.
    """
    outcome = (
        F.when(F.isnull("msg_offset"), "kept")
        .when(F.isnull("initial"), "inserted")
        .otherwise("replaced")
    )
    old_count = F.col("initial.votes_count").alias("old_count")
    return table.read().select(
        *table.layout.keys, "votes_count", old_count, outcome.alias("outcome")
    )


def _select_upsert_columns(rows: DataFrame, layout: KeyedLayout) -> DataFrame:
    return rows.select(*layout.keys, "votes_count", *layout.versioned_by)


def _latest_updates(rows: DataFrame, layout: KeyedLayout) -> DataFrame:
    return latest_per_key(
        _select_upsert_columns(rows, layout), layout.keys, layout.versioned_by
    )


def _upsert(table: KeyedTable, rows: DataFrame, label: str | None) -> None:
    # Range-partition on the full key so lookups can skip most files and a hot city is spread across tasks.
    table.upsert(
        _select_upsert_columns(rows, table.layout).repartitionByRange(
            *table.layout.order()
        ),
        label,
    )
