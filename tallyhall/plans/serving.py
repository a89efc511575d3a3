"""Plans that read the count changelogs, and load and query the serving tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhall.operators import browsing, updates
from tallyhall.operators.counts import BY_DEPARTMENT_BLOCK
from tallyhall.plans.inputs import STORED_TABLES, read_stored_tables
from tallyhall.plans.workspace import Workspace
from tallyhall.schemas import Serving
from tallyhall.sources import serving
from tallyhall.sources.dataset import Dataset
from tallyhall.sources.logs import ARRIVAL_ORDER
from tallyhall.sources.replay import Replay
from tallyhall.sources.serving import ServingStore
from tallyhall.streaming import loader
from tallyhall.streaming.follow import tail_replay
from tallyhall.streaming.runtime import await_queries

_POSITION_COLUMNS = ("topic", "partition_no", "msg_offset")
_CITY_COLUMNS = ("city_code", "minute_bucket", "candidate_id", "votes_count")
_UNIFIED_COLUMNS = ("area_code", "minute_bucket", "choice", "votes_count")


def load_serving_tables(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream the changelogs into the three serving tables and return their union."""
    tables = _load_tables(Dataset(spark, data_dir), Workspace(spark, work_dir))
    return _to_unified_schema(tables).select("table_name", *_UNIFIED_COLUMNS)


def inspect_live_tables(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, limit: int = 50
) -> DataFrame:
    """Load and preview the serving tables, and look up every listed commune, candidate and department."""
    data = Dataset(spark, data_dir)
    requests = Serving(
        (data["communes"].select("code"), limit),
        (data["candidates"].select("candidate_id"), limit),
        (data["department_shapes"].select("code"), None),
    )
    results = Serving._make(
        browsing.batch_lookup(table, layout, *request).union(
            browsing.preview_rows(table, layout)
        )
        for table, layout, request in zip(
            _load_tables(data, Workspace(spark, work_dir)),
            serving.TABLE_LAYOUTS,
            requests,
        )
    )
    return _to_unified_schema(results).select(
        "table_name", "request", "place", *_UNIFIED_COLUMNS, "matching_rows"
    )


def upsert_city_tables(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert the city updates into copies of both stored city tables and return the merge outcomes."""
    data = Dataset(spark, data_dir)
    store = ServingStore(spark, Workspace(spark, work_dir).path("serving"))
    store.create(read_stored_tables(data)._replace(department_block=None))
    store.apply_to_cities(_read_city_updates(data))
    merged = zip(
        serving.TABLE_NAMES,
        map(
            serving.describe_merge,
            (store.tables.city_minute, store.tables.candidate_city),
        ),
    )
    return _union_tables(
        {name: df.select(*_CITY_COLUMNS, "outcome") for name, df in merged}
    )


def upsert_department_block(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert the department updates into a copy of the stored table and return the merge outcomes."""
    data = Dataset(spark, data_dir)
    store = ServingStore(spark, Workspace(spark, work_dir).path("serving"))
    store.create(Serving(None, None, data["stored_department_block"]))
    store.apply_to_departments(_read_department_updates(data))
    return serving.describe_merge(store.tables.department_block)


def normalize_city_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize city changelog messages to one schema, regardless of field naming convention."""
    return _read_city_updates(Dataset(spark, data_dir)).select(
        *_POSITION_COLUMNS, *_CITY_COLUMNS, "recovered"
    )


def normalize_dept_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize department changelog messages to one schema, regardless of field naming convention."""
    department_updates = _read_department_updates(Dataset(spark, data_dir))
    return department_updates.select(
        "partition_no", "msg_offset", "department_code", "block", "votes_count"
    )


def loader_counters(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Count changelog messages by outcome (stored or skipped) and reason, along with the resulting writes."""
    data = Dataset(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    table = workspace.keyed_table("outcomes", loader.OUTCOMES_LAYOUT)
    await_queries(
        loader.start_outcome_counts(data.stream("count_updates"), table, workspace.run)
    )
    return table.read()


def clean_vote_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coerce each update's loosely typed count to an integer."""
    return updates.coerce_counts(Dataset(spark, data_dir)["count_updates"])


def count_decrease_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find updates that decreased a published count, and flag whether a later update restored it."""
    decoded = updates.decode_updates(Dataset(spark, data_dir)["count_updates"])
    decreases = updates.find_count_decreases(updates.filter_valid_updates(decoded))
    count_name = (
        F.when(F.col("for_department"), "dept_block")
        .otherwise("city_minute")
        .alias("count_name")
    )
    return decreases.select(
        *_POSITION_COLUMNS, count_name, *_UNIFIED_COLUMNS, "previous_count", "restored"
    )


def compact_changelog(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write a compacted copy of the changelogs with only the latest update per key."""
    compacted = updates.compact_changelog(Dataset(spark, data_dir)["count_updates"])
    compacted = Workspace(spark, work_dir).table("compacted").replace(compacted)
    return compacted.select(
        *_POSITION_COLUMNS,
        "msg_time",
        F.hex("msg_key").alias("key_hex"),
        "msg_value",
        "superseded"
    )


def stream_follow_changes(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, limit: int = 10
) -> DataFrame:
    """Tail the department changelog until the first ``limit`` updates have arrived."""
    workspace = Workspace(spark, work_dir)
    messages = Dataset(spark, data_dir)["count_updates"].filter(
        F.col("topic") == BY_DEPARTMENT_BLOCK.topic
    )
    replay = Replay(
        messages.select(*ARRIVAL_ORDER, "msg_value"),
        ARRIVAL_ORDER,
        workspace.path("replay"),
    )
    return tail_replay(replay, limit, workspace.table("followed"), workspace.run)


def city_history(
    spark: SparkSession, data_dir: str, city_code: str = "41007", limit: int = 50
) -> DataFrame:
    """Look up one commune's stored counts, newest minute first."""
    table = Dataset(spark, data_dir)["stored_city_minute"]
    return browsing.lookup_by_key(
        table, serving.TABLE_LAYOUTS.city_minute, city_code, limit
    )


def candidate_distribution(
    spark: SparkSession, data_dir: str, candidate_id: str = "C01", limit: int = 50
) -> DataFrame:
    """Look up one candidate's stored counts by commune and minute."""
    table = Dataset(spark, data_dir)["stored_candidate_city"]
    return browsing.lookup_by_key(
        table, serving.TABLE_LAYOUTS.candidate_city, candidate_id, limit
    )


def department_breakdown(
    spark: SparkSession, data_dir: str, department_code: str = "41"
) -> DataFrame:
    """Look up one department's stored counts by block."""
    table = Dataset(spark, data_dir)["stored_department_block"]
    return browsing.lookup_by_key(
        table, serving.TABLE_LAYOUTS.department_block, department_code
    )


def preview_serving_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and the first rows of each stored serving table."""
    tables = read_stored_tables(Dataset(spark, data_dir))
    return reduce(
        DataFrame.union,
        map(browsing.preview, STORED_TABLES, tables, serving.TABLE_LAYOUTS),
    )


def _load_tables(data: Dataset, workspace: Workspace) -> Serving[DataFrame]:
    store = ServingStore(data.spark, workspace.path("serving"))
    await_queries(
        loader.start_loader(data.stream("count_updates"), store, workspace.run)
    )
    store.settle()
    return store.read()


def _to_unified_schema(tables: Serving[DataFrame]) -> DataFrame:
    """Union the three tables, tagged by ``table_name`` and keyed by area, minute and choice."""
    renames = {
        "city_code": "area_code",
        "department_code": "area_code",
        "candidate_id": "choice",
        "block": "choice",
    }
    aligned = tables._replace(
        department_block=tables.department_block.withColumn("minute_bucket", F.lit(""))
    )
    return _union_tables(
        {
            name: df.withColumnsRenamed(renames)
            for name, df in zip(serving.TABLE_NAMES, aligned)
        }
    )


def _read_city_updates(data: Dataset) -> DataFrame:
    return updates.select_city_updates(
        updates.filter_valid_updates(updates.decode_updates(data["count_updates"]))
    )


def _read_department_updates(data: Dataset) -> DataFrame:
    return updates.select_department_updates(
        updates.filter_valid_updates(updates.decode_updates(data["count_updates"]))
    )


def _union_tables(tables: dict[str, DataFrame]) -> DataFrame:
    tagged = (
        df.select(F.lit(name).alias("table_name"), "*") for name, df in tables.items()
    )
    return reduce(DataFrame.unionByName, tagged)
