"""Load count changelogs into the serving tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhall.core.tables import KeyedLayout, KeyedTable
from tallyhall.functions.basics import total
from tallyhall.operators import updates
from tallyhall.schemas import LONG, TEXT, struct
from tallyhall.sources.serving import ServingStore
from tallyhall.streaming.runtime import Run

OUTCOMES_LAYOUT = KeyedLayout(
    struct(topic=TEXT, outcome=TEXT, messages=LONG, writes=LONG), ("topic", "outcome")
)


def start_loader(
    changelog_df: DataFrame, store: ServingStore, run: Run, recover_keys: bool = True
) -> StreamingQuery:
    """Upsert a stream of changelog messages into the serving tables, creating them if needed.

    The query reports the metrics ``updates``, ``skipped`` and ``writes`` (table writes from non-skipped updates).
    A failed write fails the micro-batch. Upserts are idempotent, so resuming or replaying gives the same final counts.
    """
    store.create()
    decoded_df = updates.decode_updates(changelog_df, recover_keys).observe(
        "loader",
        F.count("*").alias("updates"),
        F.count_if(F.col("outcome") != "stored").alias("skipped"),
        total(updates.table_write_count()).alias("writes"),
    )
    return run.start(updates.filter_valid_updates(decoded_df), store.apply)


def start_outcome_counts(
    changelog_df: DataFrame, table: KeyedTable, run: Run
) -> StreamingQuery:
    """Maintain message and write counts per topic and load outcome in a table with ``OUTCOMES_LAYOUT``."""
    return run.start(
        updates.count_outcomes(updates.decode_updates(changelog_df)), table.upsert
    )
