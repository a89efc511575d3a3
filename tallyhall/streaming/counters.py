"""Streaming counts. Each maintains a queryable table and publishes a changelog."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhall.core.session import cached
from tallyhall.core.tables import KeyedTable
from tallyhall.functions.basics import total
from tallyhall.functions.payloads import parse_typed_fields
from tallyhall.operators.counts import ALL_COUNTS, BY_CANDIDATE, BY_REASON, CountSpec
from tallyhall.operators.reports import header_panels
from tallyhall.operators.validation import COUNTED_FIELDS
from tallyhall.schemas import REJECTED_TOPIC, TEXT, VALID_TOPIC, struct
from tallyhall.sources.logs import FolderLog, MessageLog
from tallyhall.streaming.runtime import Run


class CountStore:
    """Manages the running count tables stored under one directory."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def table(self, spec: CountSpec) -> KeyedTable:
        """Return the table for the given count."""
        return KeyedTable(self._spark, f"{self._folder}/{spec.name}", spec.layout)

    def read(self, spec: CountSpec) -> DataFrame:
        """Read the current rows of the given count."""
        return self.table(spec).read()

    def rejection_kpis(self) -> DataFrame:
        """Return a single row with the current valid total, rejected total and rejection rate."""
        counts_df = self.read(BY_CANDIDATE).unionByName(
            self.read(BY_REASON), allowMissingColumns=True
        )
        valid_total = total("total_votes")
        rejected_total = total("rejected_count")
        return counts_df.agg(
            valid_total.alias("valid_votes"),
            rejected_total.alias("rejected_votes"),
            F.try_divide(rejected_total, valid_total + rejected_total).alias(
                "rejection_rate"
            ),
        )

    def header_panels(
        self, candidate_city_df: DataFrame, candidates_df: DataFrame
    ) -> DataFrame:
        """Build the report's header and rejection panels from these counts and the candidate serving table."""
        return header_panels(
            self.rejection_kpis(),
            self.read(BY_REASON),
            candidate_city_df,
            candidates_df,
        )


def stream_count_input(validated_log: MessageLog) -> DataFrame:
    """Stream the validator's output with the grouping columns used by the counts.

    A folder log stores these columns alongside the payload, so the payload is never read. Kafka stores only the payload.
    """
    topics = (VALID_TOPIC, REJECTED_TOPIC)
    columns = dict.fromkeys((*COUNTED_FIELDS, "error_reason"), TEXT)
    if not isinstance(validated_log, FolderLog):
        return validated_log.stream(*topics).select(
            "*", parse_typed_fields("msg_value", struct(**columns))
        )
    missing_columns_error = F.when(
        F.col("topic") == VALID_TOPIC,
        F.raise_error("This log lacks the validator's count columns"),
    )
    return validated_log.stream(*topics, **columns).withColumn(
        "candidate_id", F.coalesce("candidate_id", missing_columns_error)
    )


def start_count(
    votes_df: DataFrame,
    spec: CountSpec,
    store: CountStore,
    changelog: MessageLog,
    run: Run,
) -> StreamingQuery:
    """Start a query that maintains one count over a stream of parsed messages.

    After each micro-batch, the changed groups are upserted into the table and appended to the changelog
    as absolute values. There is no watermark, so late votes are always counted. A one-minute window is
    published while it is still open.
    """
    table = store.table(spec)

    def publish_updates(updates_df: DataFrame, label: str) -> None:
        with cached(updates_df):
            table.upsert(updates_df, label)
            changelog.append(spec.to_messages(updates_df), label)

    return run.part(spec.name).start(spec.aggregate(votes_df), publish_updates)


def start_counts(
    validated_df: DataFrame,
    store: CountStore,
    changelog: MessageLog,
    run: Run,
    specs: Sequence[CountSpec] = ALL_COUNTS,
) -> list[StreamingQuery]:
    """Start one query per count over the output of ``stream_count_input``."""
    input_dfs = [
        validated_df.filter(F.col("topic") == spec.input_topic) for spec in specs
    ]
    return [
        start_count(votes_df, spec, store, changelog, run)
        for votes_df, spec in zip(input_dfs, specs)
    ]
