"""Deduplicate votes by ID so that resent messages are not counted twice."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhall.core.tables import BatchFolder
from tallyhall.operators.validation import COUNTED_FIELDS
from tallyhall.schemas import MESSAGE, VOTE, struct
from tallyhall.sources.logs import ARRIVAL_ORDER
from tallyhall.streaming.runtime import Run

# A deduplicated record holds the fields needed for counting and the log position of the full message.
DEDUPLICATED_SCHEMA = struct(
    VOTE["vote_id"],
    *(MESSAGE[name] for name in ARRIVAL_ORDER),
    *(VOTE[name] for name in COUNTED_FIELDS),
)


def start_deduplication(
    valid_df: DataFrame, output: BatchFolder, run: Run
) -> StreamingQuery:
    """Append the first occurrence of each vote ID to ``output``. Deduplication state never expires.

    ``dropDuplicates`` would keep an arbitrary record within a micro-batch and shuffle all duplicates of an
    ID to one task. An aggregation keeps the earliest record and combines duplicates before the shuffle.
    """
    timestamped_df = valid_df.withColumn("batch_time", F.current_timestamp())
    earliest_df = timestamped_df.groupBy("vote_id").agg(
        F.min(F.struct(*ARRIVAL_ORDER, *COUNTED_FIELDS)).alias("first"),
        (F.min("batch_time") == F.max("batch_time")).alias("in_one_batch"),
    )
    # Each micro-batch emits every ID it contains. An ID is new if it has appeared in no other batch.
    return run.start(
        earliest_df.filter("in_one_batch").select("vote_id", "first.*"), output.append
    )
