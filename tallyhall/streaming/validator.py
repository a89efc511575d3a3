"""Streaming validation that splits raw messages into valid and rejected messages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhall.operators.validation import route_messages
from tallyhall.sources.logs import MessageLog
from tallyhall.streaming.runtime import Run


def start_validator(
    raw_df: DataFrame, candidates_df: DataFrame, output: MessageLog, run: Run
) -> StreamingQuery:
    """Route every raw message to the valid or the rejected topic of ``output``.

    Both topics are written in one pass. The query reports ``total``, ``valid`` and ``rejected`` as observed metrics.
    """
    routed_df = route_messages(raw_df, candidates_df).observe(
        "validator",
        F.count("*").alias("total"),
        F.count_if(F.isnull("error_reason")).alias("valid"),
        F.count("error_reason").alias("rejected"),
    )
    return run.start(routed_df, output.append)
