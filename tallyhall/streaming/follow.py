"""Tail a changelog for a limited number of updates to verify that counts are being published."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhall.core.grouping import top_n_rows
from tallyhall.core.tables import BatchFolder
from tallyhall.functions.payloads import Payload
from tallyhall.schemas import INT, MESSAGE, struct
from tallyhall.sources.logs import ARRIVAL_ORDER
from tallyhall.streaming.runtime import Run

_OUTPUT_COLUMNS = ("partition_no", "msg_offset", "msg_time", "msg_value")
_OUTPUT_SCHEMA = struct(
    *struct(seq_no=INT), *(MESSAGE[name] for name in _OUTPUT_COLUMNS)
)


def tail_updates(
    changelog_df: DataFrame, limit: int, output: BatchFolder, run: Run
) -> DataFrame:
    """Write the first ``limit`` JSON updates of a stream to ``output``, then stop the query and return them."""
    payload = Payload("msg_value")
    written_count = 0

    def write_batch(batch_df: DataFrame, label: str) -> None:
        nonlocal written_count
        existing_count = output.read(_OUTPUT_SCHEMA).count()
        if existing_count < limit:
            earliest_df = top_n_rows(batch_df, limit - existing_count, *ARRIVAL_ORDER)
            output.append(
                earliest_df.select(
                    (F.col("place") + existing_count).alias("seq_no"), *_OUTPUT_COLUMNS
                ),
                label,
            )
        written_count = output.read(_OUTPUT_SCHEMA).count()

    query = run.start(
        payload.parse(changelog_df).filter(payload.is_object).select(*_OUTPUT_COLUMNS),
        write_batch,
    )
    try:
        while written_count < limit and not query.awaitTermination(1):
            pass
    finally:
        query.stop()
    return output.read(_OUTPUT_SCHEMA)


def tail_replay(
    replay: Iterable[DataFrame], limit: int, output: BatchFolder, run: Run
) -> DataFrame:
    """Run ``tail_updates`` over a replay, consuming only the batches needed to reach ``limit``."""
    for changelog_df in replay:
        if tail_updates(changelog_df, limit, output, run).count() >= limit:
            break
    return output.read(_OUTPUT_SCHEMA)
