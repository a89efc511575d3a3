"""Streaming rankings of candidates and top communes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhall.core.grouping import top_n_rows, with_rank
from tallyhall.core.session import cached
from tallyhall.core.tables import BatchFolder
from tallyhall.functions.basics import is_non_empty
from tallyhall.operators.reports import TOP_COMMUNES
from tallyhall.schemas import INT, LONG, TEXT, struct
from tallyhall.streaming.runtime import Run

RANKING_SCHEMA = struct(board=TEXT, place=INT, item=TEXT, votes=LONG)


def start_top_n_rankings(
    valid_df: DataFrame,
    rankings: BatchFolder,
    run: Run,
    top_communes: int = TOP_COMMUNES,
) -> StreamingQuery:
    """Publish the candidate and commune rankings together after every batch.

    The state store holds every vote total. Totals only increase, so each ranking can be computed
    incrementally from the previous ranking and the updated totals.
    """

    def publish_rankings(updates_df: DataFrame, batch_label: str) -> None:
        combined_df = updates_df.unionByName(
            rankings.read(RANKING_SCHEMA).drop("place")
        )
        with cached(
            combined_df.groupBy("board", "item").agg(F.max("votes").alias("votes"))
        ) as totals_df:
            order_by = (F.desc("votes"), "item")
            candidates_df = with_rank(
                totals_df.filter(F.col("board") == "candidates"), *order_by
            )
            communes_df = top_n_rows(
                totals_df.filter(F.col("board") == "communes"), top_communes, *order_by
            )
            rankings.replace(
                candidates_df.union(communes_df).select(*RANKING_SCHEMA.names),
                batch_label,
            )

    keys_df = valid_df.select(
        F.col("candidate_id").alias("candidates"), F.col("city_code").alias("communes")
    )
    items_df = keys_df.unpivot([], keys_df.columns, "board", "item").filter(
        is_non_empty("item")
    )
    return run.start(
        items_df.groupBy("board", "item").agg(F.count("*").alias("votes")),
        publish_rankings,
    )
