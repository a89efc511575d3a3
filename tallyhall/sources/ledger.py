"""Reconcile votes delivered by file with votes from the live stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhall.core.joins import materialize_lookup, filter_possible_matches
from tallyhall.core.storage import materialize, scratch_folder
from tallyhall.core.tables import BatchFolder, KeyedLayout, KeyedTable
from tallyhall.functions.basics import is_non_empty, total
from tallyhall.operators import lookups, validation
from tallyhall.operators.integrity import time_sort_key
from tallyhall.schemas import BOOLEAN, LONG, TEXT, struct

# An entry aggregates all votes that share an id. Entries can be re-aggregated in any order and
# any number of times with the same result, which makes merges idempotent.
_LEDGER_LAYOUT = KeyedLayout(
    struct(
        vote_id=TEXT,
        only_in_files=BOOLEAN,
        received=LONG,
        candidate_id=TEXT,
        in_files=BOOLEAN,
        disputed=BOOLEAN,
    ),
    keys=("vote_id",),
)

_APPLIED_FILES_SCHEMA = struct(
    file_name=TEXT, department_code=TEXT, block=TEXT, added_votes=LONG
)


class VoteLedger:
    """Votes deduplicated by id. Live votes take precedence over file votes, then earlier over later."""

    def __init__(self, spark: SparkSession, folder: str):
        self._table = KeyedTable(spark, folder, _LEDGER_LAYOUT)

    def merge_live(self, valid_votes: DataFrame) -> None:
        """Merge valid typed votes into the ledger."""
        self._merge(valid_votes, from_file=False)

    def merge_files(self, lines: DataFrame, candidates: DataFrame) -> None:
        """Validate vote file lines and merge the valid votes into the ledger."""
        payload = validation.LINE_PAYLOAD
        fields = payload.texts("vote_id", "candidate_id", "ingestion_ts")
        self._merge(
            validation.filter_valid_payloads(lines, payload, candidates).select(
                *fields
            ),
            from_file=True,
        )

    def read(self) -> DataFrame:
        """Return each vote id with its candidate, ``origin`` and a ``disputed`` flag for conflicting candidates."""
        origin = F.when(F.col("only_in_files"), "file").when(F.col("in_files"), "both")
        entries = self._table.read().withColumn("origin", origin.otherwise("live"))
        return entries.select("vote_id", "candidate_id", "origin", "disputed")

    def _merge(self, votes: DataFrame, from_file: bool) -> None:
        entries = votes.select(
            "vote_id",
            F.lit(from_file).alias("only_in_files"),
            time_sort_key("ingestion_ts").alias("received"),
            "candidate_id",
            F.lit(from_file).alias("in_files"),
            F.lit(False).alias("disputed"),
        )
        entries = _deduplicate_by_vote_id(entries)
        with scratch_folder(votes.sparkSession, "ledger") as scratch_dir:
            if self._table.folder.batches():
                # False-positive matches are harmless: those entries are written back unchanged.
                entries = materialize(entries, f"{scratch_dir}/entries")
                existing_entries = filter_possible_matches(
                    self._table.read(), entries.select("vote_id")
                )
                entries = _deduplicate_by_vote_id(entries.unionByName(existing_entries))
            self._table.upsert(entries)


def _deduplicate_by_vote_id(entries: DataFrame) -> DataFrame:
    merged = entries.groupBy("vote_id").agg(
        F.min(F.struct("only_in_files", "received", "candidate_id")).alias("first"),
        F.max("in_files").alias("in_files"),
        (F.max("disputed") | (F.min("candidate_id") != F.max("candidate_id"))).alias(
            "disputed"
        ),
    )
    return merged.select("vote_id", "first.*", "in_files", "disputed")


def backfill_departments(
    stored_counts: DataFrame,
    lines: DataFrame,
    communes: DataFrame,
    candidates: DataFrame,
    folder: str,
) -> DataFrame:
    """Backfill the stored department counts with valid votes from files, applying each file only once.

    ``folder/applied_files`` records each file's contribution. The result is always ``stored_counts``
    plus those contributions; it is written to ``folder/votes_by_department_block`` and returned.
    """
    spark = stored_counts.sparkSession
    applied_files = BatchFolder(spark, f"{folder}/applied_files")
    applied_file_names = (
        applied_files.read(_APPLIED_FILES_SCHEMA).select("file_name").distinct()
    )
    new_lines = lines.join(materialize_lookup(applied_file_names), "file_name", "anti")
    applied_files.append(_count_file_contributions(new_lines, communes, candidates))

    added_counts = applied_files.read(_APPLIED_FILES_SCHEMA).filter(
        F.col("added_votes") > 0
    )
    combined_counts = stored_counts.unionByName(added_counts, allowMissingColumns=True)
    updated_counts = combined_counts.groupBy("department_code", "block").agg(
        total("votes_count").alias("stored_votes"),
        total("added_votes").alias("added_votes"),
        (total("votes_count") + total("added_votes")).alias("votes_count"),
    )
    return BatchFolder(spark, f"{folder}/votes_by_department_block").replace(
        updated_counts
    )


def _count_file_contributions(
    lines: DataFrame, communes: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Count valid votes with a known department by file, department and block. Files with none still get a row."""
    payload = validation.LINE_PAYLOAD
    votes = validation.classify_payloads(lines, payload, candidates).select(
        "file_name", "error_reason", *payload.texts("city_code", "candidate_id")
    )
    is_countable = F.isnull("error_reason") & is_non_empty("department_code")
    return (
        lookups.enrich_votes(votes, communes, candidates)
        .groupBy(
            "file_name", "department_code", F.col("candidate_block").alias("block")
        )
        .agg(F.count_if(is_countable).alias("added_votes"))
    )
