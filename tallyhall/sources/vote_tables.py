"""Tables of valid votes, rejected votes and quarantined malformed lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from tallyhall.core.tables import BatchFolder
from tallyhall.operators.validation import (
    MALFORMED_PAYLOAD,
    RULES,
    UNKNOWN_CANDIDATE,
    flag_rule_failures,
)
from tallyhall.schemas import BOOLEAN, TEXT, VOTE, struct

_REVALIDATED_SUFFIX = "-revalidated"


class VoteTables:
    """Classified votes stored under ``folder/batch=.../status=...``.

    All statuses are written in one pass and committed atomically, so a vote is always in exactly one
    table. The valid table is append-only; revalidation rewrites only the rejected votes.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: StructType = VOTE):
        self._folder = BatchFolder(spark, folder)
        self._schema = schema

    def add(self, classified_df: DataFrame, label: str | None = None) -> None:
        """Append votes, routing each to a table based on its ``error_reason``."""
        self._commit(classified_df, label)

    def replace(self, classified_df: DataFrame) -> None:
        """Overwrite all tables with the given votes."""
        self._commit(classified_df, full=True)

    def valid(self) -> DataFrame:
        """Read the valid votes using the declared schema."""
        return self._read("valid", self._folder.current_batches())

    def rejected(self, **extra_columns: DataType) -> DataFrame:
        """Read the currently rejected votes with their ``error_reason``."""
        batches = self._folder.current_batches(_REVALIDATED_SUFFIX)
        return self._read("rejected", batches, error_reason=TEXT, **extra_columns)

    def quarantined(self) -> DataFrame:
        """Read the file name and text of each line that is not a JSON object."""
        lines_df = self._read(
            "quarantined",
            self._folder.current_batches(),
            file_name=TEXT,
            line_text=TEXT,
        )
        return lines_df.select("file_name", "line_text")

    def classified(self, **extra_columns: DataType) -> DataFrame:
        """Return the union of all tables, including ``error_reason`` and any ``extra_columns``."""
        columns = {"error_reason": TEXT, **extra_columns}
        batches = self._folder.current_batches()
        return (
            self._read("valid", batches, **columns)
            .union(self.rejected(**extra_columns))
            .union(self._read("quarantined", batches, **columns))
        )

    def revalidate(self, candidates_df: DataFrame) -> DataFrame:
        """Revalidate rejected votes against a corrected candidate list and move those that pass to the valid table.

        Only unknown-candidate rejections can be resolved, and only if the ID was sent as a string. The other
        rules are not reapplied, because a stored ID such as ``0`` has lost its original JSON type.
        Returns the revalidated votes with their ``old_reason`` and ``new_reason``.
        """
        rejected_df = self.rejected(file_name=TEXT, mistyped_candidate=BOOLEAN)
        reason = F.col("error_reason")
        is_known_candidate = ~F.col("unknown_candidate") & ~F.col(
            "mistyped_candidate"
        ).eqNullSafe(True)
        reason_cols = {
            "old_reason": reason,
            "error_reason": F.when(
                (reason != UNKNOWN_CANDIDATE) | ~is_known_candidate, reason
            ),
        }
        revalidated_df = (
            flag_rule_failures(rejected_df, candidates_df)
            .withColumns(reason_cols)
            .drop(*RULES)
        )
        batch = self._commit(
            revalidated_df, f"{self._folder.next_number()}{_REVALIDATED_SUFFIX}"
        )
        committed_df = self._folder.read(
            struct(*self._schema, old_reason=TEXT, error_reason=TEXT), [batch]
        )
        return committed_df.withColumnRenamed("error_reason", "new_reason")

    def _commit(
        self, classified_df: DataFrame, label: str | None = None, full: bool = False
    ) -> str:
        reason = F.col("error_reason")
        status = F.when(reason.isNull(), "valid").when(
            reason == MALFORMED_PAYLOAD, "quarantined"
        )
        writer = classified_df.withColumn("status", status.otherwise("rejected")).write
        return self._folder.commit(writer.partitionBy("status").parquet, label, full)

    def _read(
        self, status: str, batches: list[str], **extra_columns: DataType
    ) -> DataFrame:
        df = self._folder.read(
            struct(*self._schema, **extra_columns, status=TEXT), batches
        )
        return df.filter(F.col("status") == status).drop("status")
