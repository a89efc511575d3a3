"""Read and write the candidate list (CSV) and the commune register (JSON array)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tallyhall.core import storage
from tallyhall.core.grouping import latest_per_key
from tallyhall.core.tables import BatchFolder, empty_frame
from tallyhall.functions.basics import is_non_empty
from tallyhall.functions.payloads import to_compact_json
from tallyhall.operators.lookups import require_valid_communes, filter_valid_communes
from tallyhall.schemas import CANDIDATE, COMMUNE, DOUBLE, POINT, struct, drop_fields
from tallyhall.sources import documents

_CANDIDATE_FILE_SCHEMA = drop_fields(CANDIDATE, "line_no")

# Standard CSV: quotes are escaped by doubling and whitespace is preserved. Spark's defaults differ.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Maps JSON field names in the commune file to column names in the register.
_COMMUNE_FIELDS = {
    "nom": "nom",
    "code": "code",
    "codeDepartement": "code_departement",
    "codeRegion": "code_region",
    "population": "population",
    "centre": "centre",
}
_COMMUNE_FILE_SCHEMA = struct(
    **{
        field: COMMUNE[name].dataType
        for field, name in _COMMUNE_FIELDS.items()
        if name != "centre"
    },
    centre=struct(*POINT, coordinates=ArrayType(DOUBLE)),
)


def write_candidates(candidates: DataFrame, folder: str) -> str:
    """Export the list in line order as ``candidates.csv``, and return the file's path."""
    lines = candidates.fillna("").repartition(1).sortWithinPartitions("line_no")
    writer = lines.select(*_CANDIDATE_FILE_SCHEMA.names).write.options(
        **CSV_OPTIONS, quoteAll=True
    )
    return documents.publish_file(
        writer.csv, BatchFolder(lines.sparkSession, folder), "candidates.csv"
    )


def read_candidates(spark: SparkSession, path: str, required: bool = True) -> DataFrame:
    """Read a candidate file, assigning ``line_no`` in file order and filling nulls with empty strings.

    Columns are matched by header name, and only ``candidate_id`` is mandatory.
    Validation requires the file. Reports pass ``required=False`` to treat a missing file as empty.
    """
    if not storage.exists(spark, path):
        if required:
            raise FileNotFoundError(f"There is no candidate file at {path}")
        return empty_frame(spark, CANDIDATE)
    # With multiLine the file is never split across partitions, so the generated ids follow line order.
    lines = spark.read.options(**CSV_OPTIONS, multiLine=True).csv(path)
    lines = lines.toDF(*(name.strip("\ufeff ") for name in lines.columns))
    if "candidate_id" not in lines.columns:
        raise ValueError(
            f"The header of the candidate file {path} has no candidate_id column"
        )
    columns = (
        F.col(name) if name in lines.columns else F.lit("").alias(name)
        for name in _CANDIDATE_FILE_SCHEMA.names
    )
    return _numbered(lines.select(*columns).fillna(""), "line_no").select(
        *CANDIDATE.names
    )


def write_communes(communes: DataFrame, folder: str) -> str:
    """Export communes as ``communes.json``, sorted by ``entry_no``, and return the file's path."""
    entry = F.struct(
        *(F.col(name).alias(field) for field, name in _COMMUNE_FIELDS.items())
    )
    return documents.write_json_array(
        communes,
        to_compact_json(entry),
        "entry_no",
        folder,
        "communes.json",
        frame=("[", "]"),
    )


def read_communes(
    spark: SparkSession,
    path: str,
    sample_path: str | None = None,
    required: bool = True,
) -> DataFrame:
    """Read the commune file, falling back to ``sample_path`` if it is missing.

    ``centre`` may be a GeoJSON point, as in the downloaded register, or have ``lon`` and ``lat`` fields.
    Publishing votes requires a file with at least one valid commune. Reports can show codes instead
    of names, so they pass ``required=False``.
    """
    search_paths = [search_path for search_path in (path, sample_path) if search_path]
    resolved_path = next(
        (
            search_path
            for search_path in search_paths
            if storage.exists(spark, search_path)
        ),
        None,
    )
    if resolved_path is None:
        if required:
            raise FileNotFoundError(
                f"There is no commune file at {' or '.join(search_paths)}"
            )
        return empty_frame(spark, COMMUNE)
    entries = spark.read.schema(_COMMUNE_FILE_SCHEMA).json(
        resolved_path, multiLine=True, mode="FAILFAST"
    )
    lon, lat = (
        F.coalesce(F.get("centre.coordinates", index), f"centre.{axis}")
        for index, axis in enumerate(POINT.names)
    )
    entries = entries.withColumn(
        "centre", F.when(F.isnotnull("centre"), F.struct(lon, lat).cast(POINT))
    )
    communes = _numbered(
        entries.withColumnsRenamed(_COMMUNE_FIELDS), "entry_no"
    ).select(*COMMUNE.names)
    if required:
        require_valid_communes(communes)
    return communes


class LookupStore:
    """Imported candidate and commune lookup tables, deduplicated by id and code respectively."""

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = BatchFolder(spark, folder)

    def import_files(self, candidates_path: str, communes_path: str) -> str:
        """Atomically replace both tables and return their folder. If either file is invalid, neither changes."""
        spark = self._folder.spark
        candidates = read_candidates(spark, candidates_path).filter(
            is_non_empty("candidate_id")
        )
        communes = filter_valid_communes(read_communes(spark, communes_path))

        def write_tables(path: str) -> None:
            latest_per_key(candidates, ["candidate_id"], ["line_no"]).write.parquet(
                f"{path}/candidates.parquet"
            )
            latest_per_key(communes, ["code"], ["entry_no"]).write.parquet(
                f"{path}/communes.parquet"
            )

        return self._folder.publish(write_tables)

    def exists(self) -> bool:
        """Return whether the lookup tables have been imported."""
        return bool(self._folder.batches())

    def candidates(self) -> DataFrame:
        """Return the latest record for each non-empty candidate id."""
        return self._folder.spark.read.schema(CANDIDATE).parquet(
            f"{self._folder.latest_path()}/candidates.parquet"
        )

    def communes(self) -> DataFrame:
        """Return the latest record that has a name for each non-empty commune code."""
        return self._folder.spark.read.schema(COMMUNE).parquet(
            f"{self._folder.latest_path()}/communes.parquet"
        )


def _numbered(df: DataFrame, id_col: str) -> DataFrame:
    # Streaming queries reject monotonically_increasing_id() even on the static side of a join, and
    # would re-parse the file on every micro-batch. Materializing the result avoids both.
    return storage.materialize(
        df.withColumn(id_col, F.monotonically_increasing_id() + 1)
    )
