"""Storage locations for a plan's outputs and checkpoints."""

from pyspark.sql import SparkSession

from tallyhall.core.storage import new_temp_path
from tallyhall.core.tables import BatchFolder, KeyedLayout, KeyedTable
from tallyhall.sources.logs import FolderLog
from tallyhall.streaming.runtime import Run


class Workspace:
    """A plan's working directory. Defaults to a new one under the cluster's shared checkpoint directory."""

    def __init__(self, spark: SparkSession, folder: str | None):
        self._spark = spark
        self.folder = folder or new_temp_path(spark, "plan")
        self.run = Run(self.path("progress"))

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self.folder}/{name}"

    def log(self, name: str) -> FolderLog:
        """Return the named message log."""
        return FolderLog(self._spark, self.path(name))

    def table(self, name: str) -> BatchFolder:
        """Return the named table for appends or overwrites."""
        return BatchFolder(self._spark, self.path(name))

    def keyed_table(self, name: str, layout: KeyedLayout) -> KeyedTable:
        """Return the named table for upserts."""
        return KeyedTable(self._spark, self.path(name), layout)
