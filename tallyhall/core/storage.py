"""Utilities for Hadoop-compatible file systems, shared temporary directories and checkpointing."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallyhall.core.session import is_local


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a regular file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create the directory and its parents if they do not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def list_names(spark: SparkSession, folder: str, prefix: str = "") -> list[str]:
    """Return the sorted entry names that start with ``prefix``, or an empty list if ``folder`` is missing."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    # Fetch the paths as one string to limit Py4J calls, since a long-lived table has thousands of entries.
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(hadoop_path)
    )
    listing = (
        getattr(spark._jvm, "scala.collection.immutable.ArraySeq")
        .unsafeWrapArray(paths)
        .mkString("\n")
    )
    names = (path.rpartition("/")[2] for path in listing.splitlines())
    return sorted(name for name in names if name.startswith(prefix))


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files under a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory, raising ``FileExistsError`` if the target exists."""
    fs, source_path = _resolve_hadoop_path(spark, source)
    if exists(spark, target):
        raise FileExistsError(target)
    if not fs.rename(source_path, _resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"Could not rename {source} to {target}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    return spark.read.text(path, wholetext=True).first()[0]


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave that unset."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder and not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder or tempfile.mkdtemp(prefix="tallyhall-"))
    return (folder or sc.getCheckpointDir()).rstrip("/")


def new_temp_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(
    spark: SparkSession, purpose: str, parent: str | None = None
) -> Iterator[str]:
    """Create a temporary directory under ``parent`` or the checkpoint directory, and delete it on exit."""
    folder = f"{parent or get_checkpoint_dir(spark)}/{purpose}-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        fs.delete(hadoop_path, True)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to truncate its lineage. The result survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame, path: str | None = None) -> DataFrame:
    """Like ``checkpoint``, but write Parquet to get size statistics and column pruning.

    If ``path`` is omitted, write to a temporary directory that is deleted when the application exits.
    """
    spark = df.sparkSession
    folder = path or new_temp_path(spark, "step")
    df.write.parquet(folder)
    if not path:
        fs, hadoop_path = _resolve_hadoop_path(spark, folder)
        fs.deleteOnExit(hadoop_path)
    return spark.read.schema(df.schema).parquet(folder)


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate without running a job. Unknown sizes yield a very large value."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
