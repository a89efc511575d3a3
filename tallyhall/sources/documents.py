"""Single-file exports for small lists and map layers that external programs load in full."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhall.core import storage
from tallyhall.core.tables import BatchFolder

_OPENING, _BODY, _CLOSING = range(3)


def write_json_array(
    df: DataFrame,
    element: Column,
    order_col: str,
    folder: str,
    file_name: str,
    frame: tuple[str, str],
) -> str:
    """Publish a file with each row's JSON ``element`` on its own line, wrapped in the ``frame`` prefix and suffix.

    Returns the file's path. The elements are streamed, so the document is never held in memory.
    """
    spark = df.sparkSession
    elements = df.select(
        F.lit(_BODY).alias("section"), element.alias("text"), order_col
    )
    prefix_df, suffix_df = (
        spark.range(1).select(F.lit(section), F.lit(text), F.lit(None))
        for section, text in zip((_OPENING, _CLOSING), frame)
    )
    window = Window.partitionBy().orderBy("section", order_col)
    needs_comma = (F.col("section") == _BODY) & (
        F.lead("section").over(window) == _BODY
    )
    line = F.concat("text", F.when(needs_comma, ",").otherwise(""))
    lines = elements.union(prefix_df).union(suffix_df).withColumn("line", line)
    document = (
        lines.coalesce(1).sortWithinPartitions("section", order_col).select("line")
    )
    return publish_file(document.write.text, BatchFolder(spark, folder), file_name)


def publish_file(
    write: Callable[[str], None], folder: BatchFolder, file_name: str
) -> str:
    """Publish the single part file produced by ``write`` as ``file_name``, replacing any previous version."""

    def write_and_rename(path: str) -> None:
        write(path)
        (part_file,) = storage.list_names(folder.spark, path, "part-")
        storage.rename(folder.spark, f"{path}/{part_file}", f"{path}/{file_name}")

    return f"{folder.publish(write_and_rename)}/{file_name}"
