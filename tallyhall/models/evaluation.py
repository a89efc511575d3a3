"""Shared model evaluation helpers: the holdout split, deterministic sums and metrics reporting."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhall.core.tables import BatchFolder
from tallyhall.functions.basics import as_column

logger = logging.getLogger(__name__)


def is_held_out() -> Column:
    """Return whether a vote is in the holdout set, which contains all the votes of a quarter of the voters."""
    return F.coalesce(
        F.substring("voter_hash", -1, 1).isin("0", "1", "2", "3"), F.lit(False)
    )


def to_decimal(value: Column | str) -> Column:
    """Cast to decimal so that sums do not depend on row order, as they do with doubles."""
    return as_column(value).cast("decimal(38,10)")


def deterministic_sum(value: Column | str) -> Column:
    """Sum doubles with a bit-identical result on every run."""
    return F.sum(to_decimal(value)).cast("double")


def publish_metrics(model_name: str, metrics_df: DataFrame, folder: str) -> dict:
    """Publish a single-row metrics table to ``folder``, log the metrics and return them as a dict."""
    metrics = (
        BatchFolder(metrics_df.sparkSession, folder)
        .replace(metrics_df)
        .first()
        .asDict()
    )
    logger.info("Quality of the %s: %s", model_name, metrics)
    return metrics
