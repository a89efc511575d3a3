"""Size-limited samples for model fitting that are deterministic across partitionings and task retries."""

from pyspark.sql import DataFrame

from tallyhall.functions.basics import deterministic_uniform


def sample_by_hash(
    df: DataFrame, sample_size: int, total_rows: int, *key_cols: str
) -> DataFrame:
    """Sample at most ``sample_size`` of the ``total_rows`` rows, taking those with the lowest ``key_cols`` hash.

    Rows are prefiltered to about twice the sample size so that the final sort does not receive
    ``sample_size`` rows from every task.
    """
    uniform_hash = deterministic_uniform(0, "fitting", *key_cols)
    return (
        df.filter(uniform_hash * total_rows < 2 * sample_size + 100)
        .orderBy(uniform_hash)
        .limit(sample_size)
    )
