"""General-purpose column expressions shared across operators."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(column: Column | str) -> Column:
    """Convert a column name to a ``Column``; return a ``Column`` unchanged."""
    return F.col(column) if isinstance(column, str) else column


def is_non_empty(text: Column | str) -> Column:
    """Return true unless the text is null or ``""``. Never returns null; whitespace counts as non-empty."""
    text = as_column(text)
    return text.isNotNull() & (text != "")


def total(counts: Column | str) -> Column:
    """Sum a count column, returning 0 for all-null or empty input."""
    return F.coalesce(F.sum(counts), F.lit(0))


def translate(code: Column | str, mapping: dict[str, str]) -> Column:
    """Look up the code in a static mapping, returning null if it is not found."""
    literals = (F.lit(text) for entry in mapping.items() for text in entry)
    return F.create_map(*literals)[as_column(code)]


def percent_decode(text: Column) -> Column:
    """Decode ``%XX`` escapes, returning the text unchanged if they are malformed."""
    # Escape plus signs first, because url_decode uses form encoding and would turn them into spaces.
    decoded = F.when(
        text.contains("%"), F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))
    )
    return F.coalesce(decoded, text)


def evaluate_once(expression: Column) -> Column:
    """Evaluate an expression once per row, regardless of how many downstream filters reference it.

    Predicate pushdown inlines a projected expression into each filter, which repeats expensive
    parsing. Wrapping it in a generator prevents this, as Spark never pushes a filter into one.
    """
    return F.explode(F.array(expression))


def deterministic_uniform(seed: int, namespace: str, *columns: Column | str) -> Column:
    """Return a deterministic pseudo-random number in [0, 1) by hashing the arguments.

    Unlike ``rand()``, the result is unaffected by row order, partitioning or task retries.
    Different namespaces produce independent values.
    """
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(f"{seed}:{namespace}"), *columns), 11)
    return bits / float(1 << 53)
