"""Parse loosely typed JSON counts into 64-bit integers. Invalid values yield null instead of raising."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_PATTERN = r"\A *[+-]?\d+ *\z"
_DECIMAL_PATTERN = r"\A *[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *\z"


def parse_count_strict(value: Column) -> Column:
    """Parse a variant number (truncated toward zero) or integer string; null otherwise or on 64-bit overflow."""
    text = value.try_cast("string")
    return _count(value, F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("long")))


def parse_count_lenient(value: Column) -> Column:
    """Like ``parse_count_strict``, but also accept strings in decimal or scientific notation."""
    text = value.try_cast("string")
    return _count(
        value, F.when(text.rlike(_DECIMAL_PATTERN), _truncate_to_long(F.trim(text)))
    )


def _count(value: Column, parsed_string: Column) -> Column:
    # Exclude booleans, the only type besides numbers and strings that would cast successfully.
    variant_type = F.schema_of_variant(value)
    return F.when(~variant_type.isin("STRING", "BOOLEAN"), value.try_cast("long")).when(
        variant_type == "STRING", parsed_string
    )


def _truncate_to_long(decimal_text: Column) -> Column:
    # The double is only used to detect extreme exponents; it lacks the precision for the value itself.
    magnitude = F.abs(decimal_text.try_cast("double"))
    integer_part = F.substring_index(
        F.regexp_replace(decimal_text, r"^[+-]?\.", "0."), ".", 1
    )
    return (
        F.when(~F.lower(decimal_text).contains("e"), integer_part.try_cast("long"))
        .when(magnitude < 1, 0)
        .when(
            magnitude < 1e19, decimal_text.try_cast("decimal(38,18)").try_cast("long")
        )
    )
