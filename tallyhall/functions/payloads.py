"""Helpers for reading and updating JSON payloads with dynamically typed fields.

The rules distinguish ``true`` from ``"true"`` and ``0`` from ``"0"``, which a fixed schema cannot.
Each payload is therefore parsed once into a map of variants, one per top-level field.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhall.functions.basics import evaluate_once, translate

# JSON values treated as missing, as serialised by to_json.
_FALSY_JSON_VALUES = ("null", '""', "0", "0.0", "-0.0", "false", "[]", "{}")

_SCALAR_VALUE_PATTERN = r'(?:"(?:[^"\\]++|\\.)*+"|[^,}]++)'


def to_compact_json(value: Column) -> Column:
    """Serialise a struct to compact JSON, keeping null fields and leaving non-ASCII characters unescaped."""
    return F.to_json(value, {"ignoreNullFields": "false"})


def parse_typed_fields(text: Column | str, schema: StructType) -> Column:
    """Parse a string known to be a JSON object into one column per field of ``schema``.

    String columns receive non-string values as JSON text. A value that does not match its column's
    type becomes null without affecting the other columns.
    """
    return F.inline(F.array(F.from_json(text, schema)))


def json_type(value: Column) -> Column:
    """Return the JSON type of a variant: string, number, boolean, null, array or object."""
    spark_type = F.substring_index(F.schema_of_variant(value), "<", 1)
    type_names = {
        "STRING": "string",
        "BOOLEAN": "boolean",
        "VOID": "null",
        "ARRAY": "array",
        "OBJECT": "object",
    }
    return F.when(
        value.isNotNull(),
        F.coalesce(translate(spark_type, type_names), F.lit("number")),
    )


def is_truthy(value: Column) -> Column:
    """Check that a variant is not missing, null, ``""``, zero, false, ``[]`` or ``{}``. Never returns null."""
    return ~F.coalesce(F.to_json(value), F.lit("null")).isin(*_FALSY_JSON_VALUES)


def is_true(value: Column) -> Column:
    """Check whether a variant is JSON ``true``; ``1`` and ``"true"`` do not count. Never returns null."""
    return F.to_json(value).eqNullSafe("true")


def string_or_null(value: Column) -> Column:
    """Return a variant's value if it is a JSON string, otherwise null."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


@dataclass(frozen=True)
class Payload:
    """Accessor for JSON objects in the string column ``source``. ``payload[name]`` returns a field as a variant.

    Call ``parse`` first to add the column that the other methods read. Field names are matched
    exactly, and at the top level only.
    """

    source: str
    parsed: str = "payload_fields"

    def parse(self, df: DataFrame) -> DataFrame:
        """Add the parsed fields column, which is null unless the entire string is one valid JSON object."""
        # The parser stops after the first value and ignores trailing content. To detect such content,
        # wrap the string in an array with its own hash as a sentinel second element.
        sentinel = F.xxhash64(self.source)
        wrapped_json = F.concat(
            F.lit("["), self.source, F.lit(","), sentinel.cast("string"), F.lit("]")
        )
        fields = F.when(
            F.try_variant_get("sealed_payload", "$[1]", "long") == sentinel,
            F.try_variant_get("sealed_payload", "$[0]", "map<string,variant>"),
        )
        return (
            df.withColumn("sealed_payload", F.try_parse_json(wrapped_json))
            .withColumn(self.parsed, evaluate_once(fields))
            .drop("sealed_payload")
        )

    @property
    def fields(self) -> Column:
        """The map from field name to variant."""
        return F.col(self.parsed)

    @property
    def is_object(self) -> Column:
        """Whether the source is a single valid JSON object with no duplicate keys."""
        return self.fields.isNotNull()

    def __getitem__(self, name: Column | str) -> Column:
        return self.fields[name]

    def text(self, name: Column | str) -> Column:
        """Return a string field unescaped and any other value as JSON text; null if missing or null."""
        # A variant would render 2.0 as 2, so the rare values of other types are re-read from the source.
        value = self[name]
        is_safe_to_cast = F.schema_of_variant(value).isin("STRING", "BIGINT", "VOID")
        raw_value = F.call_function(
            "get_json_object", F.col(self.source), F.concat(F.lit("$."), F.lit(name))
        )
        return F.when(is_safe_to_cast, value.cast("string")).when(
            value.isNotNull(), raw_value
        )

    def texts(self, *names: str) -> list[Column]:
        """Return the ``text`` of each field, aliased to the field name."""
        return [self.text(name).alias(name) for name in names]

    def with_fields(self, *columns: str) -> Column:
        """Return the JSON string with one field added or overwritten for each named string column.

        All other fields keep their values and JSON types. Non-ASCII characters are written unescaped.
        """
        # Prefix every member with a comma so that any of them can be removed or appended the same way.
        members = F.concat(F.lit(","), F.ltrim(self.source, F.lit("{ \t\r\n")))
        overwritten_pattern = (
            rf',\s*+"(?:{"|".join(columns)})"\s*+:\s*+{_SCALAR_VALUE_PATTERN}'
        )
        source = F.col(self.source)
        is_regex_safe = ~(
            members.contains("{") | source.contains("[") | source.contains("\\u")
        )
        remaining_members = (
            F.when(F.size(self.fields) == 0, "}")
            .when(is_regex_safe, F.regexp_replace(members, overwritten_pattern, ""))
            .otherwise(self._members_except(columns))
        )
        return F.concat(
            F.rtrim(to_compact_json(F.struct(*columns)), F.lit("}")), remaining_members
        )

    def _all_texts(self) -> Column:
        return F.from_json(self.source, "map<string,string>")

    def _members_except(self, excluded_names: tuple[str, ...]) -> Column:
        """Re-serialise the non-excluded members, each prefixed with a comma, and append the closing brace."""

        def serialise_member(name: Column, value: Column, raw_value: Column) -> Column:
            value_json = F.coalesce(
                F.when(F.schema_of_variant(value) != "STRING", raw_value),
                F.to_json(value),
            )
            member_json = F.concat(
                F.lit(","), F.to_json(name.cast("variant")), F.lit(":"), value_json
            )
            return F.when(~name.isin(*excluded_names), member_json)

        members = F.map_zip_with(self.fields, self._all_texts(), serialise_member)
        return F.concat(F.array_join(F.map_values(members), ""), F.lit("}"))
