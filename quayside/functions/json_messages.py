"""Decoding of JSON change messages into typed change rows.

A message value must be a JSON object. Fields are matched by exact name;
missing fields and JSON nulls give NULL and extra fields are ignored. A
numeric ``party_key`` keeps its decimal text. Times are ISO-8601 and converted
to UTC, text without a zone being UTC. ``is_deleted`` must be a JSON boolean.
A value that is not a JSON object decodes to seven NULL fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.dates import iso_timestamp
from quayside.schemas import CHANGE_COLUMNS

# Raw JSON field types: times stay text here and are parsed strictly below.
_RAW_OBJECTS = (
    "array<struct<party_key: string, source_updated_at: string, name: string, dob: string, "
    "country: string, is_deleted: boolean, ingested_at: string>>"
)
_OBJECT_SHAPE = r"^\s*\{(?s:.*)\}\s*$"

_NUMERIC_VARIANT = r"^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL|FLOAT|DOUBLE)"


def object_keys(value: Column) -> Column:
    """Top-level keys of a JSON object; NULL when the value is not one."""
    # in an array within an object, text after the value or single quotes no longer parse
    whole = F.from_json(F.concat(F.lit('{"objects":['), value, F.lit("]}")), "objects array<map<string,string>>", {"allowSingleQuotes": "false"})
    return F.when(value.rlike(_OBJECT_SHAPE) & (F.size(whole["objects"]) == 1), F.json_object_keys(value))


def is_malformed(value: Column) -> Column:
    return object_keys(value).isNull()


def lacks_fields(value: Column) -> Column:
    """TRUE for a JSON object without one of the seven change fields."""
    expected = F.array(*[F.lit(c) for c in CHANGE_COLUMNS])
    keys = object_keys(value)
    return keys.isNotNull() & (F.size(F.array_except(expected, keys)) > 0)


def has_numeric_key(value: Column) -> Column:
    """TRUE for a JSON object whose ``party_key`` is a JSON number."""
    parsed = F.try_parse_json(value)
    key_type = F.schema_of_variant(F.try_variant_get(parsed, "$.party_key", "variant"))
    return F.coalesce(key_type.rlike(_NUMERIC_VARIANT), F.lit(False)) & ~is_malformed(value)


def with_parsed(messages: DataFrame) -> DataFrame:
    """Add ``parsed``, the raw fields of ``value``, and ``is_malformed``.

    A text is parsed once for its fields and for being one whole object. Only
    where that parse met an error, such as a field of another type, is the text
    read again to tell whether it is an object all the same. The generator
    keeps the optimizer from parsing it anew for each field that is taken from
    ``parsed``.
    """
    value = F.col("value")
    # as in object_keys: in an array within an object, anything but one whole object shows
    read = F.from_json(F.concat(F.lit('{"objects":['), value, F.lit("]}")), f"objects {_RAW_OBJECTS}, error string", {
        "allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "columnNameOfCorruptRecord": "error"})
    found = messages.select("*", F.inline(F.array(read)))
    braces = (value.startswith("{") & value.endswith("}")) | value.rlike(_OBJECT_SHAPE)
    one = braces & (F.size("objects") == 1) & (F.col("error").isNull() | F.json_object_keys(value).isNotNull())
    return found.withColumns({"parsed": F.get("objects", F.lit(0)), "is_malformed": ~F.coalesce(one, F.lit(False))}).drop("objects", "error")


def change_fields() -> list[Column]:
    """The seven change columns from ``parsed`` and ``is_malformed``, named."""
    raw, ok = F.col("parsed"), ~F.col("is_malformed")
    times = {"source_updated_at", "ingested_at"}
    return [F.when(ok, iso_timestamp(raw[c]) if c in times else raw[c]).alias(c) for c in CHANGE_COLUMNS]
