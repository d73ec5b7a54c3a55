"""Serialization for the result topic: one JSON object per row, with camelCase field names."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    expr,
    from_json,
    get,
    lit,
    schema_of_variant,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import StructField, StructType

from lanewatch.functions.text import parse_integer

# Overrides for the default camelCase column-to-field mapping. Dots denote nested fields.
_FIELD_NAMES = {
    "attacker_key": "attackerName",
    "combat_time": "eventTime",
    "player_id": "id",
    "record_value": "value",
    "window_start": "window.start",
    "window_end": "window.end",
}

_MILLISECONDS = {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSXXX"}
_MICROSECONDS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_ISO_INSTANT = r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)\z"


def field_name(column: str) -> str:
    """Return the JSON field path for a result column."""
    first, *rest = column.split("_")
    return _FIELD_NAMES.get(column, first + "".join(word.title() for word in rest))


def encode_record(schema: StructType) -> Column:
    """Serialize a row with ``schema`` to JSON, omitting null fields.

    Timestamps are written in UTC with millisecond precision, or microsecond precision if needed.
    """
    fields = [
        (
            F.col(member.name).alias(name)
            if isinstance(member, StructField)
            else struct(
                *(F.col(field.name).alias(key) for key, field in member.items())
            ).alias(name)
        )
        for name, member in _record_layout(schema).items()
    ]
    record = struct(*fields)
    omit_nulls = {"ignoreNullFields": "true"}
    timestamp_cols = [
        field.name for field in schema if field.dataType.typeName() == "timestamp"
    ]
    is_whole_millis = " AND ".join(
        ["true", *(f"unix_micros({col}) % 1000 = 0" for col in timestamp_cols)]
    )
    return when(
        ~expr(is_whole_millis), to_json(record, _MICROSECONDS | omit_nulls)
    ).otherwise(to_json(record, _MILLISECONDS | omit_nulls))


def record_schema(schema: StructType) -> StructType:
    """Return the schema for parsing JSON records serialized from rows with ``schema``."""
    json_schema = StructType()
    for name, member in _record_layout(schema).items():
        if isinstance(member, StructField):
            json_schema.add(name, member.dataType)
        else:
            nested_fields = [
                StructField(key, field.dataType) for key, field in member.items()
            ]
            json_schema.add(name, StructType(nested_fields))
    return json_schema


def parse_json_strict(payload_col: str, fields_ddl: str) -> Column:
    """Parse ``payload_col`` using ``fields_ddl``, for validation by :func:`extract_valid_object`.

    Spark's parser ignores anything after the first value. To detect trailing content, the payload
    is wrapped in an array and followed by a sentinel containing its hash. The sentinel is the
    second element only if the payload is exactly one value. Declare all fields as strings or
    variants to avoid type mismatches.
    """
    payload_hash = xxhash64(payload_col).cast("string")
    wrapped = concat(
        lit("["), payload_col, lit(',{"_seal":"'), payload_hash, lit('"}]')
    )
    return from_json(
        wrapped, f"array<struct<{fields_ddl}, _seal: string>>", _STRICT_JSON
    )


def extract_valid_object(payload_col: str, parsed_col: str) -> Column:
    """Return the parsed fields if ``payload_col`` is a single valid JSON object, else null."""
    has_valid_sentinel = get(parsed_col, 1)["_seal"] == xxhash64(payload_col).cast(
        "string"
    )
    return when(has_valid_sentinel, get(parsed_col, 0))


def parse_instant(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with ``Z`` or a UTC offset; return null for anything else."""
    return when(text.rlike(_ISO_INSTANT), text.try_cast("timestamp"))


def json_string(variant: str) -> Column:
    """Return the variant's value if it is a JSON string, else null."""
    return when(to_json(variant).startswith('"'), F.col(variant).try_cast("string"))


def json_number(variant: str) -> Column:
    """Return the variant's value if it is a JSON number, else null."""
    return when(to_json(variant).rlike("^-?[0-9]"), F.col(variant).try_cast("double"))


def json_integer(variant: str) -> Column:
    """Return the variant's value if it is a quoted or unquoted 64-bit integer, else null."""
    is_bigint_or_string = schema_of_variant(variant).isin("BIGINT", "STRING")
    return when(
        is_bigint_or_string, expr(parse_integer(f"try_cast({variant} AS string)"))
    )


def _record_layout(
    schema: StructType,
) -> dict[str, StructField | dict[str, StructField]]:
    """Map each top-level JSON field name to its source column or a dict of nested fields."""
    layout = {}
    for field in schema:
        name, _, nested_name = field_name(field.name).partition(".")
        if nested_name:
            layout.setdefault(name, {})[nested_name] = field
        else:
            layout[name] = field
    return layout
