"""Strict JSON payload parsing in which an invalid value nulls only its own field."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from coursepulse.functions.numbers import whole_number
from coursepulse.functions.times import from_epoch

DOCUMENT_COL = "document"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Marker key with only one JSON encoding, so a substring search detects it reliably.
_MARKER, _MARKER_SPELT = "\x01", "\\u0001"

# Maximum nesting depth of values that `rewrite_payload` can skip over without parsing them.
_SKIPPED_DEPTH = 12


def with_document(records: DataFrame, schema: DataType | str = "variant") -> DataFrame:
    """Parse `payload` into a `document` column, which is null unless it is a single JSON object.

    A `string` field accepts any value as text, while `bigint` and `boolean` fields accept only
    their own type. A `variant` preserves the JSON type, distinguishing `5` from `"5"`, but is
    several times slower to read.
    """
    schema = DataType.fromDDL(schema) if isinstance(schema, str) else schema
    fallback = F.when(_is_single_json_object("payload"), F.from_json("payload", schema))
    parsed = F.coalesce(_parse_strict(F.col("payload"), schema), fallback)
    # The generator blocks predicate pushdown, which would make Spark parse the payload again.
    return records.withColumn(DOCUMENT_COL, F.explode(F.array(parsed)))


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` once even if it is referenced repeatedly."""
    return F.transform(F.array(value), func)[0]


def _parse_strict(text: Column, schema: DataType) -> Column:
    """Parse and validate in one pass; null unless `text` is one JSON object matching the schema.

    The text is parsed as the first element of an array, followed by a marker it does not contain.
    If parsing succeeds and the marker is the second element, the text was exactly one value.
    """
    marker = f'{{"{_MARKER_SPELT}":true}}'
    wrapped = F.concat(F.lit(f'{{"{_MARKER_SPELT}":['), text, F.lit(f",{marker}]}}"))
    is_struct = isinstance(schema, StructType)
    element_type = (
        StructType([*schema]).add(_MARKER, "boolean") if is_struct else schema
    )
    wrapper_schema = (
        StructType().add(_MARKER, ArrayType(element_type)).add("error", "string")
    )
    parsed = F.from_json(
        wrapped,
        wrapper_schema,
        _STRICT_JSON_OPTIONS | {"columnNameOfCorruptRecord": "error"},
    )

    def extract_document(result: Column) -> Column:
        first, second = (F.get(result[_MARKER], position) for position in (0, 1))
        is_marker = second[_MARKER] if is_struct else F.to_json(second) == marker
        document = first.dropFields(f"`{_MARKER}`") if is_struct else first
        return F.when(result["error"].isNull() & is_marker, document)

    return F.when(
        text.startswith("{") & ~text.contains(_MARKER_SPELT),
        _evaluate_once(parsed, extract_document),
    )


def _is_single_json_object(json_col: str) -> Column:
    # The parser ignores trailing content after the first value. To rule it out, parse
    # `[text, {checksum}]` with a minimal schema and check that the checksum is the second element.
    checksum = F.xxhash64(json_col)
    wrapped = F.concat(
        F.lit("["), json_col, F.lit(',{"_sum":'), checksum.cast("string"), F.lit("}]")
    )
    parsed = F.from_json(wrapped, "array<struct<_sum bigint>>", _STRICT_JSON_OPTIONS)
    objects = F.array_compact(F.slice(parsed, 1, 2))
    return F.get(objects, 1)["_sum"] == checksum


def rewrite_payload(
    drop_keys: Sequence[str], replacements: Mapping[str, Column]
) -> Column:
    """Drop top-level keys from the JSON object in `payload` and replace the values of others.

    Replacements are JSON-encoded strings. A key that is null or missing in the payload must have a
    null replacement and is left unchanged. All other values are copied verbatim to preserve numeric
    precision and escape sequences. They are parsed and reserialized only if they are nested too
    deeply or a key might contain Unicode escapes.
    """
    string_pattern = r'"(?:[^"\\]++|\\.)*+"'
    nested_pattern = string_pattern
    for _ in range(_SKIPPED_DEPTH):
        nested_pattern = (
            rf'{string_pattern}|[\[{{](?:[^"\[\]{{}}]++|{nested_pattern})*+[\]}}]'
        )
    member_pattern = rf',(?:[^"\[\]{{}},]++|{nested_pattern})*+'
    key_patterns = [
        *[f'{key}"' for key in drop_keys],
        rf'(?:{"|".join(replacements)})"\s*+:\s*+(?!null)',
    ]
    pattern = rf'\G((?:(?!,\s*+"(?:{"|".join(key_patterns)})){member_pattern})*+)(?:{member_pattern}|\}}\s*+#\z)'

    # Ensure every member has a leading comma. The "#" sentinel is removed only if the pattern
    # matches through to the end of the payload.
    payload = F.col("payload")
    members = F.concat(
        F.lit(","), F.substr(payload, F.instr(payload, "{") + 1), F.lit("#")
    )
    verbatim = _evaluate_once(
        F.regexp_replace(members, pattern, "$1"), lambda s: F.when(~s.endswith("#"), s)
    )

    def should_keep(key: Column, value: Column) -> Column:
        return ~key.isin(*drop_keys) & (
            ~key.isin(*replacements) | F.is_variant_null(value)
        )

    reserialized = F.to_json(
        F.map_filter(F.from_json(payload, "map<string, variant>"), should_keep)
    )
    retained_members = F.coalesce(
        F.when(~payload.rlike(r"\\u00[67]"), verbatim),
        F.regexp_replace(
            F.nullif(reserialized, F.lit("{}")), r"(?s)\A\{(.*)\}\z", ",$1"
        ),
    )
    new_members = [
        F.concat(F.lit(f',"{key}":'), value) for key, value in replacements.items()
    ]
    return F.concat(
        F.lit("{"),
        F.substr(F.concat_ws("", retained_members, *new_members), F.lit(2)),
        F.lit("}"),
    )


def is_object() -> Column:
    return F.col(DOCUMENT_COL).isNotNull()


def field(path: str) -> Column:
    """Return the value at a dotted path in a document parsed as a struct."""
    return F.col(f"{DOCUMENT_COL}.{path}")


def entries() -> Column:
    """Return a map of the top-level entries in a document parsed as a variant."""
    return F.col(DOCUMENT_COL).try_cast("map<string, variant>")


def json_type(value: Column) -> Column:
    """Return a variant's JSON type: 'string', 'boolean', 'null', 'array', 'object' or 'number'."""
    type_names = F.expr(
        "map('STRING', 'string', 'BOOLEAN', 'boolean', 'VOID', 'null',"
        " 'ARRAY', 'array', 'OBJECT', 'object')"
    )
    outer_type = F.substring_index(F.schema_of_variant(value), "<", 1)
    return F.coalesce(F.try_element_at(type_names, outer_type), F.lit("number"))


def is_integer(value: Column) -> Column:
    """Check whether a variant is a JSON integer that fits in 64 bits."""
    return F.schema_of_variant(value) == "BIGINT"


def _variant_to_string(value: Column, *allowed_types: str) -> Column:
    return F.when(
        F.schema_of_variant(value).isin(*allowed_types), value.try_cast("string")
    )


def as_string(value: Column) -> Column:
    """Extract a JSON string from a variant, returning null for any other type."""
    return _variant_to_string(value, "STRING")


def as_whole_number(value: Column) -> Column:
    """Convert a variant holding a JSON integer or an integer string to a bigint."""
    parsed_integer = whole_number(as_string(value))
    return F.when(is_integer(value), value.try_cast("bigint")).otherwise(parsed_integer)


def as_flag(value: Column) -> Column:
    """Convert a variant holding 1, 0, true or false to a boolean."""
    boolean_map = F.expr("map('1', true, 'true', true, '0', false, 'false', false)")
    return F.try_element_at(boolean_map, _variant_to_string(value, "BIGINT", "BOOLEAN"))


# Read numbers as strings first, because producers quote some of them.
_STRING_CONVERTERS = {
    LongType(): whole_number,
    TimestampType(): lambda text: from_epoch(whole_number(text)),
}


def with_payload_fields(records: DataFrame, schema: str) -> DataFrame:
    """Add `document` and one column per schema field, populated from the matching JSON key.

    Missing keys become null and unknown keys are ignored. Integers and epoch seconds may arrive as
    strings. A leading underscore in a field name avoids a clash with an SQL keyword and is not part
    of the JSON key.
    """
    struct = StructType.fromDDL(schema)
    columns = {
        f.name: _cast_to_type(field(_json_key(f)), f.dataType).cast(f.dataType)
        for f in struct
    }
    return with_document(records, _to_wire_type(struct)).withColumns(columns)


def _json_key(struct_field: StructField) -> str:
    return struct_field.name.removeprefix("_")


def _to_wire_type(data_type: DataType) -> DataType:
    """Return the type used for parsing, with JSON keys as field names and numbers as strings."""
    if isinstance(data_type, StructType):
        return StructType(
            [StructField(_json_key(f), _to_wire_type(f.dataType)) for f in data_type]
        )
    return StringType() if data_type in _STRING_CONVERTERS else data_type


def _cast_to_type(value: Column, data_type: DataType) -> Column:
    if not isinstance(data_type, StructType):
        return (
            _STRING_CONVERTERS[data_type](value)
            if data_type in _STRING_CONVERTERS
            else value
        )
    result = value
    for f in data_type:
        if _to_wire_type(f.dataType) != f.dataType:
            result = result.withField(
                _json_key(f), _cast_to_type(value[_json_key(f)], f.dataType)
            )
    return result
