"""JSON Lines I/O: lossless serialization between pipeline steps, and strict parsing of the CRM feeds."""

import json
import operator
import re
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    from_json,
    get,
    isnotnull,
    isnull,
    lit,
    octet_length,
    schema_of_variant,
    size,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructField, StructType, VariantType

from lectern.sources.schemas import BIGINT, INT, STRING, TIME, columns

# Spark's default formats truncate timestamps to milliseconds.
ISO_FORMATS = {
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

MALFORMED = "malformed"
BAD_ID = "bad_id"
BAD_FIELD = "bad_field"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# The JSON value type that a feed must use for each column type.
_JSON_TYPES = {BIGINT: "BIGINT", INT: "BIGINT", STRING: "STRING", TIME: "STRING"}
_FEED_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\z"
# Spark's parser limits number length, key length and nesting depth. Lines this short cannot hit the limits.
_MAX_SAFE_JSON_LENGTH = 1000
_STRING_OR_BRACKET = re.compile(r'("[^"\\]*(?:\\.[^"\\]*)*"?|[][{}])', re.DOTALL)


def write_json_lines(df: DataFrame, path: str) -> None:
    """Write `df` as JSON Lines to a new directory, with dates and timestamps in ISO format."""
    df.write.options(**ISO_FORMATS).json(path)


def read_json_lines(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of `write_json_lines`. A corrupt record fails the job instead of producing nulls."""
    return spark.read.schema(schema).options(**ISO_FORMATS, mode="FAILFAST").json(path)


def _extract_json_fields(lines: DataFrame, field_names: list[str]) -> DataFrame:
    """Extract the given fields from `_json` as strings (`_texts`) and as variants (`_variants`).

    `_texts` is null unless `_json` is exactly one object. Unlike strings, variants distinguish 5 from "5",
    but they are slow to convert and reject some values.
    """
    # Spark ignores anything after a line's first JSON value. To detect trailing content, append a
    # sentinel: the line's own hash, which the line cannot contain.
    sentinel = xxhash64("_json").cast("string")
    wrapped_json = concat(lit("["), "_json", lit(',{"_seal":"'), sentinel, lit('"}]'))
    string_schema = ArrayType(columns(**dict.fromkeys([*field_names, "_seal"], STRING)))
    is_single_value = (size("_items") == 2) & (get("_items", 1)["_seal"] == sentinel)
    variant_schema = columns(**dict.fromkeys(field_names, VariantType()))
    return (
        lines.withColumn(
            "_items", from_json(wrapped_json, string_schema, _STRICT_JSON_OPTIONS)
        )
        .withColumn("_texts", when(is_single_value, get("_items", 0)))
        .withColumn(
            "_variants", from_json("_json", variant_schema, _STRICT_JSON_OPTIONS)
        )
    )


def _simplify_json(payload: Column, field_names: list[str]) -> Column:
    """Reduce a JSON object of any size to a small one in which the given fields parse the same way.

    Return null if the payload is not exactly one JSON object.
    """

    # Nested functions are pickled by value, so executors do not need the package installed.
    def parse_number(text: str) -> int | float:
        # 0.5 is a placeholder for fractional or oversized numbers, which fit no column type.
        return int(text) if len(text) < 30 and text.lstrip("-").isdigit() else 0.5

    def parse_flat_json(text: str):
        # `int` rejects NaN and Infinity, which are not valid JSON.
        return json.loads(
            text, parse_int=parse_number, parse_float=parse_number, parse_constant=int
        )

    def simplify_line(line: str) -> str | None:
        # Validate each array or object as it closes, then replace it with [] to avoid recursion.
        stack, value = [[]], None
        try:
            for token in _STRING_OR_BRACKET.split(line):
                if token in ("[", "{"):
                    stack.append([])
                stack[-1].append(token)
                if token in ("]", "}"):
                    value = parse_flat_json("".join(stack.pop()))
                    stack[-1].append("[]")
        except ValueError:
            return None
        is_single_value = len(stack) == 1 and "".join(stack[0]).strip(" \t\r\n") == "[]"
        if is_single_value and isinstance(value, dict):
            return json.dumps(
                {name: value[name] for name in field_names if name in value}
            )
        return None

    def simplify_batch(lines: pa.Array) -> pa.Array:
        return pa.array(
            [line and simplify_line(line) for line in lines.to_pylist()], pa.string()
        )

    return arrow_udf(simplify_batch, STRING)(payload)


def _with_parsable_json(lines: DataFrame, field_names: list[str]) -> DataFrame:
    """Add a `_json` column with the payload, simplified if it is long and Spark's parser rejects it."""
    is_long = coalesce(octet_length("payload") > _MAX_SAFE_JSON_LENGTH, lit(False))
    raw_lines = lines.withColumn("_json", col("payload"))
    rejected_payload = when(isnull("_texts"), col("payload"))
    long_lines = _extract_json_fields(
        raw_lines.filter(is_long), field_names
    ).withColumn(
        "_json", coalesce(_simplify_json(rejected_payload, field_names), "payload")
    )
    return raw_lines.filter(~is_long).union(long_lines.select(raw_lines.columns))


def _parse_field(field: StructField) -> Column:
    """Cast a JSON value to the field's type, returning null unless its JSON type matches exactly."""
    text = col("_texts")[field.name]
    is_valid = (
        schema_of_variant(col("_variants")[field.name]) == _JSON_TYPES[field.dataType]
    )
    if field.dataType == TIME:
        is_valid &= text.rlike(_FEED_TIMESTAMP_PATTERN)
    return when(is_valid, text.try_cast(field.dataType))


def parse_feed(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse each line into the columns of `schema`. Invalid lines get a `problem` and their raw `payload`.

    The problem is 'malformed' unless the line is exactly one JSON object, 'bad_id' if it has no integer
    id, and 'bad_field' if another field has the wrong type. Unknown keys are ignored, and duplicate keys
    resolve to the last value.
    """
    extracted = _extract_json_fields(
        _with_parsable_json(lines, schema.names), schema.names
    )
    typed = extracted.withColumns({field.name: _parse_field(field) for field in schema})
    type_mismatches = [
        isnull(name) & col("_texts")[name].isNotNull() for name in schema.names
    ]
    rejection_reason = (
        when(isnull("_texts"), MALFORMED)
        .when(isnull("id"), BAD_ID)
        .when(reduce(operator.or_, type_mismatches), BAD_FIELD)
    )
    value_cols = [
        when(isnull("problem"), col(name)).alias(name) for name in schema.names
    ]
    rejected_payload = when(isnotnull("problem"), col("payload")).alias("payload")
    return typed.withColumn("problem", rejection_reason).select(
        "line_no", *value_cols, "problem", rejected_payload
    )
