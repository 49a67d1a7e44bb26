"""Readers and parsers for booking files: JSON Lines with one envelope per line."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from paxlake.functions.casts import cast_text
from paxlake.functions.values import evaluate_once
from paxlake.schema import (
    BOOKING_SCHEMA,
    ENVELOPE_NUMBER,
    LINE_JSON,
    PASSENGER_LIST,
    PRODUCT_LIST,
)

# Files that are still being written have a different suffix, such as .json.tmp.
BOOKING_SUFFIX = ".json"
BOOKING_FILE_GLOB = f"*{BOOKING_SUFFIX}"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}

# A random JSON key that will not collide with any key in the input.
_SENTINEL = f"mark_{uuid4().hex}"


def read_bookings(
    spark: SparkSession, uri: str, schema: StructType = BOOKING_SCHEMA
) -> DataFrame:
    """Read one row per non-blank line of the ``*.json`` files in a folder; see :func:`decode_files`."""
    return decode_files(read_booking_lines(spark, uri), schema)


def read_booking_lines(spark: SparkSession, uri: str) -> DataFrame:
    """Read the ``*.json`` files in a folder as raw text lines."""
    return spark.read.text(uri, pathGlobFilter=BOOKING_FILE_GLOB)


def list_booking_files(spark: SparkSession, uri: str) -> DataFrame:
    """List the ``file_path`` of every non-empty ``*.json`` file in a folder, without opening the files."""
    files_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", BOOKING_FILE_GLOB)
        .load(uri)
    )
    return files_df.select("_metadata.file_path")


def infer_schema(spark: SparkSession, uri: str) -> StructType:
    """Return the booking schema merged with any extra fields found in a folder. Requires a full scan."""
    inferred_schema = spark.read.json(
        uri, pathGlobFilter=BOOKING_FILE_GLOB, mode="DROPMALFORMED"
    ).schema
    return _merge_schemas(BOOKING_SCHEMA, inferred_schema)


def decode_files(
    lines: DataFrame, schema: StructType = BOOKING_SCHEMA, keep_raw_json: bool = False
) -> DataFrame:
    """Parse the raw text lines of booking files, from a batch or streaming source.

    Returns ``file_name``, ``is_corrupt``, ``corrupt_line`` (the raw text of a corrupt line) and the
    fields of ``schema``. If ``keep_raw_json`` is set, the raw text of valid lines is kept as ``line_json``.
    Blank lines are skipped.
    """
    text = F.col("value")
    # Spark percent-encodes file names but not plus signs, which url_decode would turn into spaces.
    file_name = F.url_decode(
        F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))
    )
    non_blank_df = lines.filter(~is_blank(text)).select(
        file_name.alias("file_name"), text
    )
    is_corrupt = F.col("envelope").isNull()
    return with_envelope(non_blank_df, text, schema).select(
        "file_name",
        is_corrupt.alias("is_corrupt"),
        F.when(is_corrupt, text).alias("corrupt_line"),
        "envelope.*",
        *([F.when(~is_corrupt, text).alias(LINE_JSON)] if keep_raw_json else []),
    )


def with_envelope(
    lines: DataFrame, text: Column, schema: StructType = BOOKING_SCHEMA
) -> DataFrame:
    """Add an ``envelope`` column: the line parsed with ``schema``, or null if it is not exactly one JSON object.

    Leaf fields are read as strings and cast afterwards, so quoted numbers are accepted and an invalid value
    becomes null without affecting other fields. Most lines are parsed only once. Lines that fail go through a
    slower fallback, which distinguishes syntax errors from arrays or objects that do not match the schema.
    """
    string_schema = _with_string_leaves(schema)
    wrapper = F.col("_frame")
    parsed = F.get(wrapper[_SENTINEL], 0).dropFields(_SENTINEL)
    is_well_formed = _is_valid_parse(_parse_with_sentinel(text, StructType()))
    envelope = F.when(_is_valid_parse(wrapper), parsed).when(
        is_well_formed, _parse_lenient(text, string_schema)
    )
    parsed_df = lines.withColumn(
        "_frame", _parse_with_sentinel(text, string_schema)
    ).withColumn("envelope", envelope)
    return parsed_df.withColumn("envelope", cast_text(F.col("envelope"), schema)).drop(
        "_frame"
    )


def describe_lines(lines: DataFrame, *extra_columns: str) -> DataFrame:
    """Summarize each parsed line: file name, raw timestamp, envelope number, and passenger and leg counts."""
    return lines.select(
        "file_name",
        "is_corrupt",
        F.col("timestamp").alias("timestamp_text"),
        *extra_columns,
        F.col(ENVELOPE_NUMBER).alias("envelop_number"),
        F.array_size(PASSENGER_LIST).alias("num_passengers"),
        F.array_size(PRODUCT_LIST).alias("num_legs"),
    )


def is_blank(text: Column) -> Column:
    return F.trim(text) == ""


def _parse_with_sentinel(text: Column, schema: StructType) -> Column:
    """Parse a line as the first element of a JSON array whose second element is a sentinel.

    Spark ignores anything after the first JSON value, so a line with trailing content would otherwise be accepted.
    """
    element_schema = StructType([*schema]).add(_SENTINEL, "boolean")
    wrapper_schema = (
        StructType().add(_SENTINEL, ArrayType(element_schema)).add("error", "string")
    )
    wrapped_json = F.concat(
        F.lit(f'{{"{_SENTINEL}":['), text, F.lit(f',{{"{_SENTINEL}":true}}]}}')
    )
    return F.from_json(wrapped_json, wrapper_schema, _STRICT_JSON_OPTIONS)


def _is_valid_parse(wrapper: Column) -> Column:
    """Check that parsing succeeded and that the sentinel directly follows one complete value."""
    return wrapper["error"].isNull() & F.get(wrapper[_SENTINEL], 1)[_SENTINEL]


def _parse_lenient(text: Column, data_type: DataType) -> Column:
    """Parse JSON known to be of ``data_type`` level by level, so a nested type mismatch nulls only that value."""
    if isinstance(data_type, ArrayType):
        return _parse_elements_lenient(text, data_type.elementType)
    if not isinstance(data_type, StructType):
        return text

    def parse_field(raw: Column, field: StructField) -> Column:
        if isinstance(field.dataType, StringType):
            return raw[field.name]
        is_array = isinstance(field.dataType, ArrayType)
        shallow_type = (
            ArrayType(StringType())
            if is_array
            else StructType().add(_SENTINEL, "string")
        )
        type_matches = F.from_json(text, StructType().add(field.name, shallow_type))[
            field.name
        ].isNotNull()
        return F.when(type_matches, _parse_lenient(raw[field.name], field.dataType))

    raw_fields = F.from_json(
        text, StructType([StructField(name, StringType()) for name in data_type.names])
    )
    return evaluate_once(
        raw_fields,
        lambda raw: F.struct(
            *(parse_field(raw, field).alias(field.name) for field in data_type)
        ),
    )


def _parse_elements_lenient(text: Column, element_type: DataType) -> Column:
    elements = F.from_json(text, "array<string>")
    if isinstance(element_type, StringType):
        return elements
    # Read as text, a string containing JSON looks like a real array or object. Prefix such strings in a copy
    # to tell them apart.
    prefixed_elements = F.from_json(
        F.regexp_replace(text, r'"(?=[\[{]|\\u00[57][bB])', '"_'), "array<string>"
    )
    opening_bracket = "[" if isinstance(element_type, ArrayType) else "{"
    return F.zip_with(
        elements,
        prefixed_elements,
        lambda element, prefixed: F.when(
            prefixed.startswith(opening_bracket), _parse_lenient(element, element_type)
        ),
    )


def _with_string_leaves(data_type: DataType) -> DataType:
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(field.name, _with_string_leaves(field.dataType))
                for field in data_type
            ]
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(_with_string_leaves(data_type.elementType))
    return StringType()


def _merge_schemas(declared: DataType, inferred: DataType) -> DataType:
    """Extend ``declared`` with the fields found only in ``inferred``. Declared fields keep their types."""
    if isinstance(declared, ArrayType) and isinstance(inferred, ArrayType):
        return ArrayType(_merge_schemas(declared.elementType, inferred.elementType))
    if not (isinstance(declared, StructType) and isinstance(inferred, StructType)):
        return declared
    field_types = {field.name: field.dataType for field in declared}
    for field in inferred:
        field_types[field.name] = _merge_schemas(
            field_types.get(field.name, field.dataType), field.dataType
        )
    return StructType(
        [StructField(name, data_type) for name, data_type in field_types.items()]
    )
