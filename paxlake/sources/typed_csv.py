"""Read and write headerless CSV files whose schema is a list of ``{"name": ..., "type": ...}`` entries."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from uuid import uuid4

from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, DataType, StructField, StructType

from paxlake.functions.casts import cast_text

ColumnSpec = Sequence[Mapping[str, str]]

# Standard CSV quoting: a quote inside a quoted field is doubled, and a backslash is a literal character.
_QUOTE_OPTIONS = {"quote": '"', "escape": '"'}
_ROUND_TRIP_OPTIONS = {
    **_QUOTE_OPTIONS,
    "lineSep": "\n",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def schema_from_spec(spec: ColumnSpec) -> StructType:
    """Build a schema from a column spec. Raises ``ValueError`` unless every type is an atomic Spark SQL type."""
    return StructType(
        [
            StructField(column["name"], _parse_flat_type(column["type"]))
            for column in spec
        ]
    )


def write_typed_csv(df: DataFrame, uri: str, rows_per_file: int = 1_000_000) -> None:
    """Write a DataFrame as CSV that :func:`read_typed_csv` can read back losslessly.

    Null is written as an empty field and the empty string as ``""``. Values may contain line breaks, so the
    files are not splittable; ``rows_per_file`` keeps each one small enough for a single task.
    """
    df.write.options(**_ROUND_TRIP_OPTIONS, maxRecordsPerFile=rows_per_file).csv(uri)


def read_typed_csv(spark: SparkSession, uri: str, spec: ColumnSpec) -> DataFrame:
    """Read headerless CSV files written by :func:`write_typed_csv`."""
    # Spark reads any value equal to nullValue as null. Setting it to a random sentinel ensures that
    # only unquoted empty fields become null.
    reader = spark.read.options(
        **_ROUND_TRIP_OPTIONS, multiLine=True, nullValue=uuid4().hex
    )
    return reader.csv(uri, schema=schema_from_spec(spec))


def read_csv_lines(
    spark: SparkSession, uri: str, spec: ColumnSpec, null_marker: str
) -> DataFrame:
    """Permissively parse a headerless CSV file with one record per line, keeping every non-empty line.

    Empty, missing and invalid fields become null, and extra fields are ignored. In addition to the ``spec``
    columns, each row has the raw ``line_text`` and a ``line_order`` sort key that gives the original line order.
    """
    schema = schema_from_spec(spec)
    string_schema = ", ".join(f"field_{i} string" for i in range(len(schema)))
    line_order = F.struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id(),
    )
    lines_df = spark.read.text(uri).select(
        F.col("value").alias("line_text"), line_order.alias("line_order")
    )
    parsed_df = lines_df.filter(F.col("line_text") != "").withColumn(
        "fields",
        F.from_csv(
            "line_text", string_schema, {**_QUOTE_OPTIONS, "nullValue": null_marker}
        ),
    )
    typed_columns = [
        cast_text(
            F.nullif(F.col(f"fields.field_{i}"), F.lit("")), field.dataType
        ).alias(field.name)
        for i, field in enumerate(schema)
    ]
    return parsed_df.select(*typed_columns, "line_text", "line_order")


def _parse_flat_type(type_name: str) -> DataType:
    try:
        data_type = DataType.fromDDL(type_name)
    except ParseException:
        data_type = None
    if not isinstance(data_type, AtomicType):
        raise ValueError(f"unknown column type {type_name!r}")
    return data_type
