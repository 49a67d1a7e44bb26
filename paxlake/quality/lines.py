"""Data quality checks on raw booking lines before ingestion."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paxlake.functions.times import parse_event_time
from paxlake.operators.flatten import with_event_time
from paxlake.quality.json_fields import extract_json_fields
from paxlake.schema import (
    BOOKING_SCHEMA,
    ENVELOPE_NUMBER,
    EVENT_TIME,
    PASSENGER_LIST,
    PRODUCT_LIST,
    TRAVEL_RECORD,
)
from paxlake.sources.bookings import BOOKING_SUFFIX, is_blank, with_envelope
from paxlake.sources.tables import read_table

OK = "ok"


def validate_lines(lines: DataFrame) -> DataFrame:
    """Parse ``line_text`` and add a ``verdict``: the first failed check that excludes it from gold, or ``ok``."""
    text = F.col("line_text")
    parsed_df = with_event_time(with_envelope(lines, text).select("*", "envelope.*"))
    verdict = (
        F.when(~F.col("file_name").endswith(BOOKING_SUFFIX), "skipped_file")
        .when(is_blank(text), "blank")
        .when(F.col("envelope").isNull(), "malformed")
        .when(F.col(TRAVEL_RECORD).isNull(), "no_travel_record")
        .when(F.col(EVENT_TIME).isNull(), "bad_time")
        .when(F.col(ENVELOPE_NUMBER).isNull(), "no_envelope_number")
        .when(F.zeroifnull(F.array_size(PASSENGER_LIST)) == 0, "no_passengers")
        .when(F.zeroifnull(F.array_size(PRODUCT_LIST)) == 0, "no_legs")
        .otherwise(OK)
    )
    return parsed_df.withColumn("verdict", verdict).drop("envelope")


def quarantine_lines(lines: DataFrame, uri: str) -> tuple[DataFrame, DataFrame]:
    """Write valid lines as parsed envelopes and invalid lines as raw text, and return both DataFrames.

    Both are written in a single pass, to the ``outcome=accepted`` and ``outcome=quarantined`` partitions of ``uri``.
    """
    is_valid = F.col("verdict") == OK
    envelope_columns = [*BOOKING_SCHEMA.names, EVENT_TIME]
    classified_df = validate_lines(lines).withColumns(
        {
            **{name: F.when(is_valid, F.col(name)) for name in envelope_columns},
            "line_text": F.when(~is_valid, F.col("line_text")),
            "outcome": F.when(is_valid, "accepted").otherwise("quarantined"),
        }
    )
    classified_df.write.partitionBy("outcome").option(
        "partitionOverwriteMode", "static"
    ).parquet(uri, "overwrite")
    stored_df = read_table(lines.sparkSession, uri, classified_df.schema)
    accepted_df = stored_df.filter(F.col("outcome") == "accepted").drop(
        "outcome", "line_text"
    )
    return accepted_df, stored_df.filter(F.col("outcome") == "quarantined").drop(
        "outcome", *envelope_columns
    )


def build_field_inventory(lines: DataFrame) -> DataFrame:
    """List every JSON path and type in the booking files, with occurrence counts and earliest event time.

    Repeated fields are detected within each line's own row, so each task shuffles only its few distinct paths.
    """
    text = F.col("line_text")
    parsed_df = with_envelope(
        lines.filter(F.col("file_name").endswith(BOOKING_SUFFIX)),
        text,
        BOOKING_SCHEMA[:1],
    )
    # Wrap the expression in a generator so it is evaluated once, however many later expressions reference it.
    fields = F.explode(
        F.array(
            F.when(
                F.col("envelope").isNotNull(), F.sort_array(extract_json_fields(text))
            )
        )
    )
    fields_df = parsed_df.select(
        parse_event_time(F.col("envelope.timestamp")).alias(EVENT_TIME),
        fields.alias("fields"),
    )
    previous_fields = F.array_prepend(
        F.slice("fields", 1, F.greatest(F.size("fields") - 1, F.lit(0))), ""
    )
    exploded_df = fields_df.select(
        EVENT_TIME,
        F.inline(F.arrays_zip("fields", previous_fields)).alias("field", "before"),
    )
    counts = (
        exploded_df.dropna(subset="field")
        .groupBy("field")
        .agg(
            F.count("*").alias("num_values"),
            F.count_if(F.col("field") != F.col("before")).alias("num_lines"),
            F.min(EVENT_TIME).alias("first_seen"),
        )
    )
    parts = F.split("field", ":", 2)
    return counts.select(
        parts[1].alias("path"), parts[0].alias("json_type"), *counts.columns[1:]
    )
