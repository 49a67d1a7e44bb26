"""Data quality checks on the silver tables: values that would distort the reports, and where rows are dropped."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paxlake.functions.times import parse_flight_time
from paxlake.functions.values import has_envelope_key, has_customer_id
from paxlake.operators.aggregates import count_rows_by_table
from paxlake.operators.dedupe import dedupe_rows
from paxlake.operators.enrich import COUNTRY, join_origin
from paxlake.operators.filters import in_event_date_range
from paxlake.operators.joins import join_passenger_legs
from paxlake.operators.skew import measure_skew
from paxlake.operators.versions import newest
from paxlake.plans.gold import GoldRules, get_versions_in_scope
from paxlake.schema import ENVELOPE_KEY, MAX_AGE, ROUTE, STATUSES, Silver
from paxlake.sources.tables import overwrite_table


def passenger_rules() -> dict[str, Column]:
    """Return the failure conditions for passenger rows, keyed by rule name."""
    return {
        "no_key": ~has_envelope_key(),
        "no_crid": ~has_customer_id(),
        "no_age": F.col("age").isNull(),
        "age_range": ~F.col("age").between(0, MAX_AGE),
    }


def flight_rules() -> dict[str, Column]:
    """Return the failure conditions for flight rows, keyed by rule name."""
    is_valid_origin, is_valid_destination = (
        F.col(name).rlike(r"\A[A-Z]{3}\z") for name in ROUTE
    )
    departure, arrival = (
        parse_flight_time(F.col(name)) for name in ("departure_date", "arrival_date")
    )
    return {
        "no_key": ~has_envelope_key(),
        "bad_code": ~(is_valid_origin & is_valid_destination).eqNullSafe(True),
        "bad_departure": departure.isNull(),
        "arrival_first": arrival < departure,
        "bad_status": ~F.col("booking_status").isin(*STATUSES).eqNullSafe(True),
    }


def validate_rows(
    df: DataFrame, rules: dict[str, Column], quarantine_uri: str
) -> DataFrame:
    """Quarantine the rows that fail any rule, with their ``broken_rules``, and count the failures per rule."""
    broken_rules = F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in rules.items()))
    )
    invalid_df = df.withColumn("broken_rules", broken_rules).filter(
        F.size("broken_rules") > 0
    )
    quarantined_df = overwrite_table(invalid_df, quarantine_uri)
    counts = quarantined_df.agg(
        *(
            F.count_if(F.array_contains("broken_rules", name)).alias(name)
            for name in rules
        )
    )
    failures_by_rule = counts.unpivot([], list(rules), "rule", "num_failed")
    return failures_by_rule.select(
        "rule", df.groupBy().count().scalar().alias("num_rows"), "num_failed"
    )


def profile_text_columns(df: DataFrame) -> DataFrame:
    """Compute null, empty and distinct counts, maximum length and most frequent value for each string column."""
    string_columns = [name for name, dtype in df.dtypes if dtype == "string"]
    unpivoted_df = df.unpivot([], string_columns, "column_name", "value").withColumn(
        "rows", F.lit(1)
    )
    # Add a zero-count placeholder row per column so that an empty table still gets a profile.
    placeholders = df.sparkSession.range(1).select(
        F.explode(F.lit(string_columns)).alias("column_name"), F.lit(0).alias("rows")
    )
    by_value = unpivoted_df.unionByName(placeholders, allowMissingColumns=True).groupBy(
        "column_name", "value"
    )
    value, count = F.col("value"), F.col("rows")
    by_column = by_value.agg(F.sum(count).alias("rows")).groupBy("column_name")
    return by_column.agg(
        F.sum(count).alias("num_rows"),
        F.sum(F.when(value.isNull(), count).otherwise(0)).alias("num_null"),
        F.sum(F.when(value == "", count).otherwise(0)).alias("num_empty"),
        F.count(value).alias("num_distinct"),
        F.max(F.length(value)).alias("max_length"),
        F.min_by(value, F.when(value.isNotNull(), F.struct(-count, value))).alias(
            "top_value"
        ),
        F.max(F.when(value.isNotNull(), count)).alias("top_count"),
    )


def audit_envelope_keys(silver: Silver) -> DataFrame:
    """Find the envelope keys for which joining passengers to legs drops rows or mixes two bookings.

    Bookings count as mixed when two different passengers share a ``tattoo``, their position in the booking.
    """
    passengers, flights = (
        dedupe_rows(table.filter(has_envelope_key())) for table in silver
    )
    tattoo_stats = passengers.groupBy(*ENVELOPE_KEY, "tattoo").agg(
        F.count("*").alias("passenger_rows"),
        (F.col("tattoo").isNotNull() & (F.min("uci") != F.max("uci"))).alias(
            "is_shared"
        ),
    )
    combined_df = tattoo_stats.unionByName(
        flights.select(*ENVELOPE_KEY, F.lit(1).alias("flight_row")),
        allowMissingColumns=True,
    )
    envelope_stats = combined_df.groupBy(*ENVELOPE_KEY).agg(
        F.zeroifnull(F.sum("passenger_rows")).alias("num_passenger_rows"),
        F.count("flight_row").alias("num_flight_rows"),
        F.bool_or("is_shared").alias("is_mixed"),
    )
    finding = (
        F.when(F.col("num_passenger_rows") == 0, "no_passengers")
        .when(F.col("num_flight_rows") == 0, "no_flights")
        .when(F.col("is_mixed"), "mixed_bookings")
    )
    findings = envelope_stats.select(
        *ENVELOPE_KEY, finding.alias("finding"), "num_passenger_rows", "num_flight_rows"
    )
    return findings.filter(F.col("finding").isNotNull())


def find_unknown_airport_codes(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Find the airport codes in use that the directory cannot resolve cleanly, with affected flight row counts."""
    usage_counts = count_rows_by_table(
        ["code"],
        num_as_origin=flights.select(F.col("origin_airport").alias("code")),
        num_as_destination=flights.select(F.col("destination_airport").alias("code")),
    )
    directory_counts = airports.groupBy(F.col("iata").alias("code")).agg(
        F.count("*").alias("entries"), F.count("country").alias("countries")
    )
    known_codes = directory_counts.select(F.col("code").alias("repaired"))
    joined_df = usage_counts.dropna(subset="code").join(
        directory_counts, "code", "left"
    )
    joined_df = joined_df.join(
        known_codes, F.upper(F.trim("code")) == F.col("repaired"), "left"
    )

    is_misspelt = F.col("entries").isNull() & F.col("repaired").isNotNull()
    problem = (
        F.when(F.col("entries") > 1, "ambiguous")
        .when(F.col("countries") == 0, "no_country")
        .when(is_misspelt, "misspelt")
        .when(F.col("entries").isNull(), "unlisted")
    )
    return joined_df.filter(problem.isNotNull()).select(
        "code",
        problem.alias("problem"),
        F.when(is_misspelt, F.col("repaired")).alias("suggested_code"),
        "num_as_origin",
        "num_as_destination",
    )


def gold_row_funnel(
    silver: Silver, airports: DataFrame, rules: GoldRules = GoldRules()
) -> DataFrame:
    """Count the rows remaining after each stage from silver to gold.

    The early stages multiply per-envelope row counts, which avoids materializing the passenger-leg pairs.
    """
    if rules.follow_handovers:
        raise ValueError(
            "the funnel describes gold that filters on the airline before picking a version"
        )
    passengers, flights = (dedupe_rows(table, count_as="copies") for table in silver)
    is_target_airline = F.col("operating_airline") == rules.airline
    passenger_counts = passengers.groupBy(*ENVELOPE_KEY).agg(
        F.sum("copies").alias("person_rows"), F.count("*").alias("people")
    )
    leg_counts = (
        join_origin(flights, airports, COUNTRY)
        .groupBy(*ENVELOPE_KEY)
        .agg(
            F.sum("copies").alias("leg_rows"),
            F.count("*").alias("legs"),
            F.count_if(is_target_airline).alias("own_legs"),
            F.count_if(
                is_target_airline & (F.col("origin_country") == rules.country)
            ).alias("home_legs"),
        )
    )
    passengers_in_range = F.when(
        in_event_date_range(rules.start, rules.end, rules.whole_end_day),
        F.col("people"),
    )
    pair_stages = {
        "pairs": F.sum(F.col("person_rows") * F.col("leg_rows")),
        "versions": F.sum(F.col("people") * F.col("legs")),
        "in_range": F.sum(passengers_in_range * F.col("legs")),
        "airline": F.sum(passengers_in_range * F.col("own_legs")),
        "origin": F.sum(passengers_in_range * F.col("home_legs")),
    }

    versions_df = get_versions_in_scope(silver, airports, rules, "age")
    leg_stages = {
        "newest": F.count("*"),
        "confirmed": F.count_if(rules.is_wanted()),
        "with_age": F.count_if(rules.is_wanted() & F.col("age").isNotNull()),
    }
    pair_stage_counts = _aggregate_stages(
        join_passenger_legs(leg_counts, passenger_counts, measure_skew(silver)),
        pair_stages,
        1,
    )
    return pair_stage_counts.union(
        _aggregate_stages(
            newest(versions_df, keys=rules.keys), leg_stages, 1 + len(pair_stages)
        )
    )


def _aggregate_stages(
    df: DataFrame, stages: dict[str, Column], first_stage_number: int
) -> DataFrame:
    stage_structs = [
        F.struct(
            F.lit(number).alias("stage_number"),
            F.lit(name).alias("stage"),
            F.zeroifnull(count).alias("num_rows"),
        )
        for number, (name, count) in enumerate(stages.items(), first_stage_number)
    ]
    return df.agg(F.array(*stage_structs).alias("stages")).select(F.inline("stages"))
