"""Test the models for expected output rows, holdout accuracy and data leakage."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from paxlake.functions.times import utc_midnight
from paxlake.models import (
    age,
    anomalies,
    cancellation,
    destinations,
    forecast,
    layout,
    queries,
    segments,
)
from paxlake.models.queries import FORECAST_START, TRAINING_CUTOFF
from paxlake.schema import EVENT_TIME, PASSENGER_LEG, Silver
from paxlake.sources.dataset import Dataset
from tests.compare import assert_rows, collect_sorted_rows, collect_sql_rows
from tests.rows import (
    AIRPORTS,
    envelope,
    create_table_df,
    leg,
    person,
    create_silver_tables,
)


@pytest.fixture(params=["large_data", "awkward_data"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def has_signal(folder, large_data) -> bool:
    """Return whether to check accuracy. Only the large sample qualifies, as the edge-case data is pure noise."""
    return folder == large_data


def shuffle_silver_rows(silver: Silver) -> Silver:
    return Silver(*(df.repartition(5).sortWithinPartitions(F.rand(3)) for df in silver))


def is_held_out():
    return F.col(EVENT_TIME) >= utc_midnight(TRAINING_CUTOFF)


class TestCancellation:
    def test_scores_holdout_bookings(self, spark, folder, has_signal):
        sql = """SELECT f.crid, f.departure_date, f.origin_airport, f.destination_airport,
                        c.booking_status IS NOT DISTINCT FROM 'CANCELLED'
                 FROM first_versions f JOIN current_versions c USING (passenger_leg)
                 WHERE f.crid <> '' AND f.booking_status IS DISTINCT FROM 'CANCELLED'
                     AND f.formatted_timestamp >= TIMESTAMP '2019-09-01'"""
        result = queries.predict_cancellation(spark, folder).toArrow()
        assert_rows(
            result.drop_columns("cancel_probability"), collect_sql_rows(folder, sql)
        )
        scored_pdf = result.to_pandas()
        assert scored_pdf.cancel_probability.between(0, 1).all()
        if has_signal:
            positive_ranks = scored_pdf.cancel_probability.rank()[
                scored_pdf.is_cancelled
            ]
            roc_auc = (positive_ranks.mean() - (len(positive_ranks) + 1) / 2) / (
                len(scored_pdf) - len(positive_ranks)
            )
            assert roc_auc >= 0.65

    def test_scores_are_deterministic_without_label_leakage(self, spark, small_data):
        silver = Dataset(spark, small_data).silver
        booking_event = envelope(
            1, "2019-10-01T10:00", [person("probe")], [leg(bookingClass="Y")]
        )
        cancel_event = envelope(
            2,
            "2019-10-02T10:00",
            [person("probe")],
            [leg(status="CANCELLED", bookingClass="T")],
        )
        baseline_df, cancelled_df = (
            cancellation.predict_cancellation(
                history.union(create_silver_tables(spark, new_events)), TRAINING_CUTOFF
            )
            for history, new_events in (
                (silver, [booking_event]),
                (shuffle_silver_rows(silver), [booking_event, cancel_event]),
            )
        )
        assert_rows(
            baseline_df.select(*PASSENGER_LEG, "cancel_probability"),
            cancelled_df.drop("is_cancelled"),
        )

    def test_handles_training_data_without_cancellations(self, spark):
        bookings = [
            envelope(n, f"2019-0{n}-01T10:00", [person(f"c{n}")], [leg()])
            for n in (7, 8, 9)
        ]
        (prediction,) = cancellation.predict_cancellation(
            create_silver_tables(spark, bookings), TRAINING_CUTOFF
        ).collect()
        assert 0 < prediction.cancel_probability < 0.5


class TestAge:
    def test_predicts_for_every_distinct_row(self, spark, folder, has_signal):
        result = queries.impute_age(spark, folder).toArrow()
        assert_rows(
            result.drop_columns("predicted_age"),
            collect_sql_rows(folder, "SELECT DISTINCT * FROM passenger_rows"),
        )
        result_pdf = result.to_pandas()
        assert result_pdf.predicted_age.between(0, 120).all()
        feature_groups = result_pdf.groupby(
            ["category", "passenger_type", "tattoo", "weight"], dropna=False
        )
        assert (feature_groups.predicted_age.nunique() == 1).all()
        if has_signal:
            labeled_pdf = result_pdf[result_pdf.age.between(0, 120)]
            train_median = labeled_pdf[
                labeled_pdf.formatted_timestamp < "2019-09-01"
            ].age.median()
            holdout_pdf = labeled_pdf[labeled_pdf.formatted_timestamp >= "2019-09-01"]
            mae = (holdout_pdf.age - holdout_pdf.predicted_age).abs().mean()
            assert mae <= 0.75 * (holdout_pdf.age - train_median).abs().mean()

    def test_holdout_ages_do_not_leak_into_training(self, spark, small_data):
        passengers_df = Dataset(spark, small_data).passengers
        perturbed_df = passengers_df.withColumn(
            "age", F.when(is_held_out(), 1).otherwise(F.col("age"))
        )
        expected_df, actual_df = (
            age.impute_age(df, TRAINING_CUTOFF).drop("age").distinct()
            for df in (passengers_df, perturbed_df)
        )
        assert_rows(actual_df, expected_df)


class TestForecast:
    def test_forecasts_four_weeks_per_country(self, spark, folder, has_signal):
        sql = """SELECT origin_country, CAST(departure AS DATE) - DATE '2019-11-04', count(*) FROM confirmed
                 WHERE origin_country IS NOT NULL AND departure IS NOT NULL GROUP BY ALL"""
        counts = Counter(
            {
                (country, day): count
                for country, day, count in collect_sql_rows(folder, sql)
            }
        )
        rows = collect_sorted_rows(queries.forecast_demand(spark, folder))
        actuals = {
            (country, (day - FORECAST_START).days): actual
            for country, day, actual, _ in rows
        }
        countries = {country for country, day in counts if day < 0}
        assert actuals == {
            (country, day): counts[country, day]
            for country in countries
            for day in range(28)
        }
        assert all(0 <= predicted < float("inf") for *_, predicted in rows)
        if has_signal:
            seasonal_naive_error = sum(
                abs(counts[country, day] - counts[country, day % 7 - 7])
                for country, day in actuals
            )
            assert (
                sum(abs(actual - predicted) for *_, actual, predicted in rows)
                <= 0.85 * seasonal_naive_error
            )
            assert sum(predicted for *_, predicted in rows) == pytest.approx(
                sum(actuals.values()), rel=0.1
            )

    def test_forecast_horizon_does_not_leak_into_training(self, spark, medium_data):
        dataset = Dataset(spark, medium_data)
        history = dataset.silver.where_flights(
            F.col("departure_date") < FORECAST_START.isoformat()
        )
        expected_df, actual_df = (
            forecast.forecast_demand(silver, dataset.airports, FORECAST_START)
            for silver in (dataset.silver, history)
        )
        assert_rows(
            actual_df.drop("actual_passengers"), expected_df.drop("actual_passengers")
        )


class TestSegments:
    def test_segments_explain_feature_variance(self, spark, folder, has_signal):
        sql = """SELECT crid, count(*), count(*) FILTER (booking_status = 'CANCELLED') / count(*),
                        count(*) FILTER (operating_airline = 'KL') / count(*),
                        avg(age) FILTER (age BETWEEN 0 AND 120) AS avg_age
                 FROM current_versions WHERE crid <> '' GROUP BY crid HAVING avg_age IS NOT NULL"""
        result = queries.segment_travellers(spark, folder).toArrow()
        assert_rows(result.drop_columns("segment"), collect_sql_rows(folder, sql))
        result_pdf = result.to_pandas()
        assert result_pdf.segment.between(0, 4).all()
        if has_signal:
            features = result_pdf[["cancelled_share", "kl_share", "avg_age"]].assign(
                volume=np.log(result_pdf.num_legs)
            )
            scaled_features = (features - features.mean()) / features.std(ddof=0)
            residuals = scaled_features - scaled_features.groupby(
                result_pdf.segment
            ).transform("mean")
            assert (residuals**2).sum().sum() <= 0.6 * (scaled_features**2).sum().sum()

    def test_segments_are_independent_of_partitioning(
        self, spark, medium_data, settings, monkeypatch
    ):
        monkeypatch.setattr(layout, "ROWS_PER_PARTITION", 500)
        silver = Dataset(spark, medium_data).silver
        expected = collect_sorted_rows(segments.segment_travellers(silver))
        settings(
            {
                "spark.sql.shuffle.partitions": "3",
                "spark.sql.adaptive.coalescePartitions.enabled": "false",
            }
        )
        assert_rows(segments.segment_travellers(shuffle_silver_rows(silver)), expected)

    def test_identical_customers_share_one_segment(self, spark):
        silver = create_silver_tables(
            spark,
            [envelope(1, "2019-03-01T10:00", [person("a"), person("b")], [leg()])],
        )
        assert_rows(
            segments.segment_travellers(silver).select("crid", "segment"),
            [("a", 0), ("b", 0)],
        )


class TestRecommendations:
    def test_recommends_unvisited_countries(self, spark, folder, has_signal):
        sql = """SELECT DISTINCT crid, destination_country, formatted_timestamp < TIMESTAMP '2019-09-01'
                 FROM confirmed WHERE crid <> '' AND destination_country <> 'Netherlands'"""
        train_visits = defaultdict(set)
        holdout_visits = defaultdict(set)
        recommendations = defaultdict(dict)
        for crid, country, is_train in collect_sql_rows(folder, sql):
            (train_visits if is_train else holdout_visits)[crid].add(country)
        for crid, rank, country in collect_sorted_rows(
            queries.recommend_destinations(spark, folder)
        ):
            recommendations[crid][rank] = country
        assert recommendations.keys() <= train_visits.keys()

        visitor_counts = Counter(
            country for countries in train_visits.values() for country in countries
        )
        popularity_ranking = sorted(
            visitor_counts, key=lambda country: (-visitor_counts[country], country)
        )
        hits = baseline_hits = 0
        for crid, visited in train_visits.items():
            candidates = [
                country for country in popularity_ranking if country not in visited
            ]
            recommended = set(recommendations[crid].values())
            assert sorted(recommendations[crid]) == list(range(1, len(recommended) + 1))
            assert recommended <= set(candidates) and len(recommended) == len(
                candidates[:5]
            )
            hits += len(holdout_visits[crid] & recommended)
            baseline_hits += len(holdout_visits[crid].intersection(candidates[:5]))
        if has_signal:
            assert hits >= 1.1 * baseline_hits

    def test_prefers_customer_similarity_over_popularity(self, spark):
        trips = [["JFK"]] * 200 + [["DEL", "NBO"]] * 100 + [["DEL"]]
        envelopes = [
            envelope(
                number,
                "2019-03-01T10:00",
                [person(f"c{number}")],
                [leg(f"AMS-{code}") for code in codes],
            )
            for number, codes in enumerate(trips)
        ]
        airports_df = create_table_df(
            spark,
            "airports",
            [*AIRPORTS, {"airport_id": 9, "iata": "NBO", "country": "Kenya"}],
        )
        recommendations_df = destinations.recommend_destinations(
            create_silver_tables(spark, envelopes), airports_df, TRAINING_CUTOFF
        )
        assert_rows(
            recommendations_df.where("crid = 'c300'"),
            [("c300", 1, "Kenya"), ("c300", 2, "United States")],
        )


class TestUnusualBookings:
    def test_scores_every_envelope_with_passengers_or_legs(self, spark, awkward_data):
        result_df = queries.unusual_bookings(spark, awkward_data)
        sql = " UNION ".join(
            f"SELECT envelop_number, {EVENT_TIME} FROM {entity}_rows"
            for entity in ("passenger", "flight")
        )
        expected_keys = [
            key for key in collect_sql_rows(awkward_data, sql) if None not in key
        ]
        assert_rows(
            result_df.where("score >= 0").select("envelop_number", EVENT_TIME),
            expected_keys,
        )

    def test_injected_anomalies_score_highest_with_expected_reasons(self, spark):
        event_time = "2019-07-01T10:00"
        flight = leg(arrival="2019-08-01T18:00:00Z")
        envelopes = [
            envelope(number, event_time, [person(f"c{number}")], [flight])
            for number in range(100, 400)
        ]
        envelopes += [
            envelope(
                1,
                event_time,
                [person(f"member{number}") for number in range(40)],
                [flight],
            ),
            envelope(
                2, event_time, [person("grown", 45, passengerType="CHD")], [flight]
            ),
            envelope(
                3,
                event_time,
                [person("backwards")],
                [leg(arrival="2019-07-31T18:00:00Z")],
            ),
            envelope(4, event_time, [], [flight]),
            envelope(5, event_time, [person("grounded")], []),
        ]
        scored_df = anomalies.score_booking_anomalies(
            create_silver_tables(spark, envelopes),
            create_table_df(spark, "airports", AIRPORTS),
        )
        assert_rows(
            scored_df.where("score > 1").select("envelop_number", "reasons"),
            enumerate(
                [
                    "num_passengers",
                    "adults_on_child_fares",
                    "impossible_times",
                    "no_passengers",
                    "no_legs",
                ],
                1,
            ),
        )
