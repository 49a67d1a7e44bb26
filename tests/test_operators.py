import random
from collections import defaultdict
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from paxlake.operators.flatten import apply_transform_spec
from paxlake.operators.ordered import (
    apply_ordered_scan,
    greatest,
    latest,
    total,
    compute_value_ranks,
)
from paxlake.operators.skew import find_skewed_keys
from paxlake.operators.versions import ALL_FIELDS, newest, oldest, versions
from paxlake.schema import PASSENGER_LEG
from paxlake.sources.dataset import Dataset
from tests.compare import assert_rows
from tests.rows import envelope, leg, person, create_silver_tables


class TestTransformSpec:
    @pytest.fixture
    def nested(self, spark):
        rows = [(1, [(["x", "y"],), None], [10, 20]), (2, [], [30]), (3, None, None)]
        return spark.createDataFrame(
            rows,
            "id int, parents array<struct<children: array<string>>>, others array<int>",
        )

    def test_explodes_nested_arrays_and_cross_joins_sibling_arrays(self, nested):
        array_columns = {
            "parent": "parents",
            "child": "parent.children",
            "other": "others",
        }
        spec = {
            "explodes": [
                {"column": column, "alias": alias}
                for alias, column in array_columns.items()
            ],
            "select": [
                {"name": "id"},
                {"name": "concat(child, other)", "alias": "a label"},
            ],
        }
        result_df = apply_transform_spec(nested, spec)
        assert result_df.columns == ["id", "a label"]
        assert_rows(result_df, [(1, "x10"), (1, "x20"), (1, "y10"), (1, "y20")])

    @pytest.mark.parametrize("alias", ["other", "others"])
    def test_explode_replaces_top_level_array_column(self, nested, alias):
        spec = {
            "explodes": [{"column": "others", "alias": alias}],
            "select": [{"name": "*"}],
        }
        assert_rows(
            apply_transform_spec(nested, spec).drop("parents"),
            [(1, 10), (1, 20), (2, 30)],
        )

    def test_explodes_are_optional(self, nested):
        assert_rows(
            apply_transform_spec(nested, {"select": [{"name": "id + 1"}]}),
            [(2,), (3,), (4,)],
        )

    @pytest.mark.parametrize(
        "spec",
        [
            {},
            {"select": []},
            {"select": ["id"]},
            {"explodes": [{"column": "others"}], "select": [{"name": "id"}]},
        ],
    )
    def test_rejects_incomplete_spec(self, nested, spec):
        with pytest.raises(ValueError):
            apply_transform_spec(nested, spec)


class TestVersions:
    def test_orders_by_event_time_then_envelope_number_then_unconfirmed_then_values(
        self, spark
    ):
        earlier_time = "2019-03-01T10:00"
        later_time = "2019-03-02T10:00"
        silver = create_silver_tables(
            spark,
            [
                envelope(
                    9, earlier_time, [person("time", 2)], [leg(status="CANCELLED")]
                ),
                envelope(1, later_time, [person("time", 1)], [leg()]),
                envelope(
                    2, later_time, [person("number", 2)], [leg(status="CANCELLED")]
                ),
                envelope(3, later_time, [person("number", 1)], [leg()]),
                envelope(
                    4, later_time, [person("status", 1)], [leg(), leg(status=None)]
                ),
                envelope(
                    5,
                    later_time,
                    [person("values", None), person("values", -1)],
                    [leg()],
                ),
            ],
        )
        assert_rows(
            newest(versions(silver, "age", "booking_status")).select(
                "crid", "age", "booking_status"
            ),
            [
                ("time", 1, "CONFIRMED"),
                ("number", 1, "CONFIRMED"),
                ("status", 1, None),
                ("values", -1, "CONFIRMED"),
            ],
        )

    @pytest.mark.parametrize("pick", [newest, oldest])
    @pytest.mark.parametrize("column", ["age", "uci", "booking_class", "arrival_date"])
    def test_column_pruning_does_not_change_selected_version(
        self, spark, awkward_data, pick, column
    ):
        silver = Dataset(spark, awkward_data).silver
        pruned_df = pick(versions(silver, column))
        full_df = pick(versions(silver, *ALL_FIELDS))
        assert_rows(
            pruned_df.select(*PASSENGER_LEG, column),
            full_df.select(*PASSENGER_LEG, column),
        )


class TestOrderedScans:
    @pytest.fixture
    def rows(self):
        rng = random.Random(1)
        keys = ["hot"] * 200 + [None] * 60 + [f"k{i % 20}" for i in range(40)]
        values = [None] * 30 + [*range(-4, 5)]
        return [
            (key, position or None, rng.choice(values))
            for position, key in enumerate(keys)
        ]

    @pytest.mark.parametrize("descending", [False, True])
    def test_scan_over_skewed_keys_matches_python_reference(
        self, spark, tiny_groups, rows, descending
    ):
        input_df = spark.createDataFrame(rows, "key string, position int, value int")
        value = F.col("value")
        assert len(find_skewed_keys(input_df, ["key"])) == 2
        aggs = {
            "total": total(value),
            "greatest": greatest(value),
            "latest": latest(value),
        }
        result_df = apply_ordered_scan(
            input_df,
            ["key"],
            lambda df, scan: scan(df, ["position"], descending, **aggs),
        )

        expected, values_by_key = [], defaultdict(list)
        for row in rows[::-1] if descending else rows:
            preceding = values_by_key[row[0]]
            expected.append(
                (
                    *row,
                    sum(preceding),
                    max(preceding, default=None),
                    preceding[-1] if preceding else None,
                )
            )
            preceding += [] if row[2] is None else [row[2]]
        assert_rows(result_df, expected)

    def test_skewed_key_is_distributed_across_tasks(self, spark, settings):
        settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
        input_df = spark.range(180_000).withColumn(
            "key", F.when(F.col("id") % 3 > 0, F.col("id"))
        )
        result_df = apply_ordered_scan(
            input_df, ["key"], lambda df, scan: scan(df, ["id"], rank=total(F.lit(1)))
        )
        hot_key_df = result_df.withColumn("task", F.spark_partition_id()).filter(
            "key IS NULL AND rank * 3 = id"
        )
        rows_per_task = [
            task["count"] for task in hot_key_df.groupBy("task").count().collect()
        ]
        assert sum(rows_per_task) == 60_000
        assert max(rows_per_task) < 20_000

    def test_value_ranks_match_python_reference(self, spark, tiny_groups, rows):
        expected = []
        for key in {row[0] for row in rows}:
            values = [
                value
                for row_key, _, value in rows
                if row_key == key and value is not None
            ]
            distinct_values = sorted(set(values))
            for value, last_rank in zip(
                distinct_values, accumulate(map(values.count, distinct_values))
            ):
                expected.append(
                    (
                        key,
                        value,
                        last_rank - values.count(value) + 1,
                        last_rank,
                        len(values),
                    )
                )
        input_df = spark.createDataFrame(rows, "key string, position int, value int")
        assert_rows(compute_value_ranks(input_df, ["key"], "value"), expected)
