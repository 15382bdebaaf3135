"""Tests that sliced window operations match a single window over the whole group."""

import math
import random
from fractions import Fraction

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from gaugelake.operators import sequences
from gaugelake.operators.quality import detect_anomalous_loads
from gaugelake.queries.common import raw_rows
from gaugelake.schemas import LONG, STRING, build_schema
from gaugelake.session import session_settings
from tests.building import make_df
from tests.comparing import assert_rows_equal


def make_key_window():
    return Window.partitionBy("key").orderBy("position")


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(8)
    group_sizes = {"hot": 300, "": 12, "single": 1}
    values = [
        (key, position, rng.randrange(-50, 50) if rng.random() < 0.3 else None)
        for key, size in group_sizes.items()
        for position in rng.sample(range(-250, 250), size)
    ]
    return make_df(
        spark,
        [*values, ("no values", 0, None)],
        build_schema(key=STRING, position=LONG, amount=LONG),
    )


def compute_reference_totals(df):
    return df.withColumn(
        "total", F.coalesce(F.sum("amount").over(make_key_window()), F.lit(0))
    )


@pytest.mark.parametrize("width", [1, 7, 1000])
def test_running_totals_carry_across_fixed_width_slices(rows, width):
    sliced_df = sequences.slice_by_width(rows, "position", width)
    assert_rows_equal(
        sequences.add_running_totals(sliced_df, ["key"], ["position"], total="amount"),
        compute_reference_totals(rows),
    )


def test_running_totals_carry_across_range_partitions(spark, rows):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        sliced_df = sequences.slice_by_range(rows, ["key", "position"])
    assert (
        sliced_df.filter("key = 'hot'")
        .select(sequences.SLICE_COLUMN)
        .distinct()
        .count()
        > 4
    )
    assert_rows_equal(
        sequences.add_running_totals(sliced_df, ["key"], ["position"], total="amount"),
        compute_reference_totals(rows),
    )


@pytest.mark.parametrize("width", [1, 7, 1000])
def test_nearest_values_carry_across_all_null_slices(rows, width):
    amount = F.col("amount")
    sliced_df = sequences.slice_by_width(rows, "position", width)
    result_df = sequences.add_nearest_values(
        sliced_df, ["key"], "position", {"earlier": amount}, {"later": amount}
    )
    previous_value = F.last(amount, True).over(
        make_key_window().rowsBetween(Window.unboundedPreceding, -1)
    )
    next_value = F.first(amount, True).over(
        make_key_window().rowsBetween(1, Window.unboundedFollowing)
    )
    assert_rows_equal(result_df, rows.select("*", previous_value, next_value))


@pytest.mark.parametrize("width", [1, 7, 1000])
def test_weighted_quantiles_match_nearest_rank_values(rows, width):
    weighted_df = rows.withColumn("weight", F.pmod("position", F.lit(3)) + 1)
    quantiles = {
        "least": Fraction(1, 10_000),
        "median": Fraction(1, 2),
        "greatest": Fraction(1),
    }
    values_by_key = {}
    for row in weighted_df.orderBy("position").collect():
        values_by_key.setdefault(row.key, []).extend([row.position] * row.weight)
    expected = [
        (key, *(values[math.ceil(q * len(values)) - 1] for q in quantiles.values()))
        for key, values in values_by_key.items()
    ]
    assert_rows_equal(
        sequences.compute_exact_quantiles(
            weighted_df, ["key"], "position", "weight", width, **quantiles
        ),
        expected,
    )


def test_load_baselines_are_independent_of_block_size(spark, awkward_dir):
    raw_df = raw_rows(spark, awkward_dir)
    assert_rows_equal(
        detect_anomalous_loads(raw_df, baseline_loads=5, loads_per_block=6),
        detect_anomalous_loads(raw_df, baseline_loads=5),
    )
