"""Tests comparing operators that iterate to convergence with single-machine reference implementations."""

import random
from collections import defaultdict
from fractions import Fraction

import pytest

from gaugelake import schemas
from gaugelake.operators.ancestry import trace_ancestors
from gaugelake.operators.graphs import connected_components
from gaugelake.operators.spikes import clip_spikes
from gaugelake.queries.series import clip_value_spikes
from tests.building import MISSING, make_df, make_raw_df
from tests.comparing import assert_rows_equal, run_duckdb_query


def trimmed(values):
    remaining, iterations = list(values), 0
    while True:
        mean = Fraction(sum(remaining), len(remaining))
        variance = sum((value - mean) ** 2 for value in remaining) / len(remaining)
        inliers = [value for value in remaining if (value - mean) ** 2 <= 16 * variance]
        if len(inliers) == len(remaining):
            return (
                len(values),
                len(values) - len(remaining),
                iterations,
                max(remaining),
                float(mean),
            )
        remaining, iterations = inliers, iterations + 1


def test_clip_spikes_matches_reference_on_edge_cases(spark):
    rng = random.Random(5)
    gauges = {
        "alone": [7],
        "exactly four": [3] * 16 + [2**63 - 1],
        "just beyond": [3] * 17 + [2**63 - 1],
        "low": [1] + [5000, 5001] * 20,
        "ladder": [1, 2] * 50 + [10**power for power in range(2, 19)],
        "one cell": [2**62 + 2**40 + rng.randrange(9) for _ in range(99)]
        + [2**62 + 5, 2**62 + 2**40 + 900],
        "heavy tail": [int(1e9 * rng.paretovariate(0.8)) for _ in range(3000)],
    }
    ignored_rows = [("alone", value) for value in (0, -4, MISSING, None)] + [
        (None, 5),
        ("dry", 0),
    ]
    raw_df = make_raw_df(
        spark,
        *[(name, value) for name, values in gauges.items() for value in values],
        *ignored_rows,
    )
    assert_rows_equal(
        clip_spikes(raw_df),
        [(name, "RAIN15", *trimmed(values)) for name, values in gauges.items()],
    )


def test_clip_value_spikes_matches_reference_on_sample_data(spark, medium_dir):
    gauges = run_duckdb_query(
        """SELECT station_id, datatype, list(value) FROM precipitation_raw
        WHERE station_id IS NOT NULL AND datatype IS NOT NULL AND value > 0 AND value <> 99999 GROUP BY 1, 2""",
        medium_dir,
    )
    assert_rows_equal(
        clip_value_spikes(spark, medium_dir),
        [(*gauge[:2], *trimmed(gauge[2])) for gauge in gauges],
    )


def test_connected_components_on_long_chain_star_and_random_edges(spark):
    rng = random.Random(2)
    chain = rng.sample(range(300), 300)
    edges = (
        list(zip(chain, chain[1:]))
        + [(999, leaf) for leaf in range(400, 700)]
        + [(chain[1], chain[0])]
    )
    edges += [tuple(rng.sample(range(1000, 1200), 2)) for _ in range(110)]
    components = defaultdict(set)
    for src, dst in edges:
        merged = components[src] | components[dst] | {src, dst}
        components.update(dict.fromkeys(merged, merged))
    actual_df = connected_components(
        make_df(
            spark, edges, schemas.build_schema(one=schemas.LONG, other=schemas.LONG)
        )
    )
    assert_rows_equal(
        actual_df, [(node, min(component)) for node, component in components.items()]
    )


@pytest.mark.parametrize("versions_per_slice", [7, 4096])
def test_trace_ancestors_handles_rollbacks_cycles_and_cross_table_parents(
    spark, versions_per_slice
):
    rng, versions, expected = random.Random(4), [], []
    unused_ids = iter(rng.sample(range(100_000), 5000))
    for table_index, num_versions in enumerate([1, 2, 3, 600] + [25] * 40):
        snapshot_ids = [next(unused_ids) for _ in range(num_versions)]
        parents = {}
        for n, snapshot_id in enumerate(snapshot_ids):
            arbitrary_parent = rng.choice(
                [*snapshot_ids, None, versions[0][0] if versions else -1]
            )
            regular_parent = snapshot_ids[max(n - rng.choice([1] * 5 + [4]), 0)]
            parents[snapshot_id] = (
                arbitrary_parent
                if n == 0 or (num_versions < 600 and rng.random() < 0.15)
                else regular_parent
            )
        depths, current_id = {}, snapshot_ids[-1]
        while current_id in parents and current_id not in depths:
            depths[current_id] = len(depths)
            current_id = parents[current_id]
        for n, snapshot_id in enumerate(snapshot_ids):
            versions.append(
                (
                    snapshot_id,
                    parents[snapshot_id],
                    f"t{table_index}",
                    2 * n,
                    0,
                    "append",
                    "",
                )
            )
            expected.append(
                (
                    snapshot_id,
                    f"t{table_index}",
                    2 * n,
                    snapshot_id in depths,
                    depths.get(snapshot_id),
                )
            )
    assert_rows_equal(
        trace_ancestors(
            make_df(spark, versions, schemas.TABLE_VERSIONS), versions_per_slice
        ),
        expected,
    )
