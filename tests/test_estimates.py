"""Tests that approximate aggregates and samples stay within their documented error bounds."""

import math
from collections import Counter

import pytest

from gaugelake.operators.audits import sample_per_station
from gaugelake.queries import audits, quality
from gaugelake.queries.common import raw_rows
from tests.building import MISSING, make_raw_df
from tests.comparing import assert_rows_equal, run_duckdb_query


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def count_row_occurrences(rows):
    return Counter(repr(tuple(row)) for row in rows)


def test_approx_active_stations_within_five_percent(spark, data_dir):
    exact_rows = run_duckdb_query(
        """WITH real AS (
            SELECT epoch_ms(event_time_ms)::DATE AS day, station_id FROM precipitation_raw
            WHERE station_id IS NOT NULL AND event_time_ms IS NOT NULL AND value <> 99999
        )
        SELECT day, count(*), count(DISTINCT station_id),
            (SELECT count(DISTINCT station_id) FROM real w WHERE w.day BETWEEN r.day - 6 AND r.day)
        FROM real r GROUP BY 1 ORDER BY 1""",
        data_dir,
    )
    for estimated, exact in zip(
        sorted(quality.approx_active_stations(spark, data_dir).collect()),
        exact_rows,
        strict=True,
    ):
        assert estimated[:2] == exact[:2]
        assert estimated[2:] == pytest.approx(exact[2:], rel=0.05, abs=2)


def test_approx_distinct_readings_within_one_percent(spark, data_dir):
    exact_rows = run_duckdb_query(
        """SELECT date_trunc('month', epoch_ms(event_time_ms))::DATE, count(*),
            count(DISTINCT (station_id, datatype, event_time_ms))
        FROM precipitation_raw WHERE station_id IS NOT NULL AND datatype IS NOT NULL AND event_time_ms IS NOT NULL
        GROUP BY 1 ORDER BY 1""",
        data_dir,
    )
    for estimated, exact in zip(
        sorted(quality.approx_distinct_readings(spark, data_dir).collect()),
        exact_rows,
        strict=True,
    ):
        assert (
            estimated[:2] == exact[:2]
            and 1 <= estimated.distinct_readings <= estimated.row_count
        )
        assert estimated.distinct_readings == pytest.approx(exact[2], rel=0.01, abs=2)
        assert estimated.repeated_percentage == pytest.approx(
            100 - 100 * estimated.distinct_readings / estimated.row_count
        )


def test_previews_return_subset_of_table_rows(spark, data_dir):
    all_rows = raw_rows(spark, data_dir).collect()
    preview_rows = audits.table_preview(spark, data_dir).collect()
    assert len(preview_rows) == 10 and count_row_occurrences(
        preview_rows
    ) <= count_row_occurrences(all_rows)
    flagged_rows = audits.attribute_sample(spark, data_dir).collect()
    eligible_rows = [
        (row.station_id, len(row.attributes)) for row in all_rows if row.attributes
    ]
    assert len(flagged_rows) == 20 and count_row_occurrences(
        flagged_rows
    ) <= count_row_occurrences(eligible_rows)


def test_samples_up_to_five_rows_per_station_regardless_of_partitioning(
    spark, data_dir
):
    raw_df = raw_rows(spark, data_dir)
    rows = raw_df.collect()
    sample = audits.station_audit_sample(spark, data_dir).collect()
    row_counts = Counter(row.station_id for row in rows if row.station_id is not None)
    assert Counter(row.station_id for row in sample) == {
        station: min(count, 5) for station, count in row_counts.items()
    }
    assert count_row_occurrences(sample) <= count_row_occurrences(rows)
    assert_rows_equal(sample_per_station(raw_df.repartition(5, "value"), 5), sample)


def test_sampling_treats_duplicate_rows_as_separate_candidates(spark):
    station_rows = [(MISSING,)] * 15 + [(1,)] * 3 + [(2,), (3,)]
    raw_df = make_raw_df(
        spark, *[(f"S{n}", *row) for n in range(1000) for row in station_rows]
    )
    sampled_counts = Counter(
        row.value for row in sample_per_station(raw_df, 5).collect()
    )
    for value, fraction in {MISSING: 0.75, 1: 0.15, 2: 0.05, 3: 0.05}.items():
        assert abs(sampled_counts[value] - 5000 * fraction) < 4 * math.sqrt(
            5000 * fraction * (1 - fraction)
        )
