import itertools
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from gaugelake.functions.times import HOUR_MS
from gaugelake.models.missingness import forecast_missing
from gaugelake.models.reliability import RATE_COLUMNS, cluster_stations
from gaugelake.models.shrinkage import Histogram, fit_beta_binomial
from gaugelake.operators.readings import get_current_readings
from gaugelake.queries import models
from gaugelake.queries.common import raw_rows
from gaugelake.queries.common_sql import CURRENT_READINGS_CTE
from gaugelake.schemas import DOUBLE, STRING, build_schema
from tests.building import MISSING, make_df, make_raw_df
from tests.comparing import assert_rows_equal, run_duckdb_query

MARCH = 1267401600000


def test_holdout_brier_score_is_within_tolerance_of_baseline(spark, medium_dir):
    readings = run_duckdb_query(
        f"""WITH {CURRENT_READINGS_CTE}
        SELECT station_id, datatype, event_time_ms, coalesce(value = 99999, false) AS missing,
            lag(missing) OVER (PARTITION BY station_id, datatype ORDER BY event_time_ms) FROM readings""",
        medium_dir,
    )
    holdout_rows = [row for row in readings if row[2] >= MARCH]
    labels_by_state = defaultdict(list)
    for *_, time_ms, is_missing, state in readings:
        if time_ms < MARCH:
            labels_by_state[state].append(is_missing)
    missing_rates = {
        state: np.mean(labels) for state, labels in labels_by_state.items()
    }
    baseline_error = np.mean(
        [
            (missing_rates[state] - is_missing) ** 2
            for *_, is_missing, state in holdout_rows
        ]
    )

    scores = models.predict_missing_readings(spark, medium_dir).collect()
    assert_rows_equal([row[:4] for row in scores], [row[:4] for row in holdout_rows])
    assert all(0 <= row.probability <= 1 for row in scores)
    error = np.mean([(row.probability - row.is_missing) ** 2 for row in scores])
    assert error <= 1.05 * baseline_error + 0.002

    forecast = forecast_missing(
        get_current_readings(raw_rows(spark, medium_dir)), MARCH
    )
    assert (forecast.error, forecast.baseline_error) == pytest.approx(
        (error, baseline_error)
    )


def test_predictions_do_not_leak_current_or_future_labels(spark):
    def predict_probabilities(values):
        raw_df = make_raw_df(
            spark, *[("A", value, 1, n * 9 * HOUR_MS) for n, value in enumerate(values)]
        )
        scores_df = forecast_missing(
            get_current_readings(raw_df), cut_ms=50 * HOUR_MS
        ).scores
        return [row.probability for row in scores_df.orderBy("event_time_ms").collect()]

    history = [0, 0, MISSING, MISSING, MISSING, None, MISSING]
    assert (
        predict_probabilities([*history, 0, 0])[:2]
        == predict_probabilities([*history, MISSING, MISSING])[:2]
    )


def assert_valid_clusters(rows):
    rows = sorted(rows, key=lambda row: (row.missing_share, row.station_id))
    points = np.array([row[1:4] for row in rows])
    labels = np.array([row.cluster_no - 1 for row in rows])
    num_clusters = min(4, len(np.unique(points, axis=0)))
    assert set(labels) == set(range(num_clusters))
    centroids = np.array(
        [points[labels == cluster].mean(axis=0) for cluster in range(num_clusters)]
    )
    assert np.all(np.diff(centroids[:, 0]) >= -1e-12)
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(rows)), labels]
    assert [row.distance for row in rows] == pytest.approx(assigned_distances, abs=1e-9)
    assert np.all(assigned_distances <= distances.min(axis=1) + 0.02)
    baseline_sse = sum(
        ((quartile - quartile.mean(axis=0)) ** 2).sum()
        for quartile in np.array_split(points, 4)
        if len(quartile)
    )
    assert (assigned_distances**2).sum() <= baseline_sse + 1e-12


def test_clusters_are_valid_for_sample_data(spark, medium_dir):
    rows = models.cluster_station_reliability(spark, medium_dir).collect()
    expected_rates = run_duckdb_query(
        """SELECT station_id, avg(if(value = 99999, 1, 0)), avg(if(value = 0, 1, 0)),
            avg(if(ingestion_ts - event_time_ms > 86400000, 1, 0))
        FROM precipitation_raw WHERE station_id IS NOT NULL GROUP BY 1 HAVING count(*) >= 20""",
        medium_dir,
    )
    assert_rows_equal([row[:4] for row in rows], expected_rates)
    assert_valid_clusters(rows)


@pytest.mark.parametrize(
    "points",
    [
        [(0.1, 0.2, 0.3)],
        [(0.1, 0.7, 0.3)] * 30 + [(0.1, 0.1, 0.3)] * 3,
        [(0.1, 0.1, 0.1)] * 50
        + [(0.1, 0.1, 0.1001), (0.1, 0.1002, 0.1), (0.9, 0.0, 0.0), (0.9, 0.0, 1.0)],
    ],
)
def test_clusters_are_valid_for_few_distinct_points(spark, points):
    schema = build_schema(station_id=STRING, **dict.fromkeys(RATE_COLUMNS, DOUBLE))
    rates_df = make_df(
        spark, [(f"S{n}", *point) for n, point in enumerate(points)], schema
    )
    assert_valid_clusters(cluster_stations(rates_df).collect())


def assert_maximum_likelihood(counts, alpha, beta):
    def log_likelihood(a, b):
        def log_beta(x, y):
            return math.lgamma(x) + math.lgamma(y) - math.lgamma(x + y)

        return sum(
            n * (log_beta(k + a, total - k + b) - log_beta(a, b))
            for (total, k), n in Counter(counts).items()
        )

    neighbors = [
        (alpha * x, beta * y) for x, y in itertools.product((0.99, 1, 1.01), repeat=2)
    ]
    candidates = [
        *itertools.product(np.geomspace(0.001, 100_000, 25), repeat=2),
        *np.clip(neighbors, 0.001, 100_000),
    ]
    assert 0.001 <= min(alpha, beta) and max(alpha, beta) <= 100_000
    assert (
        log_likelihood(alpha, beta)
        >= max(log_likelihood(*candidate) for candidate in candidates) - 1e-6
    )


def sample_beta_binomial_counts(alpha, beta):
    rng = random.Random(1)
    binomial_params = [
        (rng.choice([1, 8, 60]), rng.betavariate(alpha, beta)) for _ in range(300)
    ]
    return [
        (total, sum(rng.random() < rate for _ in range(total)))
        for total, rate in binomial_params
    ]


@pytest.mark.parametrize(
    "counts",
    [
        sample_beta_binomial_counts(0.3, 2),
        sample_beta_binomial_counts(40, 9),
        [(100, 15)] * 20,
        [(100, 85)] * 20,
        [(9, 0), (4, 0)],
        [(9, 9), (4, 4)],
        [(9, 9), (30, 0), (5, 0)],
        [(1, 1)],
        [(3_000_000, 450_000), (10, 9), (200, 3)],
    ],
)
def test_beta_binomial_fit_maximizes_likelihood(counts):
    totals, missing = np.array(counts, dtype=float).T
    histograms = [
        Histogram(*np.unique(column, return_counts=True))
        for column in (missing, totals - missing, totals)
    ]
    assert_maximum_likelihood(counts, *fit_beta_binomial(*histograms))


def test_shrunk_rates_lie_between_observed_rate_and_prior_mean(spark, medium_dir):
    rows = models.shrunk_missing_rates(spark, medium_dir).collect()
    counts_sql = "SELECT station_id, count(*), count(*) FILTER (value = 99999) FROM precipitation_raw"
    assert_rows_equal(
        [row[:3] for row in rows],
        run_duckdb_query(
            f"{counts_sql} WHERE station_id IS NOT NULL GROUP BY 1", medium_dir
        ),
    )
    ((alpha, beta),) = {(row.alpha, row.beta) for row in rows}
    assert_maximum_likelihood([row[1:3] for row in rows], alpha, beta)
    for row in rows:
        bounds = (
            100 * row.missing_observations / row.total_observations,
            100 * alpha / (alpha + beta),
        )
        assert min(bounds) <= row.smoothed_percentage <= max(bounds)
