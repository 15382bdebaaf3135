"""Predict whether a gauge's next reading will be missing.

Missing readings occur in runs, so the previous reading's state is a strong predictor that weakens as the
time gap grows. The model estimates the missing rate per state and gap bucket from the training data,
smoothing rare combinations toward the state's overall rate.
"""

from collections import Counter
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugelake.functions.readings import is_missing
from gaugelake.functions.times import DAY_MS, HOUR_MS, MINUTE_MS
from gaugelake.operators.sequences import add_nearest_values, slice_by_width
from gaugelake.schemas import GAUGE_KEY, READING_KEY
from gaugelake.sources.scratch import ScratchTable, materialize

_STATES = _FIRST_READING, _AFTER_PRESENT, _AFTER_MISSING = range(3)
_GAP_THRESHOLDS_MS = (MINUTE_MS, 15 * MINUTE_MS, HOUR_MS, DAY_MS)
_PRIOR_READINGS = 50


@dataclass(frozen=True)
class Forecast:
    """The scored readings, and the mean squared error of the model and of the state-only baseline."""

    scores: DataFrame
    error: float | None
    baseline_error: float | None


def forecast_missing(
    readings: DataFrame, cut_ms: int, slice_ms: int = DAY_MS
) -> Forecast:
    """Train on the current readings before ``cut_ms`` and predict a ``probability`` for each remaining reading."""
    with ScratchTable(_build_features(readings, slice_ms), "features") as features:
        return _fit_and_score(features.rows, cut_ms)


def _fit_and_score(features: DataFrame, cut_ms: int) -> Forecast:
    is_holdout = F.col("event_time_ms") >= cut_ms
    # Collects at most 60 rows: two splits, three states, five gap buckets and two outcomes.
    counts = (
        features.groupBy(is_holdout.alias("is_later"), "state", "pause", "is_missing")
        .count()
        .collect()
    )

    totals, missing = Counter(), Counter()
    for row in (row for row in counts if not row.is_later):
        for key in (row.state, (row.state, row.pause)):
            totals[key] += row["count"]
            missing[key] += row["count"] * row.is_missing
    baseline = [
        missing[state] / totals[state] if totals[state] else 0.5 for state in _STATES
    ]
    rates = [
        [
            (missing[state, bucket] + _PRIOR_READINGS * baseline[state])
            / (totals[state, bucket] + _PRIOR_READINGS)
            for bucket in range(len(_GAP_THRESHOLDS_MS) + 1)
        ]
        for state in _STATES
    ]

    def mean_squared_error(predict) -> float | None:
        holdout = [row for row in counts if row.is_later]
        total_error = sum(
            row["count"] * (predict(row) - row.is_missing) ** 2 for row in holdout
        )
        return total_error / sum(row["count"] for row in holdout) if holdout else None

    probability = F.lit(rates)[F.col("state")][F.col("pause")].alias("probability")
    return Forecast(
        materialize(
            features.filter(is_holdout).select(*READING_KEY, "is_missing", probability),
            "scores",
        ),
        mean_squared_error(lambda row: rates[row.state][row.pause]),
        mean_squared_error(lambda row: baseline[row.state]),
    )


def _build_features(readings: DataFrame, slice_ms: int) -> DataFrame:
    """Return each reading's label, the previous reading's state, and the bucketed time gap between them."""
    event_time = F.col("event_time_ms")
    with_previous = add_nearest_values(
        slice_by_width(readings, "event_time_ms", slice_ms),
        GAUGE_KEY,
        "event_time_ms",
        before={"was_missing": is_missing(), "previous_ms": event_time},
    )
    state = F.when(F.col("was_missing"), _AFTER_MISSING).when(
        ~F.col("was_missing"), _AFTER_PRESENT
    )
    gap_bucket = sum(
        F.when(event_time - F.col("previous_ms") > limit, 1).otherwise(0)
        for limit in _GAP_THRESHOLDS_MS
    )
    features = {
        "is_missing": is_missing(),
        "state": state.otherwise(_FIRST_READING),
        "pause": gap_bucket,
    }
    return with_previous.withColumns(features).select(*READING_KEY, *features)
