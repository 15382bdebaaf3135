"""SparkSession creation and configuration."""

import sys
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark import cloudpickle
from pyspark.sql import SparkSession

# Duplicate keys in a JSON object resolve to the last value. Spark only supports this as a session setting.
REQUIRED_SETTINGS = {"spark.sql.variant.allowDuplicateKeys": "true"}
# Keeping two files open per task lets a load skip sorting its records by validation result.
_JOB_SETTINGS = {**REQUIRED_SETTINGS, "spark.sql.maxConcurrentOutputFileWriters": "3"}
DEFAULT_SETTINGS = {
    **_JOB_SETTINGS,
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if the downstream aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # One run generates more classes than the default cache size of 100, so repeated steps would recompile them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for these jobs. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName("gaugelake").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs rely on to an existing session."""
    for key, value in _JOB_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def validate_session(spark: SparkSession) -> None:
    """Raise ``RuntimeError`` if the session lacks a required setting, which would silently change results."""
    if any(
        spark.conf.get(key).lower() != value for key, value in REQUIRED_SETTINGS.items()
    ):
        raise RuntimeError(
            f"The session needs {REQUIRED_SETTINGS}; use gaugelake.session.prepare or build_session"
        )


def register_module_by_value(module_name: str) -> None:
    """Register a module to be pickled by value, so executors do not need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``settings``, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
