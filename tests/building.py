"""Test data builders and fault injection helpers."""

import json
from contextlib import contextmanager
from unittest import mock

import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from gaugelake import schemas

MISSING = 99999


def make_arrow_table(rows, schema):
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )


def make_df(spark, rows, schema):
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_raw_row(
    station_id="A",
    value=0,
    ingestion_ts=100,
    time=0,
    datatype="RAIN15",
    flags=(),
    source_record="{}",
):
    return (
        station_id,
        datatype,
        value,
        time,
        None if flags is None else list(flags),
        source_record,
        ingestion_ts,
    )


def make_raw_df(spark, *rows):
    """Build a raw DataFrame from tuples of ``make_raw_row`` arguments."""
    return make_df(spark, [make_raw_row(*row) for row in rows], schemas.RAW)


def record(**overrides):
    return {
        "station": "A",
        "datatype": "RAIN15",
        "value": 1,
        "date": "1970-01-01",
        **overrides,
    }


def landed(spark, *timestamped_records):
    """Build a source records DataFrame from (timestamp, record) pairs, assigning sequential IDs."""
    rows = [
        (record_id, "PRECIP_15", ts, json.dumps(payload))
        for record_id, (ts, payload) in enumerate(timestamped_records)
    ]
    return make_df(spark, rows, schemas.SOURCE_RECORDS)


def page_body(results, count=None):
    return json.dumps({"metadata": {"resultset": {"count": count}}, "results": results})


class Stopped(Exception):
    """A simulated process crash."""


@contextmanager
def stopped_at(target, method_name, after_calls=0, raising=Stopped):
    """Patch a method to crash after ``after_calls`` successful calls, and assert that the block raises ``raising``."""
    side_effects = [mock.DEFAULT] * after_calls + [Stopped]
    with mock.patch.object(
        target,
        method_name,
        wraps=getattr(target, method_name),
        side_effect=side_effects,
    ):
        with pytest.raises(raising):
            yield
