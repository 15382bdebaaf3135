"""Tests for paginating logged feed pages and fetching them from a service."""

import datetime
import io
import json
import math
import urllib.error
from dataclasses import dataclass, field
from unittest import mock

import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from gaugelake import schemas
from gaugelake.plans.fetch import fetch_requests
from gaugelake.session import register_module_by_value
from gaugelake.sources.service import FetchPolicy, HttpTransport, PageCall, PageReader
from tests.building import make_df, page_body

register_module_by_value(__name__)
register_module_by_value(page_body.__module__)

DAY = datetime.date(2010, 1, 1)
NO_WAIT_POLICY = FetchPolicy(
    calls_per_second=math.inf, tasks=3, pages_per_stretch=2, first_wait_s=0
)


def make_requests_df(spark, *request_ids, limit=2):
    return make_df(
        spark,
        [(n, "net", "PRECIP_15", DAY, DAY, limit, 100) for n in request_ids],
        schemas.FEED_REQUESTS,
    )


def make_calls_df(spark, *calls):
    rows = [
        (request_id, offset, attempt, 200, 0, 0, body)
        for request_id, offset, attempt, body in calls
    ]
    return make_df(spark, rows, schemas.FEED_PAGES)


@dataclass
class CountingService:
    """Fake service that returns records 1 to n for request n and reports a total count of ``n * count_factor``."""

    count_factor: float | None = 1
    failures: dict = field(default_factory=dict)

    def __call__(self, call):
        if call.attempt <= self.failures.get(call.page_offset, 0):
            return [(None, None), (429, None), (200, '{"results": [')][call.attempt % 3]
        records = list(range(1, call.request_id + 1))[call.page_offset - 1 :][
            : call.page_limit
        ]
        return 200, page_body(
            records, self.count_factor and int(call.request_id * self.count_factor)
        )


def count_calls_per_page(calls_df):
    return calls_df.where("page_offset <= 11").groupBy("page_offset").count()


def test_inflated_total_count_causes_no_extra_calls(spark, new_table):
    calls_df = fetch_requests(
        make_requests_df(spark, 3),
        CountingService(1e6 / 3),
        new_table(schemas.FEED_PAGES),
        NO_WAIT_POLICY,
    )
    assert calls_df.count() == 2


def get_sleep_durations(policy, service, offsets):
    request = dict(zip(PageCall._fields, (9, "net", "PRECIP_15", DAY, DAY, 2)))
    batch = pa.RecordBatch.from_pylist([{**request, "offsets": offsets}])
    with mock.patch("time.sleep") as sleep, mock.patch(
        "time.monotonic", return_value=50.0
    ):
        list(
            PageReader(service, policy, to_arrow_schema(schemas.FEED_PAGES))(
                iter([batch])
            )
        )
    return [call.args[0] for call in sleep.call_args_list]


def test_retries_use_capped_exponential_backoff():
    policy = FetchPolicy(calls_per_second=math.inf, max_attempts=6)
    assert get_sleep_durations(policy, CountingService(failures={1: 9}), [1, 3]) == [
        0,
        1,
        2,
        4,
        8,
        10,
    ]


def test_rate_limit_is_split_across_tasks():
    assert get_sleep_durations(
        FetchPolicy(calls_per_second=2, tasks=4), CountingService(), [1, 3, 5]
    ) == [0, 2, 2]


# Dummy URL and token; no connection is opened.
TRANSPORT = HttpTransport("https://feed.invalid/{feed}/data", token="not-a-real-token")
CALL = PageCall(
    1, "north/1", "PRECIP_15", DAY, datetime.date(2010, 1, 31), 1000, 2001, 1
)


def test_transport_sets_query_params_token_and_timeout():
    response = io.BytesIO('{"results": ["雨"]}'.encode())
    response.status = 200
    with mock.patch("urllib.request.urlopen", return_value=response) as urlopen:
        assert TRANSPORT(CALL) == (200, '{"results": ["雨"]}')
    request = urlopen.call_args.args[0]
    assert request.full_url == (
        "https://feed.invalid/north%2F1/data"
        "?datasetid=PRECIP_15&startdate=2010-01-01&enddate=2010-01-31&limit=1000&offset=2001"
    )
    assert request.get_header("Token") == "not-a-real-token"
    assert urlopen.call_args.kwargs == {"timeout": 30}
    assert "not-a-real-token" not in repr(TRANSPORT)


@pytest.mark.parametrize(
    "error, status",
    [
        (urllib.error.HTTPError("", 429, "", {}, None), 429),
        (TimeoutError(), None),
        (urllib.error.URLError(""), None),
    ],
)
def test_failed_call_returns_status_instead_of_raising(error, status):
    with mock.patch("urllib.request.urlopen", side_effect=error):
        assert TRANSPORT(CALL) == (status, None)
