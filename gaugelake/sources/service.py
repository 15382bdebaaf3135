"""Client for calling the paginated feed service from Spark tasks."""

import datetime
import http.client
import itertools
import json
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

import pyarrow as pa

from gaugelake.operators.pages import HTTP_OK, MAX_ATTEMPTS
from gaugelake.session import register_module_by_value

register_module_by_value(__name__)


class PageCall(NamedTuple):
    """Parameters for a single attempt to fetch one page of a feed request."""

    request_id: int
    feed_name: str
    dataset_id: str
    start_date: datetime.date
    end_date: datetime.date
    page_limit: int
    page_offset: int
    attempt: int


# Returns the HTTP status and body for a call, or (None, None) if no response was received.
Transport = Callable[[PageCall], tuple[int | None, str | None]]


@dataclass(frozen=True)
class HttpTransport:
    """HTTP transport for the live service. Any ``{feed}`` in ``url`` is replaced with the request's feed name."""

    url: str
    token: str = field(repr=False)
    timeout_s: float = 30

    def __call__(self, call: PageCall) -> tuple[int | None, str | None]:
        # The query parameters that the service expects.
        query_params = {
            "datasetid": call.dataset_id,
            "startdate": call.start_date,
            "enddate": call.end_date,
            "limit": call.page_limit,
            "offset": call.page_offset,
        }
        endpoint = self.url.replace(
            "{feed}", urllib.parse.quote(call.feed_name, safe="")
        )
        request = urllib.request.Request(
            f"{endpoint}?{urllib.parse.urlencode(query_params)}"
        )
        request.add_unredirected_header("token", self.token)
        try:
            with urllib.request.urlopen(request, timeout=self.timeout_s) as response:
                return response.status, response.read().decode(errors="replace")
        except urllib.error.HTTPError as http_error:
            return http_error.code, None
        except (OSError, http.client.HTTPException):
            return None, None


@dataclass(frozen=True)
class FetchPolicy:
    """Rate limit, batching and retry settings. ``calls_per_second`` is shared by all ``tasks``."""

    calls_per_second: float = 5
    tasks: int = 4
    pages_per_stretch: int = 20
    most_stretches_per_wave: int = 64
    max_attempts: int = MAX_ATTEMPTS
    first_wait_s: float = 1
    longest_wait_s: float = 10

    def wave_sizes(self) -> Iterator[int]:
        """Yield the maximum pages per request for each fetch round: one page range, then quadrupling up to the cap."""
        num_ranges = 1
        while True:
            yield num_ranges * self.pages_per_stretch
            num_ranges = min(4 * num_ranges, self.most_stretches_per_wave)

    def wait_before(self, attempt: int) -> float:
        """Return the exponential backoff in seconds, capped at ``longest_wait_s``, or 0 for the first attempt."""
        return (
            min(self.first_wait_s * 2 ** (attempt - 2), self.longest_wait_s)
            if attempt > 1
            else 0
        )


@dataclass
class PageReader:
    """Fetches page ranges within one task's share of the rate limit, and logs every call."""

    transport: Transport
    policy: FetchPolicy
    log_schema: pa.Schema
    _next_call_at: float = 0

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Fetch each request row's ``offsets`` for ``mapInArrow``. A partial or failed page ends that range."""
        for request in itertools.chain.from_iterable(
            batch.to_pylist() for batch in batches
        ):
            for offset in request.pop("offsets"):
                call_log, record_count = self._read_page(request, offset)
                yield pa.RecordBatch.from_pylist(call_log, self.log_schema)
                if record_count is None or record_count < request["page_limit"]:
                    break

    def _read_page(self, request: dict, offset: int) -> tuple[list[dict], int | None]:
        """Fetch a page with retries. Return the call log and record count (None if every attempt failed)."""
        call_log = []
        for attempt in range(1, self.policy.max_attempts + 1):
            time.sleep(
                max(
                    self.policy.wait_before(attempt),
                    self._next_call_at - time.monotonic(),
                    0,
                )
            )
            call = PageCall(**request, page_offset=offset, attempt=attempt)
            sent_ms = _now_ms()
            start_time = time.monotonic()
            self._next_call_at = (
                start_time + self.policy.tasks / self.policy.calls_per_second
            )
            status, body = self.transport(call)
            timing = {
                "sent_ms": sent_ms,
                "elapsed_ms": round((time.monotonic() - start_time) * 1000),
            }
            call_log.append(
                {**call._asdict(), **timing, "status": status, "body": body}
            )
            if status == HTTP_OK and (record_count := _count_records(body)) is not None:
                return call_log, record_count
        return call_log, None


def _now_ms() -> int:
    return time.time_ns() // 1_000_000


def _count_records(body: str | None) -> int | None:
    """Count a page's results, or return None if it is not a JSON object. ``int`` rejects NaN, as Spark does."""
    try:
        page = json.loads(body or "", parse_constant=int)
    except (ValueError, RecursionError):
        return None
    if not isinstance(page, dict):
        return None
    return len(page["results"]) if isinstance(page.get("results"), list) else 0
