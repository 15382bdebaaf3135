"""Fetch pages from the feed service in parallel and log every call to a landing table."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from gaugelake.functions.numbers import floor_div
from gaugelake.operators import pages
from gaugelake.operators.pages import PAGE_KEY
from gaugelake.plans.rewrite import replace_rows
from gaugelake.sources.scratch import ScratchTable
from gaugelake.sources.service import FetchPolicy, PageReader, Transport
from gaugelake.sources.table import Table

log = logging.getLogger(__name__)

_REQUEST_COLUMNS = [
    "request_id",
    "feed_name",
    "dataset_id",
    "start_date",
    "end_date",
    "page_limit",
]

# Fetches pages and returns the call log. Input rows have the request columns, ``stretch`` and ``page_offset``.
PageSource = Callable[[DataFrame], DataFrame]


def read_landed_calls(landing: Table, requests: DataFrame) -> DataFrame:
    """Read landed calls within the ID range of ``requests``, so the scan can skip data from earlier runs."""
    min_id, max_id = requests.agg(F.min("request_id"), F.max("request_id")).first()
    return landing.read().where(F.col("request_id").between(min_id, max_id))


def fetch_requests(
    requests: DataFrame,
    transport: Transport,
    landing: Table,
    policy: FetchPolicy = FetchPolicy(),
) -> DataFrame:
    """Run ``fetch_in_batches`` over ``transport``, with ``policy.tasks`` tasks sharing the rate limit."""

    def call_service(pages_df: DataFrame) -> DataFrame:
        return (
            pages_df.groupBy(*_REQUEST_COLUMNS, "stretch")
            .agg(F.sort_array(F.collect_list("page_offset")).alias("offsets"))
            .repartition(policy.tasks, "request_id", "stretch")
            .sortWithinPartitions("request_id", "stretch")
            .drop("stretch")
            .mapInArrow(
                PageReader(transport, policy, to_arrow_schema(landing.schema)),
                landing.schema,
            )
        )

    return fetch_in_batches(requests, call_service, landing, policy)


def fetch_in_batches(
    requests: DataFrame, source: PageSource, landing: Table, policy: FetchPolicy
) -> DataFrame:
    """Fetch the pages missing from ``landing`` and return the landed calls.

    Each batch is committed separately, so an interruption loses at most one. The first batch fetches one page
    range (``stretch``) per request, and each later batch fetches several times as many in parallel. A range stops
    at a partial page, which limits calls past the last page without relying on the reported record count.
    Readable pages that have already landed are never refetched, so a rerun resumes the previous run.
    """
    requests = requests.where(F.col("page_limit") >= 1).select(*_REQUEST_COLUMNS)
    pending = ScratchTable(
        requests.withColumn("asked_through", F.lit(0).cast("long")), "unfinished"
    )
    headers = ScratchTable(
        pages.call_headers(read_landed_calls(landing, requests), policy.max_attempts),
        "headers",
    )
    for batch_no, batch_size in enumerate(policy.wave_sizes(), start=1):
        with pending as prev_pending, headers as prev_headers:
            pending_df = _get_pending_requests(
                prev_pending.rows, prev_headers.rows, batch_size
            )
            pending = ScratchTable(pending_df, "unfinished", requests=F.count("*"))
            if not pending.measures["requests"]:
                pending.discard()
                break
            new_headers_df = _fetch_and_land_batch(
                pending.rows, batch_size, prev_headers.rows, source, landing, policy
            )
            headers = _store_headers(
                prev_headers.rows.join(pending.rows, "request_id", "left_semi"),
                new_headers_df,
            )
        progress = (
            pending.measures["requests"],
            headers.measures["pages"],
            headers.measures["records"] or 0,
        )
        log.info(
            "Wave %d: %d requests landed %d pages with %d records", batch_no, *progress
        )
    return read_landed_calls(landing, requests)


def _get_pending_requests(
    requests: DataFrame, headers_df: DataFrame, batch_size: int
) -> DataFrame:
    """Return requests with pages left to fetch. One still missing a page attempted in this run is dropped as failed."""
    gaps_df = pages.failed_requests(pages.walk_pages(requests, headers_df))
    incomplete_df = requests.drop("resume_offset").join(gaps_df, "request_id")
    last_offset = F.col("resume_offset") + F.col("page_limit").cast("long") * (
        batch_size - 1
    )
    return incomplete_df.where("resume_offset > asked_through").withColumn(
        "asked_through", last_offset
    )


def _store_headers(existing_df: DataFrame, new_df: DataFrame) -> ScratchTable:
    combined_df = existing_df.drop("landed").unionByName(
        new_df.withColumn("landed", F.col("record_count")), True
    )
    return ScratchTable(
        combined_df, "headers", pages=F.count("landed"), records=F.sum("landed")
    )


def _fetch_and_land_batch(
    requests: DataFrame,
    batch_size: int,
    headers_df: DataFrame,
    source: PageSource,
    landing: Table,
    policy: FetchPolicy,
) -> DataFrame:
    """Fetch and land the next pages not in ``headers_df``, and return the headers of the readable ones.

    The new calls overwrite failed calls for the same pages from an earlier run.
    """
    page_index = F.col("step")
    base = landing.current()
    pages_df = (
        requests.withColumn(
            "step", F.explode(F.sequence(F.lit(0), F.lit(batch_size - 1).cast("long")))
        )
        .withColumn(
            "page_offset", F.col("resume_offset") + page_index * F.col("page_limit")
        )
        .join(headers_df, PAGE_KEY, "left_anti")
    )
    range_id = floor_div(page_index, policy.pages_per_stretch).alias("stretch")
    calls_df = source(pages_df.select(*_REQUEST_COLUMNS, range_id, "page_offset"))
    replace_rows(landing, calls_df, keys=pages_df.select(*PAGE_KEY))
    written_df = landing.read_added(landing.current(), base.identity)
    return pages.call_headers(written_df, policy.max_attempts).join(
        pages_df, PAGE_KEY, "left_semi"
    )


def land_from_log(requests: DataFrame, later_calls: DataFrame, landing: Table) -> None:
    """Backfill the missing pages of ``requests`` from the call log of a later fetch.

    Readable pages already in ``landing`` take precedence, and pages that pagination never reaches are skipped.
    """
    later_calls = pages.with_copy_ids(later_calls)
    with ScratchTable(
        pages.call_headers(read_landed_calls(landing, requests)), "headers"
    ) as headers:
        candidates_df = pages.call_headers(later_calls).join(
            headers.rows, PAGE_KEY, "left_anti"
        )
        pagination_df = pages.walk_pages(
            requests, candidates_df.unionByName(headers.rows, allowMissingColumns=True)
        )
        selected_keys_df = pagination_df.where(F.isnotnull("copy_id")).select(
            *pages.COPY_KEY
        )
        with ScratchTable(
            selected_keys_df, "taken-pages", pages=F.count("*")
        ) as selected:
            calls_df = pages.chosen_calls(
                later_calls, selected.rows, selected.measures["pages"]
            )
            replace_rows(
                landing,
                calls_df,
                keys=selected.rows.select(*PAGE_KEY),
                key_count=selected.measures["pages"],
            )
