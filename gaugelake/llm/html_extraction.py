"""Main text extraction from web pages, using wrappers induced from all pages of each host.

Each task pre-aggregates its pages into one wrapper per host. Only these small trees are shuffled, and they
are merged by tree aggregation with bounded fan-in, so no task has to collect all of a host's pages.
"""

from collections.abc import Iterator
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugelake.functions.numbers import floor_div
from gaugelake.llm import dom, wrappers
from gaugelake.llm.corpus import (
    Columns,
    limit_batch_bytes,
    broadcast_if_small,
    map_batches,
    text_or_empty,
)
from gaugelake.llm.wrappers import Slot
from gaugelake.sources.scratch import ScratchTable

FAN_IN = 256

_MAX_BUFFERED_HOSTS = 1_000
_WRAPPER_SCHEMA = "host string, part long, pages long, wrapper string"


def induce_wrappers(pages: DataFrame, fan_in: int = FAN_IN) -> DataFrame:
    """Return one row per ``host`` in ``url``, with its page count (``pages``) and its ``wrapper`` as JSON."""
    valid_pages = pages.select(_extract_host(), "html").filter(
        F.col("host").isNotNull() & (F.col("html") != "")
    )
    level = map_batches(
        valid_pages.withColumn("part", F.spark_partition_id()),
        _build_partial_wrappers,
        _WRAPPER_SCHEMA,
    )
    num_partitions = max(valid_pages.rdd.getNumPartitions(), 2)
    while num_partitions > 1:
        num_partitions = -(-num_partitions // fan_in)
        grouped = level.groupBy(
            "host", (floor_div("part", fan_in) % num_partitions).alias("part")
        )
        wrapper_lists = grouped.agg(
            F.sort_array(F.collect_list("wrapper")).alias("wrappers")
        )
        level = map_batches(
            wrapper_lists,
            partial(_merge_wrappers, is_last=num_partitions == 1),
            _WRAPPER_SCHEMA,
        )
    return level.drop("part")


def extract_main_text(
    pages: DataFrame, host_wrappers: DataFrame | None = None
) -> DataFrame:
    """Extract the main text from each page's full ``html``, returning ``page_id``, ``url``, ``text`` and ``n_chars``.

    Template text (constant across a host) is removed, as is content marked up as a menu, header, footer, ad,
    form or comment. Among the variable slots, the region with the most non-link text is selected as the article
    and its blocks are joined by single spaces. Pass ``host_wrappers`` from an earlier crawl to skip induction.

    Every input row produces an output row, including duplicates and rows with a null id. Null HTML yields empty
    text. Pages with no host, or from a host with fewer than three pages, are extracted using only their own markup.
    """
    all_wrappers = induce_wrappers(pages) if host_wrappers is None else host_wrappers
    eligible_wrappers = all_wrappers.filter(
        F.col("pages") >= wrappers.MIN_PAGES
    ).select("host", "wrapper")
    scratch = ScratchTable(
        eligible_wrappers,
        "wrappers",
        size=F.sum(F.octet_length("wrapper") + F.octet_length("host")),
    )
    keyed_pages = pages.select(
        F.col("page_id").cast("long"), "url", _extract_host(), text_or_empty("html")
    )
    # If the wrapper table is too large to broadcast, adaptive query execution handles join skew from hot hosts.
    joined = keyed_pages.join(
        broadcast_if_small(scratch.rows, scratch.measures["size"]), "host", "left"
    ).drop("host")
    extracted = map_batches(
        joined, _extract_text_batches, "page_id long, url string, text string"
    )
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def _extract_host() -> Column:
    host = F.regexp_extract(
        "url", r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]+)", 1
    )
    return F.nullif(F.lower(host), F.lit("")).alias("host")


def _build_partial_wrappers(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    buffer: dict[tuple[str, int], Slot] = {}

    def flush() -> Columns:
        (hosts, partition_ids), partials = zip(*buffer), list(buffer.values())
        buffer.clear()
        return (
            hosts,
            partition_ids,
            [wrapper.pages for wrapper in partials],
            [wrapper.to_json() for wrapper in partials],
        )

    for batch in limit_batch_bytes(batches, "html"):
        for host, html, partition_id in zip(
            *(column.to_pylist() for column in batch.columns)
        ):
            page_wrapper = wrappers.build_page_wrapper(dom.parse(html))
            existing = buffer.get((host, partition_id))
            buffer[host, partition_id] = (
                wrappers.merge(existing, page_wrapper) if existing else page_wrapper
            )
        if len(buffer) > _MAX_BUFFERED_HOSTS:
            yield flush()
    if buffer:
        yield flush()


def _merge_wrappers(
    batches: Iterator[pa.RecordBatch], is_last: bool
) -> Iterator[Columns]:
    for batch in batches:
        merged = (
            reduce(wrappers.merge, map(Slot.from_json, partials.as_py()))
            for partials in batch["wrappers"]
        )
        merged = map(wrappers.without_strays, merged) if is_last else merged
        yield batch["host"], batch["part"], *zip(
            *((wrapper.pages, wrapper.to_json()) for wrapper in merged)
        )


def _extract_text_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in limit_batch_bytes(batches, "html"):
        serialized = batch["wrapper"].to_pylist()
        parsed = {
            wrapper_json: wrapper_json and Slot.from_json(wrapper_json)
            for wrapper_json in set(serialized)
        }
        pages = zip(batch["html"].to_pylist(), serialized)
        yield batch["page_id"], batch["url"], [
            wrappers.get_main_text(dom.parse(html), parsed[key]) for html, key in pages
        ]
