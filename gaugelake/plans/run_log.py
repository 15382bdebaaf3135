"""Persistent log of the pipeline stages run on a lake."""

import logging
import time
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql.types import BooleanType

from gaugelake.schemas import LONG, STRING, build_schema
from gaugelake.sources.lake import Lake
from gaugelake.sources.literals import create_literal_df
from gaugelake.sources.table import Table

log = logging.getLogger(__name__)

RUN_LOG = build_schema(
    entry_no=LONG,
    stage=STRING,
    started_ts=LONG,
    succeeded=BooleanType(),
    rows_in=LONG,
    rows_out=LONG,
    pages_read=LONG,
    failed_requests=LONG,
    elapsed_ms=LONG,
    error=STRING,
)


def run_log(lake: Lake) -> Table:
    """Return the lake's run log, an append-only table with increasing entry numbers."""
    return lake.table("run_log", RUN_LOG)


@contextmanager
def logged_stage(lake: Lake, stage: str) -> Iterator[dict]:
    """Yield a log entry for the stage to fill with its counts, and write it on exit even if the stage raises."""
    entry = {"stage": stage, "started_ts": lake.clock(), "succeeded": True}
    start_time = time.monotonic()
    log.info("Starting the stage %s", stage)
    try:
        yield entry
    except BaseException as error:
        entry.update(succeeded=False, error=f"{type(error).__name__}: {error}")
        raise
    finally:
        table = run_log(lake)
        entry.update(
            elapsed_ms=round(1000 * (time.monotonic() - start_time)),
            entry_no=table.current().version_no + 1,
        )
        log.info(
            "Ended: %s", ", ".join(f"{name}={value}" for name, value in entry.items())
        )
        table.append(
            create_literal_df(
                lake.spark, [[entry.get(name) for name in RUN_LOG.names]], RUN_LOG
            )
        )
