"""Run the lake's jobs, or any query, from the command line."""

import argparse
import datetime
import importlib
import inspect
import logging
import os
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from gaugelake import queries, schemas
from gaugelake.functions.times import HOUR_MS
from gaugelake.operators import audits
from gaugelake.operators.bookmarks import next_ingestion_ts
from gaugelake.operators.records import normalize, normalize_leniently
from gaugelake.plans import end_to_end, layout, recovery
from gaugelake.plans.fetch import fetch_requests
from gaugelake.plans.ingest import FeedReport, import_rows
from gaugelake.plans.maintenance import clean, maintain
from gaugelake.plans.run_log import logged_stage, run_log
from gaugelake.plans.station_metrics import StationMetricsJob
from gaugelake.queries.common import DATASET
from gaugelake.session import build_session
from gaugelake.sources.lake import Lake, LakeSettings
from gaugelake.sources.literals import create_literal_df
from gaugelake.sources.service import FetchPolicy, HttpTransport

TOKEN_VARIABLE = "GAUGELAKE_FEED_TOKEN"
_NAME_SETTINGS = (
    "namespace",
    "raw_table",
    "metrics_table",
    "bookmark_table",
    "quarantine_table",
)


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public query functions in ``gaugelake.queries``, keyed by name."""
    names = [
        module.name
        for module in pkgutil.iter_modules(queries.__path__)
        if not module.name.startswith("common")
    ]
    modules = [importlib.import_module(f"{queries.__name__}.{name}") for name in names]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("gaugelake").setLevel(logging.INFO)
    return args.command(args) or 0


def _build_lake(args: argparse.Namespace) -> Lake:
    names = {name: getattr(args, name) for name in _NAME_SETTINGS}
    return Lake(build_session(), LakeSettings(args.lake, **names))


def _init(args: argparse.Namespace) -> None:
    end_to_end.run_init_stage(_build_lake(args))


def _prepare_feed(
    args: argparse.Namespace,
) -> tuple[Lake, DataFrame, end_to_end.FetchFn]:
    """Build the lake, a single-row request DataFrame and the fetch function from the CLI arguments."""
    if TOKEN_VARIABLE not in os.environ:
        raise SystemExit(f"Set {TOKEN_VARIABLE} to the feed service's token")
    lake = _build_lake(args)
    ingestion_ts = next_ingestion_ts(lake.raw.read(), lake.clock()).first()[0]
    params = (args.feed, args.dataset, args.start, args.end, args.page_limit)
    requests_df = create_literal_df(
        lake.spark,
        [(args.resume or ingestion_ts, *params, ingestion_ts)],
        schemas.FEED_REQUESTS,
    )
    transport = HttpTransport(args.url, os.environ[TOKEN_VARIABLE], args.timeout)
    landing_table = lake.table("feed_pages", schemas.FEED_PAGES)
    policy = FetchPolicy(args.calls_per_second)
    return (
        lake,
        requests_df,
        lambda df: fetch_requests(df, transport, landing_table, policy),
    )


def _feed_exit_code(report: FeedReport) -> int:
    print(f"Stored {report.load.stored} records and rejected {report.load.rejected}")
    if failed := report.failed_requests.first():
        print(
            f"The request failed. To fetch only the missing pages, repeat it with --resume {failed.request_id}"
        )
    return int(bool(failed))


def _ingest(args: argparse.Namespace) -> int:
    return _feed_exit_code(end_to_end.run_ingest_stage(*_prepare_feed(args)))


def _run(args: argparse.Namespace) -> int:
    return _feed_exit_code(end_to_end.run_pipeline(*_prepare_feed(args)).ingestion)


def _import(args: argparse.Namespace) -> None:
    lake = _build_lake(args)
    with logged_stage(lake, "import") as log_entry:
        rejected_table = lake.table("rejected_rows", schemas.REJECTED_ROWS)
        report = import_rows(
            lake.spark.read.parquet(args.rows), lake.raw, rejected_table
        )
        log_entry.update(rows_in=report.records, rows_out=report.stored)


def _replay(args: argparse.Namespace) -> None:
    lake = _build_lake(args)
    normalizer = normalize_leniently if args.lenient else normalize
    with logged_stage(lake, "replay") as log_entry:
        report = recovery.replay_quarantine(lake.raw, lake.quarantine, normalizer)
        log_entry.update(rows_in=report.moved + report.remaining, rows_out=report.moved)


def _lay_out(args: argparse.Namespace) -> None:
    lake = _build_lake(args)
    with logged_stage(lake, "layout"):
        layout.rewrite_with_layout(
            lake.raw.read(),
            lake.raw,
            layout.MONTH_LAYOUT if args.by == "month" else layout.by_station(),
        )


def _transform(args: argparse.Namespace) -> None:
    lake = _build_lake(args)
    if args.mode == "update":
        end_to_end.run_transform_stage(lake)
        return
    with logged_stage(lake, args.mode):
        job = StationMetricsJob(lake, lake.clock())
        {"catch-up": job.catch_up, "repair": job.repair, "rebuild": job.rebuild}[
            args.mode
        ]()


def _maintain(args: argparse.Namespace) -> int:
    def write_orphan_list(orphans_df: DataFrame) -> None:
        orphans_df.write.parquet(args.orphan_list, mode="append")

    lake = _build_lake(args)
    orphan_handler = write_orphan_list if args.orphan_list else None
    retention_ms = int(args.retention_hours * HOUR_MS)
    sort_keys = {
        lake.quarantine: "ingestion_ts",
        lake.metrics: "station_id",
        lake.bookmarks: "job_name",
    }
    sort_keys[run_log(lake)] = "entry_no"
    reports = [end_to_end.run_maintenance_stage(lake, retention_ms, orphan_handler)]
    reports += [
        maintain(table, retention_ms, order_by=key, dispose=orphan_handler)
        for table, key in sort_keys.items()
    ]
    maintained_paths = {table.folder.path for table in (lake.raw, *sort_keys)}
    remaining_tables = [
        table
        for table in lake.stored_tables().values()
        if table.folder.path not in maintained_paths
    ]
    reports += [
        clean(table, retention_ms, orphan_handler) for table in remaining_tables
    ]
    return int(any(report.failures for report in reports))


def _log(args: argparse.Namespace) -> None:
    run_log(_build_lake(args)).read().orderBy("entry_no", ascending=False).show(
        args.last, truncate=80
    )


def _audit(args: argparse.Namespace) -> int:
    lake = _build_lake(args)
    raw_audit = audits.ingestion_audit(lake.raw.read()).first()
    metrics_audit = audits.metrics_audit(lake.metrics.read()).first()
    for table, audit_row in (("raw", raw_audit), ("metrics", metrics_audit)):
        for name, value in audit_row.asDict().items():
            print(f"{table}.{name} = {value}")
    missing_counts = (
        raw_audit.missing_station,
        raw_audit.missing_datatype,
        raw_audit.missing_event_time,
        raw_audit.missing_ingestion_ts,
    )
    return int(
        any([*missing_counts, metrics_audit.out_of_bounds, metrics_audit.invalid_rows])
    )


def _list(_: argparse.Namespace) -> None:
    for name, function in get_named_queries().items():
        print(f"{name}: {function.__doc__}")


def _query(args: argparse.Namespace) -> None:
    result_df = get_named_queries()[args.name](build_session(), args.data_dir)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="gaugelake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, summary: str, requires_lake: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=handler)
        if requires_lake:
            subparser.add_argument(
                "--lake", required=True, help="the folder or URI of the lake"
            )
            for setting in _NAME_SETTINGS:
                subparser.add_argument(
                    f"--{setting.replace('_', '-')}",
                    default=getattr(LakeSettings, setting),
                )
        return subparser

    add_command("init", _init, "create the namespace and the tables where absent")

    ingest_parser = add_command(
        "ingest",
        _ingest,
        "fetch a date range, and append its valid records to the raw table",
    )
    run_parser = add_command(
        "run", _run, "initialize, ingest a date range, update the metrics, maintain"
    )
    for feed_parser in (ingest_parser, run_parser):
        feed_parser.add_argument(
            "--url",
            required=True,
            help=f"the feed service; its token is read from {TOKEN_VARIABLE}",
        )
        feed_parser.add_argument(
            "--start",
            required=True,
            type=datetime.date.fromisoformat,
            help="the first day, YYYY-MM-DD",
        )
        feed_parser.add_argument(
            "--end",
            required=True,
            type=datetime.date.fromisoformat,
            help="the last day, included",
        )
        feed_parser.add_argument("--dataset", default=DATASET)
        feed_parser.add_argument(
            "--feed", default="default", help="fills {feed} in the URL"
        )
        feed_parser.add_argument("--page-limit", type=int, default=1000)
        feed_parser.add_argument(
            "--timeout",
            type=float,
            default=HttpTransport.timeout_s,
            help="seconds per call",
        )
        feed_parser.add_argument(
            "--calls-per-second", type=float, default=FetchPolicy.calls_per_second
        )
        feed_parser.add_argument(
            "--resume",
            type=int,
            metavar="REQUEST_ID",
            help="reuse the pages that a failed run landed",
        )

    import_parser = add_command(
        "import",
        _import,
        "load rows that were normalized elsewhere, holding them to the strict schema",
    )
    import_parser.add_argument(
        "rows", help="a Parquet file or folder with the raw table's columns"
    )

    replay_parser = add_command(
        "replay",
        _replay,
        "judge the quarantined records again, and move those that pass",
    )
    replay_parser.add_argument(
        "--lenient",
        action="store_true",
        help='accept the value "trace" and flags given as an array',
    )

    layout_parser = add_command(
        "layout", _lay_out, "partition the raw table; later jobs keep the layout"
    )
    layout_parser.add_argument("--by", choices=["month", "station"], default="month")

    transform_parser = add_command(
        "transform", _transform, "bring the station metrics up to date"
    )
    transform_parser.add_argument(
        "--mode", choices=["update", "catch-up", "repair", "rebuild"], default="update"
    )

    maintain_parser = add_command(
        "maintain",
        _maintain,
        "expire versions, list orphan files and compact each table",
    )
    maintain_parser.add_argument("--retention-hours", type=float, default=24)
    maintain_parser.add_argument(
        "--orphan-list", help="a folder for the list of files that can be deleted"
    )

    log_parser = add_command(
        "log", _log, "show the latest stages with their outcomes, counts and times"
    )
    log_parser.add_argument("--last", type=int, default=20)

    add_command(
        "audit", _audit, "print the sanity checks; exit with 1 if one finds a fault"
    )
    add_command("list", _list, "name and describe every query", requires_lake=False)

    query_parser = add_command(
        "query",
        _query,
        "run a query over a folder of Parquet tables",
        requires_lake=False,
    )
    query_parser.add_argument("name", choices=get_named_queries(), metavar="NAME")
    query_parser.add_argument("data_dir")
    query_parser.add_argument(
        "--output",
        help="a new folder for the whole result; otherwise its first rows are shown",
    )
    return parser
