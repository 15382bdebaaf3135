"""Small synthetic test dataset with many ties, boundary values, nulls and duplicates."""

import datetime
import json
import random

import pyarrow.parquet as pq

from gaugelake import schemas
from gaugelake.functions.times import DAY_MS, HOUR_MS
from tests.building import MISSING, make_arrow_table, page_body

JANUARY_30 = 1264809600000
BOOKMARK = 1269000000000
CUTOFF = 1270339200000
STATIONS = [
    "A",
    "A",
    "A",
    "a",
    "A ",
    "",
    "O'Hare",
    "雨",
    "\uff5e",
    "\U0001f327",
    "RGN:0000001",
]
DATATYPES = ["RAIN15", "RAIN15", "WEIGH15", "WEIGH15", ""]
VALUES = [0, 0, 1, 2, 7, 40, 99998, MISSING, MISSING, MISSING, 100000, -3, 2**63 - 1]
EVENT_TIMES = [JANUARY_30 + hours * HOUR_MS for hours in range(60)] + [
    -1500,
    -1,
    0,
    JANUARY_30 - 1,
    JANUARY_30 + 9 * DAY_MS,
]
INGESTION_TIMESTAMPS = [-5, 0, JANUARY_30 + DAY_MS, 1268611200000, BOOKMARK] + [
    BOOKMARK + n * DAY_MS // 2 for n in range(-20, 20)
]


def write_tables(data_dir, tables):
    for name, schema in schemas.BY_TABLE_NAME.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def make_edge_case_tables(seed=7):
    rng = random.Random(seed)
    return {
        "precipitation_raw": _make_raw_rows(rng),
        "station_missing_metrics": [
            ("A", 10, 2, 20.0, 1),
            ("a", None, None, None, None),
            ("", 3, 5, 166.7, 1),
            ("雨", 0, 0, float("nan"), 1),
            ("gone", 4, 4, 100.0, 1),
            ("\uff5e", 1, 0, -1.0, 1),
            ("\U0001f327", 1, 0, -1.0, 1),
        ],
        "job_watermarks": [
            ("station_missing_metrics", BOOKMARK, 1),
            ("station_missing_metrics", BOOKMARK - 1, 9),
            ("daily_totals", BOOKMARK + 8 * DAY_MS, None),
            ("unset", None, 3),
            ("negative", -7, 3),
            ("ahead", 2 * BOOKMARK, 3),
            (None, 5, 5),
        ],
        "source_records": [
            (
                n,
                rng.choice(["PRECIP_15", "PRECIP_15", "precip_15"]),
                rng.choice(INGESTION_TIMESTAMPS[2:]),
                _make_payload(rng),
            )
            for n in range(400)
        ],
        **_make_feed_tables(rng),
        **_make_storage_tables(rng),
        "feed_refetch": _make_feed_tables(rng)["feed_pages"],
    }


def _record(rng):
    event_time = datetime.datetime(1970, 1, 1) + datetime.timedelta(
        milliseconds=rng.choice(EVENT_TIMES)
    )
    record = {
        "station": rng.choice(STATIONS),
        "datatype": rng.choice(DATATYPES),
        "value": rng.choice([*VALUES, "99999", 12.0, True]),
        "date": event_time.isoformat() + rng.choice(["", "", "Z", "+02:00"]),
        "attributes": rng.choice([",,U1", " a ,\u2003b", "", None]),
    }
    if rng.random() < 0.2:
        record[rng.choice([*record, "extra"])] = rng.choice(
            [None, 12.5, "junk", [1], {"station": "B"}, 0, False]
        )
    return (
        record
        if rng.random() < 0.95
        else rng.choice([None, 17, "no data", [record], json.dumps(record)])
    )


def _make_payload(rng):
    payload = json.dumps(
        _record(rng),
        ensure_ascii=rng.random() < 0.5,
        indent=rng.choice([None, None, 1]),
    )
    return rng.choices([payload, payload[:-3], payload + "}", None], [20, 1, 1, 1])[0]


def _make_raw_rows(rng):
    flags = [[], ["U1"], ["U1", "U1", "gap"], [None, "", "u1"]]
    columns = [
        STATIONS,
        DATATYPES,
        VALUES,
        EVENT_TIMES,
        flags,
        [_make_payload(rng) for _ in range(30)],
        INGESTION_TIMESTAMPS,
    ]
    rows = [
        tuple(rng.choice(column) if rng.random() < 0.96 else None for column in columns)
        for _ in range(1500)
    ]
    # Chain stations by giving each pair one identical day. The link with only seven readings breaks the chain.
    for day in range(6):
        for station in (f"copy-{day * 5 % 7}", f"copy-{(day + 1) * 5 % 7}"):
            event_times = [
                JANUARY_30 + day * DAY_MS + hour * HOUR_MS
                for hour in range(7 if day == 4 else 8)
            ]
            rows += [
                (station, "RAIN15", 5, event_time, [], None, BOOKMARK)
                for event_time in event_times
            ]
    # Co-located gauges: the minimum number of pairs needed for a fit, one pair too few, and an all-zero second gauge.
    for station, num_pairs, factor in [
        ("paired", 10, 2),
        ("too few", 9, 2),
        ("dry", 12, 0),
    ]:
        for n, rain in enumerate([*range(num_pairs), MISSING]):
            rows += [
                (station, "RAIN15", rain, n, [], None, 1),
                (station, "WEIGH15", factor * n, n, [], None, 1),
            ]
    return rows + rows[::9]


def _make_feed_tables(rng):
    requests, calls = [], []
    for request_id in range(60):
        limit = rng.choice([1, 2, 3, 3, 3, 0, -1])
        start = datetime.date(2009, 12, 20)
        start += datetime.timedelta(rng.randrange(110))
        end = start + datetime.timedelta(rng.randrange(-2, 40))
        requests.append(
            (
                request_id,
                f"net-{request_id % 4}",
                "PRECIP_15",
                start,
                end,
                limit,
                rng.choice(INGESTION_TIMESTAMPS),
            )
        )
        step, full_pages = max(limit, 1), rng.randrange(4)
        for page, offset in enumerate(
            [1 + n * step for n in range(full_pages + 2)] + [0, 1 - 2 * step, 2**63 - 1]
        ):
            for attempt in rng.sample(range(7), rng.choice([0, 2, 3, 3, 4, 4, 5, 5])):
                size = (
                    rng.randrange(step)
                    if page == full_pages
                    else step + (rng.random() < 0.1)
                )
                body = page_body(
                    [_record(rng) for _ in range(size)],
                    rng.choice([7, 7, 6, 0, -2, "7", 7.0, None]),
                )
                body = rng.choices(
                    [body, body[:-2], body + "x", '{"results": 3}', "[]", None],
                    [30, 1, 1, 1, 1, 1],
                )[0]
                status = rng.choices([200, 429, 500, None], [12, 1, 1, 1])[0]
                elapsed = rng.choice([None, rng.randrange(200_000)])
                calls.append(
                    (
                        request_id,
                        offset,
                        attempt,
                        status,
                        rng.choice(EVENT_TIMES),
                        elapsed,
                        body,
                    )
                )
    # Leave one request without calls and some calls without a matching request.
    requests[0] = (-1, *requests[0][1:])
    return {"feed_requests": requests, "feed_pages": calls + calls[::7]}


def _make_storage_tables(rng):
    versions, files = [], []
    for table in ["t", "T", "t2", "loop", "single"]:
        version_numbers = sorted(
            rng.sample(range(0, 12_000, 100), 1 if table == "single" else 40)
        )
        snapshot_ids = [len(versions) + n for n in range(len(version_numbers))]
        for n, version_no in enumerate(version_numbers):
            first_parent_id = {"loop": snapshot_ids[-1], "T": 3, "t2": 9999}.get(table)
            parent_id = (
                snapshot_ids[max(n - rng.choice([1, 1, 1, 3]), 0)]
                if n
                else first_parent_id
            )
            committed_ms = CUTOFF + rng.choice([-DAY_MS] * 6 + [-1, 0, 1])
            versions.append(
                (
                    snapshot_ids[n],
                    parent_id,
                    table,
                    version_no,
                    committed_ms,
                    "append",
                    f"lake/{table}/meta/{version_no}",
                )
            )
    for n in range(300):
        table = rng.choice(["t", "t", "T", "t2", "loop", "unknown"])
        added_version = rng.randrange(0, 12_500, 50)
        removed_version = rng.choice(
            [None, added_version + rng.choice([-50, 0, 100, 1000])]
        )
        size, timestamp = rng.choice([0, 5, 2**25, 2**26 - 1, 2**26]), rng.choice(
            [None, 1, 1, 2]
        )
        files.append(
            (
                f"lake/{table}/data/{n}",
                table,
                added_version,
                removed_version,
                n,
                size,
                timestamp,
                timestamp,
            )
        )
    cutoff = datetime.datetime(2010, 4, 4)
    modified_times = [
        cutoff - datetime.timedelta(microseconds=1),
        cutoff - datetime.timedelta(9),
        cutoff,
    ]
    tracked_files = [(row[0], row[5]) for row in files] + [
        (row[6], 1) for row in versions
    ]
    listing = [
        (path, rng.choice(modified_times), size - (rng.random() < 0.1))
        for path, size in tracked_files
        if rng.random() < 0.9
    ]
    untracked_paths = [
        "lake/t/_temporary/0",
        "lake/t",
        "lake/t/",
        "lake//x",
        "lake/t22/x",
        "LAKE/t/x",
        "other/lake/t/x",
    ]
    listing += [(path, modified_times[1], 0) for path in untracked_paths]
    return {"table_versions": versions, "data_files": files, "storage_listing": listing}
