import datetime
import json
import random
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from gaugelake import schemas
from gaugelake.operators.records import (
    RULES,
    normalize_and_validate,
    normalize,
    profile_schema_drift,
)
from gaugelake.session import REQUIRED_SETTINGS, prepare, session_settings
from tests.building import make_df, record
from tests.comparing import assert_rows_equal


def make_source_records_df(spark, payloads):
    return make_df(
        spark,
        [(n, "D", 1, payload) for n, payload in enumerate(payloads)],
        schemas.SOURCE_RECORDS,
    )


def parse_field_variants(spark, key, column, json_literals):
    """Map each JSON literal for `key` to its normalized value in `column`."""
    normalized_df = normalize(
        make_source_records_df(
            spark, [f'{{"{key}": {text}}}' for text in json_literals]
        )
    ).orderBy("record_id")
    return dict(zip(json_literals, (row[column] for row in normalized_df.collect())))


def test_values_must_be_64_bit_integers(spark):
    valid_values = {
        "12": 12,
        "-0": 0,
        "12.0": 12,
        "1200.00": 1200,
        "1e2": 100,
        "1.5E1": 15,
        '"12"': 12,
        '"+007"': 7,
        "true": 1,
        "false": 0,
        "9223372036854775807": 2**63 - 1,
        "-9223372036854775808": -(2**63),
        "9007199254740993.0": 2**53 + 1,
        "9007199254740993e0": 2**53 + 1,
        "9.223372036854775807e18": 2**63 - 1,
        "-9.223372036854775808E+18": -(2**63),
        "1200e-2": 12,
        "0.0012e4": 12,
        "-0.0e99999999999": 0,
        "7." + "0" * 50: 7,
        '1e-1, "note": "\\", 5e0", "more": {"value": 3e0}, "value": 2e0': 2,
    }
    invalid_numbers = [
        "12.5",
        "1e-2",
        "0.0000001",
        "1e19",
        "1e400",
        "9223372036854775808",
        "9.223372036854775808e18",
    ]
    invalid_numbers += [
        "-9.223372036854775809e18",
        "1e-400",
        "99999.0000000000001e0",
        "1e99999999999",
        f"7.{'0' * 50}1",
    ]
    invalid_non_numbers = [
        '"12.0"',
        '" 12"',
        '"12\\n"',
        '"true"',
        '""',
        '"١٢"',
        '"9223372036854775808"',
        "null",
        "[3]",
        "{}",
    ]
    expected = {**valid_values, **dict.fromkeys(invalid_numbers + invalid_non_numbers)}
    assert parse_field_variants(spark, "value", "value", list(expected)) == expected


def test_ids_must_be_json_strings(spark):
    expected = {
        '"17"': "17",
        '""': "",
        '" "': " ",
        '"\\u96e8\\""': '雨"',
        '"{}"': "{}",
        "17": None,
        "true": None,
    }
    assert (
        parse_field_variants(spark, "station", "station_id", list(expected)) == expected
    )


def test_falsy_attributes_normalize_to_empty_array(spark):
    falsy_cases = {
        text: []
        for text in ["null", "false", "0", "0.0", "0e0", "-0", "[]", "{ }", '""']
    }
    expected = {
        **falsy_cases,
        '"0"': ["0"],
        '"false"': ["false"],
        '"[]"': ["[]"],
        "true": None,
        "1": None,
        '["a"]': None,
    }
    assert (
        parse_field_variants(spark, "attributes", "attributes", list(expected))
        == expected
    )


def test_errors_list_failed_rules_in_order(spark):
    # Synthetic malformed records.
    valid_json = json.dumps(record())
    non_objects = [
        None,
        "",
        "null",
        f"[{valid_json}]",
        valid_json[:-1],
        valid_json + "x",
        valid_json + "]",
        f"{valid_json},{valid_json}",
        "{'value': 1}",
    ]
    non_objects += [f'{valid_json},"marker"', f'{valid_json},"marker"]']
    expected = {
        valid_json: [],
        f" \n{valid_json}\t": [],
        "{}": ["station", "datatype", "value", "date"],
        json.dumps(record(station="", date="junk", attributes=1)): [
            "station",
            "date",
            "attributes",
        ],
        json.dumps(record(station=" ", value=-5, extra={"value": "x"})): [],
        valid_json.replace("station", "Station"): ["station"],
        valid_json[:-1] + ', "value": null}': ["value"],
        '{"value": null, ' + valid_json[1:]: [],
        **{
            payload: ["record"]
            for payload in [
                *non_objects,
                valid_json[:-1] + ",}",
                valid_json.replace("1,", "NaN,"),
            ]
        },
    }
    validated_rows = normalize_and_validate(
        make_source_records_df(spark, expected)
    ).collect()
    assert {row.payload: row.errors for row in validated_rows} == expected
    assert all(row.is_valid == (not row.errors) for row in validated_rows)
    assert all(
        row.source_record == (None if row.errors == ["record"] else row.payload)
        for row in validated_rows
    )


def test_supports_custom_normalizer_and_rules(spark):
    def normalize_with_uppercase_ids(records_df):
        return normalize(records_df).withColumn("station_id", F.upper("station_id"))

    records_df = make_source_records_df(
        spark, [json.dumps(record(station="x", value=value)) for value in (-1, 1)]
    )
    validated_df = normalize_and_validate(
        records_df, normalize_with_uppercase_ids, {**RULES, "sign": F.col("value") >= 0}
    )
    assert_rows_equal(
        validated_df.select("station_id", "errors"), [("X", ["sign"]), ("X", [])]
    )


def test_normalize_rejects_session_without_required_json_setting(spark):
    with session_settings(spark, dict.fromkeys(REQUIRED_SETTINGS, "false")):
        with pytest.raises(RuntimeError, match="prepare"):
            normalize(make_source_records_df(spark, []))
        assert normalize(make_source_records_df(prepare(spark), [])).isEmpty()


def test_schema_drift_counts_last_occurrence_of_duplicate_key(spark):
    payloads = [
        '{"a": 1, "\\u0061": "x", "value": {"b": 1, "b": 2}}',
        '{"a": "y", "A": null, "": [1e3]}',
        '{"a": 1} x',
    ]
    expected = [
        ("a", "string", 2),
        ("value", "object", 1),
        ("A", "null", 1),
        ("", "array", 1),
    ]
    assert_rows_equal(
        profile_schema_drift(make_source_records_df(spark, payloads)).select(
            "field_name", "json_type", "record_count"
        ),
        expected,
    )


def parse_record_in_python(payload):
    """Normalize one record with Python's JSON and date parsers, as a reference implementation."""
    try:
        content = json.loads(payload, parse_float=Decimal, parse_constant=int)
    except ValueError:
        content = None
    if not isinstance(content, dict):
        return (None,) * 5
    station, datatype, value, date, flags = map(
        content.get, ["station", "datatype", "value", "date", "attributes"]
    )
    if isinstance(value, str):
        value = int(value) if re.fullmatch("[+-]?[0-9]+", value) else None
    is_int64 = (
        isinstance(value, (int, Decimal))
        and -(2**63) <= value < 2**63
        and value == int(value)
    )
    event_time_ms = None
    if re.fullmatch(
        r"\d{4}-\d\d-\d\d([T ]\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d:[0-5]\d)?)?",
        str(date),
    ):
        try:
            parsed = datetime.datetime.fromisoformat(date)
            epoch = datetime.datetime(
                1970, 1, 1, tzinfo=datetime.UTC if parsed.tzinfo else None
            )
            event_time_ms = (parsed - epoch) // datetime.timedelta(milliseconds=1)
        except ValueError:
            pass
    flags = flags or ""
    return (
        station if isinstance(station, str) else None,
        datatype if isinstance(datatype, str) else None,
        int(value) if is_int64 else None,
        event_time_ms,
        (
            [flag.strip() for flag in flags.split(",") if flag.strip()]
            if isinstance(flags, str)
            else None
        ),
    )


def test_normalize_matches_python_reference_on_fuzzed_records(spark):
    # Synthetic malformed records.
    rng, payloads = random.Random(3), []
    fuzz_tokens = [
        *'"{}[],: \n\t\\.-e019Z',
        "",
        "",
        '"value":',
        '"station":"B",',
        '"value":7,',
        '"date":null,',
        "null",
    ]
    for _ in range(6000):
        content = record(
            value=rng.choice([10, -205]), date="2010-02-28T19:45:07.25+01:30"
        )
        fields = [
            *content.items(),
            ("attributes", rng.choice(["a, b,,", None])),
            ("note", "station"),
        ]
        rng.shuffle(fields)
        payload = json.dumps(
            dict(fields), separators=rng.choice([(",", ":"), (", ", ": ")])
        )
        for _ in range(rng.randrange(3)):
            offset = rng.randrange(len(payload) + 1)
            payload = (
                payload[:offset]
                + rng.choice(fuzz_tokens)
                + payload[offset + rng.randrange(2) :]
            )
        payloads.append(payload)
    rows = (
        normalize(make_source_records_df(spark, payloads))
        .select("payload", *schemas.RAW.names[:5])
        .collect()
    )
    assert [row for row in rows if row[1:] != parse_record_in_python(row.payload)] == []
    assert len(rows) == len(payloads)
