from unittest import mock

import pytest

from gaugelake import cli, schemas
from gaugelake.sources.lake import Lake, LakeSettings
from tests.building import MISSING, make_df, page_body, make_raw_df, record
from tests.comparing import assert_rows_equal


@pytest.fixture(autouse=True)
def shared_session(spark):
    with mock.patch.object(cli, "build_session", return_value=spark):
        yield


def run_cli_with_response(response, lake_path, *extra_args, command="run"):
    # Dummy URL; the transport is mocked, so no request is sent.
    args = [
        "--url",
        "https://feed.invalid",
        "--start",
        "2010-01-01",
        "--end",
        "2010-01-31",
        *extra_args,
    ]
    with mock.patch.object(cli, "HttpTransport", return_value=lambda call: response):
        return cli.main([command, "--lake", lake_path, *args])


def test_runs_accumulate_metrics_and_audit_fails_on_corruption_until_repaired(
    spark, tmp_path, monkeypatch, capsys
):
    # Dummy token for testing.
    monkeypatch.setenv(cli.TOKEN_VARIABLE, "not-a-real-token")
    lake_path = str(tmp_path)
    lake = Lake(spark, LakeSettings(str(tmp_path)))
    assert (
        run_cli_with_response(
            (200, page_body([record(), record(value=MISSING), "junk"])), lake_path
        )
        == 0
    )
    assert run_cli_with_response((200, page_body([record(), record()])), lake_path) == 0
    assert "Stored 2 records and rejected 1" in capsys.readouterr().out
    assert_rows_equal(lake.metrics.read().drop("last_updated_ts"), [("A", 4, 1, 25.0)])
    assert cli.main(["audit", "--lake", lake_path]) == 0

    lake.metrics.append(make_df(spark, [("B", 1, 2, 200.0, 1)], schemas.METRICS))
    assert cli.main(["audit", "--lake", lake_path]) == 1
    assert cli.main(["transform", "--lake", lake_path, "--mode", "repair"]) == 0
    assert cli.main(["maintain", "--lake", lake_path]) == 0
    assert cli.main(["audit", "--lake", lake_path]) == 0


def test_each_stage_command_writes_run_log_entry(spark, tmp_path, monkeypatch, capsys):
    # Dummy token for testing.
    monkeypatch.setenv(cli.TOKEN_VARIABLE, "not-a-real-token")
    lake_path = str(tmp_path / "lake")
    import_path = str(tmp_path / "rows")
    make_raw_df(spark, ("A", MISSING), ("A", 1, None)).write.parquet(import_path)
    assert (
        run_cli_with_response(
            (200, page_body([record(), record(value="trace")])),
            lake_path,
            command="ingest",
        )
        == 0
    )
    for command, *extra_args in [
        ("layout",),
        ("import", import_path),
        ("replay", "--lenient"),
        ("transform",),
        ("log",),
    ]:
        assert cli.main([command, "--lake", lake_path, *extra_args]) == 0
    assert_rows_equal(
        Lake(spark, LakeSettings(lake_path)).metrics.read().drop("last_updated_ts"),
        [("A", 3, 1, 100 / 3)],
    )
    stdout = capsys.readouterr().out
    assert all(
        f"{stage}|" in stdout
        for stage in ("ingest", "layout", "import", "replay", "transform")
    )


def test_run_requires_token(tmp_path, monkeypatch):
    monkeypatch.delenv(cli.TOKEN_VARIABLE, raising=False)
    with pytest.raises(SystemExit, match=cli.TOKEN_VARIABLE):
        run_cli_with_response((None, None), str(tmp_path))


def test_lists_queries_and_writes_query_output(spark, small_dir, tmp_path, capsys):
    cli.main(["list"])
    assert "audit_metrics: One row on the metrics" in capsys.readouterr().out
    cli.main(
        ["query", "audit_metrics", small_dir, "--output", str(tmp_path / "result")]
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == 1
