"""Job submission: parameters, logging, exit codes and storage settings."""

import pytest

from rimelake import session
from rimelake.jobs import base
from rimelake.jobs.base import EXIT_FAILED, EXIT_USAGE, UsageError
from rimelake.jobs.catalog import JOBS, main, submit
from rimelake.jobs.enrich import EVENT_SCHEMA
from rimelake.reporting import LOG_PREFIX, PREVIEW_ROWS
from rimelake.sources.lake import CORRECTIONS, LATE_REPORTS, STATIONS, WEATHER
from rimelake.sources.versioned import VersionedTable
from tests.support import (
    assert_rows_equal,
    at,
    day,
    list_parquet_files,
    write_lake,
    write_parquet,
)

DAY = day("2022-07-30")
ROWS = [(b"A", DAY, -900, 1)] * 25 + [(b"A", DAY, 0, 0), (b"a", DAY, -820, 1)]


@pytest.fixture
def dataset(spark, tmp_path):
    return write_parquet(tmp_path / "inbox" / "weather.parquet", ROWS, WEATHER.schema)


def test_logs_are_prefixed_and_preview_is_limited(spark, dataset, caplog):
    args = ["--dataset", dataset, "--station", "A", "--dates", DAY, DAY]
    assert submit("rain_days", args, spark) == 25
    assert all(message.startswith(LOG_PREFIX) for message in caplog.messages)
    assert (
        sum("station_id='A'" in message for message in caplog.messages) == PREVIEW_ROWS
    )
    assert f"{LOG_PREFIX}Rain days: 25" in caplog.messages


def test_profile_supports_arbitrary_schemas(spark, tmp_path, caplog):
    rows = [([1], at("2020-05-06 23:30")), ([1], None)]
    path = write_parquet(
        tmp_path / "odd.parquet", rows, "`a.b` array<int>, `seen at` timestamp_ntz"
    )
    assert (
        submit("profile", ["--dataset", path, "--date-column", "seen at"], spark) == 2
    )
    assert "Column 'a.b': array<int>" in caplog.text
    assert "Dates: 2020-05-06 to 2020-05-06" in caplog.text


def test_increment_does_not_accumulate_across_reruns(spark, dataset, tmp_path):
    args = ["--dataset", dataset, "--warehouse", tmp_path, "--table", "polar.cold"]
    args += ["--limit", -850, "--station", "A", "--date", DAY, "--increment", 200]
    assert [submit("extreme_cold", args, spark) for _ in range(2)] == [25, 25]
    submit("table", [tmp_path / "polar" / "cold", "export", tmp_path / "out"], spark)
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "out")), [(b"A", DAY, -700)] * 25
    )


def test_weather_jobs_accept_other_integer_types_and_extra_columns(spark, tmp_path):
    schema = "name string, station_id binary, date date, tempAvg smallint, precipitation bigint"
    path = write_parquet(
        tmp_path / "wider.parquet", [("x", *row) for row in ROWS], schema
    )
    args = ["--dataset", path, "--station", "a"]
    assert submit("rain_days", args, spark) == 1
    assert (
        submit("extreme_cold", [*args, "--date", DAY, "--warehouse", tmp_path], spark)
        == 26
    )


def test_jobs_support_non_local_file_systems(spark, dataset, tmp_path):
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    hadoop_conf.set("fs.viewfs.mounttable.lake.link./data", tmp_path.as_uri())
    landing_uri = "viewfs://lake/data/landed"
    warehouse_uri = "viewfs://lake/data/warehouse"
    args = [
        "--dataset",
        landing_uri,
        "--warehouse",
        warehouse_uri,
        "--station",
        "a",
        "--date",
        DAY,
    ]
    for _ in range(2):
        assert submit(
            "land", ["--source", dataset, "--destination", landing_uri], spark
        ) == len(ROWS)
    assert submit("extreme_cold", args, spark) == 26
    table_uri = f"{warehouse_uri}/weather/extreme_cold"
    assert submit("table", [table_uri, "maintain", "--keep", 1], spark) == 26
    assert len(list_parquet_files(tmp_path / "warehouse")) == 1


def test_table_subcommands_end_to_end(spark, table, tmp_path):
    def run_table_job(*args):
        return submit("table", [table.location, *args], spark)

    lake = write_lake(
        tmp_path / "lake",
        weather=ROWS[-2:],
        stations=[("A", *[None] * 5)],
        corrections=[(1, 1, "A", DAY, 5, None), (2, 2, "A", DAY, 50, None)],
        late_reports=[(1, at("2023-01-01"), b"B", DAY, 1, 1)],
    )
    assert run_table_job("load", WEATHER.location(lake)) == 2
    snapshot_id = table.snapshot().snapshot_id
    run_table_job("correct", CORRECTIONS.location(lake))
    run_table_job("withdraw", CORRECTIONS.location(lake), "--batch", 1)
    run_table_job(
        "update",
        "--set",
        "tempAvg = tempAvg + 10",
        "--where",
        "CAST(station_id AS STRING) = 'A'",
    )
    assert run_table_job("merge", LATE_REPORTS.location(lake)) == 3
    assert run_table_job("prune", STATIONS.location(lake)) == 1
    assert_rows_equal(table.read().select("station_id", "tempAvg"), [(b"A", 60)])
    assert run_table_job("export", tmp_path / "out", "--snapshot-id", snapshot_id) == 2
    assert (
        run_table_job("rollback", snapshot_id)
        == run_table_job("maintain", "--keep", 1)
        == run_table_job("history")
        == 2
    )
    assert len(table.snapshots()) == 1


def test_resubmitted_stream_resumes_from_checkpoint(spark, dataset, table, tmp_path):
    args = ["extreme_cold", "--inbox", tmp_path / "inbox", "--table", table.location]
    args += ["--checkpoint", tmp_path / "checkpoint"]
    assert [submit("stream", args, spark) for _ in range(2)] == [1, 1]
    write_parquet(tmp_path / "inbox" / "more.parquet", ROWS[-2:], WEATHER.schema)
    assert submit("stream", args, spark) == 2
    assert table.read().count() == 27


def test_named_query_accepts_parameters_and_writes_result(spark, dataset, tmp_path):
    args = ["extreme_cold", "--data", tmp_path / "inbox", "--output", tmp_path / "out"]
    assert submit("query", [*args, "--set", "limit=-900"], spark) == 25
    assert spark.read.parquet(str(tmp_path / "out")).count() == 25


@pytest.mark.parametrize(
    "command",
    [
        "no_such_job --output {out}",
        "land --source {data} --destination=",
        "extreme_cold --dataset {data} --warehouse {out} --date 1997-7-27",
        "extreme_cold --dataset {data} --warehouse {out} --table ../cold",
        "enrich --events {data} --store {out} --upserts [1]",
        "query extreme_cold --data {data} --output {out} --set unknown=1",
    ],
)
def test_invalid_submission_fails_before_writing(spark, dataset, tmp_path, command):
    name, *args = (
        token.format(data=dataset, out=tmp_path / "out") for token in command.split()
    )
    with pytest.raises(UsageError):
        submit(name, args, spark)
    assert not (tmp_path / "out").exists()


def test_exit_code_reflects_job_outcome(spark, dataset, monkeypatch):
    stop_calls = []
    monkeypatch.setattr(base, "start_session", lambda name: spark)
    monkeypatch.setattr(spark, "stop", lambda: stop_calls.append(True))
    assert main(["profile", "--dataset", dataset]) == 0
    assert main(["profile", "--dataset", f"{dataset}.missing"]) == EXIT_FAILED
    assert main(["profile"]) == main(["no_such_job"]) == main([]) == EXIT_USAGE
    assert len(stop_calls) == 2


@pytest.mark.parametrize("name", JOBS)
def test_help_prints_usage_for_every_job(name, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([name, "--help"])
    assert f"usage: {name}" in capsys.readouterr().out


def test_object_store_is_configured_from_environment():
    # The endpoint and credentials are dummy values.
    env = {
        session.ENDPOINT_ENV_VAR: "http://store.invalid:9000",
        session.ACCESS_KEY_ENV_VAR: "made-up-user",
    }
    with pytest.raises(ValueError, match="set both") as exc_info:
        session.object_store_settings(env)
    assert "made-up" not in str(exc_info.value)

    conf = session.object_store_settings(env | {session.SECRET_KEY_ENV_VAR: "made-up"})
    assert conf["fs.s3a.connection.ssl.enabled"] == "false"
    assert (conf["fs.s3a.access.key"], conf["fs.s3a.secret.key"]) == (
        "made-up-user",
        "made-up",
    )
    assert session.object_store_settings({}) == {}


def test_curate_rerun_overwrites_both_tables_and_applies_corrections_once(
    spark, tmp_path
):
    noon = at("2022-07-30 12:00")
    prev_day = day("2022-07-29")
    next_day = day("2022-07-31")
    lake = write_lake(
        tmp_path / "lake",
        weather=[
            (b"A", DAY, 10, 1),
            (b"A", DAY, 96, 2),
            (b"A", prev_day, 0, 0),
            (b"a", DAY, 0, 0),
        ],
        late_reports=[(1, noon, b"A", prev_day, 0, -1), (2, noon, b"A", next_day, 0, 0)]
        * 2,
        corrections=[(1, 1, "A", DAY, 5, None)] * 2,
        stations=[("A", None, None, None, None, None)],
    )
    daily_path = tmp_path / "daily"
    quarantine_path = tmp_path / "quarantine"
    args = ["--data", lake, "--daily", daily_path, "--quarantine", quarantine_path]
    for _ in range(2):
        assert submit("curate", [*args, "--max-temperature", 100], spark) == 1
    assert_rows_equal(
        VersionedTable(spark, daily_path).read(), [("A", DAY, 1, 15.0, 1, None, 5)]
    )
    assert_rows_equal(
        VersionedTable(spark, quarantine_path)
        .read()
        .select("reason", "date", "tempAvg"),
        [
            ("bad_precipitation", prev_day, 0),
            ("bad_temperature", DAY, 101),
            ("future_date", next_day, 0),
            ("unregistered_station", DAY, 0),
        ],
    )


def test_enrich_supports_custom_key_prefix(spark, tmp_path):
    events_path = write_parquet(
        tmp_path / "events.parquet", [(1, 5, 1.0), (2, 6, 1.0)], EVENT_SCHEMA
    )
    upserts = (
        '{"shop.5": {"tier": "a"}, "shop.6": {"tier": "b"}, "user:5": {"tier": "c"}}'
    )
    args = [
        "--events",
        events_path,
        "--store",
        tmp_path / "store",
        "--upserts",
        upserts,
    ]
    assert (
        submit("enrich", [*args, "--fields", "tier", "--prefix", "shop."], spark) == 2
    )
    assert submit("enrich", [*args, "--fields", "tier"], spark) == 1
