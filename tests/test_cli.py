"""End-to-end CLI tests, from message ingestion to stored reports."""

import pytest

from airtally import schemas
from airtally.cli import main
from airtally.cli.options import PASSWORD_ENV_VAR
from airtally.plans.hourly.job import history
from airtally.plans.hourly.reports import ReportTables
from airtally.sources.dataset import Dataset
from airtally.sources.lake import EventLake
from airtally.tables.jdbc import JdbcConfig
from airtally.tables.warehouse import FolderWarehouse, SqlWarehouse
from tests.compare import assert_matches_sql, collect_rows
from tests.samples import at, payload, user, write_dataset

# Dummy credential used only in tests.
PASSWORD = "not-a-real-secret"
REPORT_TABLES = ["--hourly-table", "bytes_hourly", "--quota-table", "user_quota_limit"]


def table_arguments(warehouse):
    if isinstance(warehouse, SqlWarehouse):
        url = f"{warehouse.database.url};password={PASSWORD}"
        return [
            "--tables",
            url,
            "--db-text-type",
            warehouse.database.text_type,
            "--user-table",
            "user_metadata",
        ]
    return ["--tables", warehouse.root, "--user-table", "user_metadata"]


def test_streaming_and_batch_layers_end_to_end(
    spark, inbox, storage, warehouse, tmp_path, caplog, monkeypatch
):
    monkeypatch.setenv(PASSWORD_ENV_VAR, PASSWORD)
    write_dataset(
        tmp_path,
        user_loads=[(1, at("00:00"), *user("u1")), (2, at("01:00"), *user("u1", 500))],
    )
    load_args = ["--loads", f"{tmp_path}/user_loads.parquet"]
    table_args = table_arguments(warehouse)
    stream_args = [
        "--messages",
        inbox.source.path,
        "--storage",
        storage,
        "--once",
        "--state-partitions",
        "1",
    ]
    batch_args = ["--storage", storage, *table_args, *REPORT_TABLES]
    reports = ReportTables.named(warehouse)
    serving_path = str(tmp_path / "served")

    main(["provision", *load_args, *table_args])
    inbox.send(payload("10:00", used=150), payload("11:00", used=7))
    main(["stream", *stream_args, *table_args, "--metric-table", "bytes"])
    main(["hourly", "--hour", "2024-03-05T11:30:00+01:00", *batch_args, "--history"])
    assert (
        collect_rows(warehouse.windows("bytes", schemas.METRIC).read(), "value")
        == [(150,)] * 3
    )
    assert collect_rows(reports.read(), "value", "quota") == [(150, None)] * 3 + [
        (150, 100)
    ]
    assert collect_rows(history(spark, storage).read(), "bytes") == [(150,)]

    main(["backfill", *batch_args])
    assert collect_rows(reports.read(), "value") == [(7,)] * 3 + [(150,)] * 4

    inbox.send(payload("10:03", used=50))
    main(["archive", *stream_args])
    main(["compact", "--storage", storage])
    main(["upsert-users", *load_args, *table_args, "--storage", storage])
    main(["recompute", "--arrived-since", "2024-01-01T00:00:00Z", *batch_args])
    assert collect_rows(reports.read(), "value") == [(7,)] * 3 + [(200,)] * 3

    hour_args = ["--hours", "2024-03-05T10:00Z", "2024-03-05T11:00Z"]
    main(["upkeep", "--storage", storage, "--retire-before", hour_args[2], *hour_args])
    main(
        [
            "repair-live",
            "--storage",
            storage,
            *hour_args,
            *table_args,
            "--metric-table",
            "bytes",
        ]
    )
    main(
        [
            "serve",
            *table_args,
            "--metric-table",
            "bytes",
            *REPORT_TABLES[:2],
            "--boundary",
            hour_args[1],
            "--output",
            serving_path,
        ]
    )
    assert (
        collect_rows(spark.read.parquet(serving_path), "value", "layer")
        == [(200, "live")] * 3
    )

    main(["erase-users", *batch_args, "--requests", load_args[1]])
    assert (reports.read().count(), EventLake(spark, storage).read().count()) == (0, 0)
    assert "running" in caplog.text
    assert PASSWORD not in caplog.text


@pytest.fixture(scope="module")
def odd_lake(spark, odd_data, tmp_path_factory):
    """Return a storage path with the edge-case dataset loaded into an event lake and a ``users`` table."""
    dataset = Dataset(spark, odd_data)
    storage_path = str(tmp_path_factory.mktemp("lake"))
    EventLake(spark, storage_path).append(dataset.usage_events.read())
    FolderWarehouse(spark, storage_path).users("users").replace(
        dataset.user_metadata.read()
    )
    return storage_path


@pytest.mark.parametrize(
    ("command", "output", "query"),
    [
        ("export {lake} {users}", "", None),
        ("rollups {lake} {users}", "bytes_monthly", None),
        (
            "statements {lake} {users} --zone Asia/Tokyo",
            "billing_month=2024-03-01",
            None,
        ),
        (
            "quota-history --loads {data}/user_loads.parquet {users}",
            "version=1",
            "user_quota_history",
        ),
        (
            "lake-report antenna_p95_load {lake} {users}",
            "version=1",
            "antenna_p95_load",
        ),
        (
            "lake-report repeated_user_inflation {lake} {users}",
            "version=1",
            "repeated_user_inflation",
        ),
        ("segments {lake}", "members", None),
        (
            "forecast --readings {data}/antenna_readings.parquet --day 2024-03-05",
            "forecast",
            None,
        ),
        ("predict-breaches {lake} {users} --day 2024-03-01", "predictions", None),
        (
            "score-users {lake} {users} --hours 2024-02-29T23:00Z 2024-03-01T01:00Z",
            "scores",
            None,
        ),
    ],
)
def test_batch_commands(spark, odd_data, odd_lake, storage, command, output, query):
    substitutions = {
        "data": odd_data,
        "lake": f"--storage {odd_lake}",
        "users": f"--tables {odd_lake} --user-table users",
    }
    main([*command.format(**substitutions).split(), "--output", storage])
    output_df = spark.read.parquet(f"{storage}/{output}")
    assert (
        assert_matches_sql(output_df, query, odd_data) if query else output_df.count()
    )


def test_report_is_printed_or_written_to_output(spark, odd_data, storage, capsys):
    main(["report", "unmatched_traffic", "--data", odd_data])
    assert "misspelt" in capsys.readouterr().out
    main(["report", "unmatched_traffic", "--data", odd_data, "--output", storage])
    assert_matches_sql(
        spark.read.parquet(f"{storage}/version=1"), "unmatched_traffic", odd_data
    )


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (
            "stream-antennas --messages m --storage s --tables t --user-table u",
            "--metric-table",
        ),
        (
            "stream --storage s --tables t --user-table u --metric-table b",
            "--topic --messages",
        ),
        ("archive --topic devices --storage s", "needs --kafka-servers"),
        ("hourly --hour 2024-02-30T10:00:00Z", "argument --hour"),
        ("hourly --hour 2024-02-29T10:00:00", "no UTC offset"),
        (
            "segments --storage s --output o --hours 2024-03-02T00:00Z 2024-03-01T00:00Z",
            "earlier hour first",
        ),
        ("report nothing --data d", "invalid choice"),
    ],
)
def test_invalid_arguments_exit_with_usage_error(arguments, complaint, capsys):
    with pytest.raises(SystemExit, match="2"):
        main(arguments.split())
    assert complaint in capsys.readouterr().err.splitlines()[-1]


def test_jdbc_config_repr_hides_password(spark):
    url = f"jdbc:postgresql://db.example.com/?password={PASSWORD}"
    assert PASSWORD not in repr(JdbcConfig(spark, url, "me", PASSWORD))
