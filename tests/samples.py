"""Test data builders. All users, addresses and payloads, including malformed ones, are synthetic."""

import json
import os
import random
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airtally import schemas
from airtally.sources.dataset import ParquetInput

TABLES = {
    "usage_events": schemas.LAKE_EVENT,
    "device_messages": schemas.MESSAGE,
    "user_metadata": schemas.USER,
    "user_loads": schemas.USER_LOAD,
    "antenna_readings": schemas.ANTENNA_READING,
    "antenna_metadata": schemas.ANTENNA,
    "drift_messages": schemas.MESSAGE,
}


def at(text: str) -> datetime:
    """Parse a UTC timestamp. The date defaults to 2024-03-05 if only a time of day is given."""
    return datetime.fromisoformat(text if "-" in text else f"2024-03-05 {text}")


def event(
    time: datetime | str | None,
    user: str | None = "u1",
    used: int | None = 1,
    antenna: str | None = "A",
    app: str | None = "CHAT",
) -> tuple:
    """Build a lake event row with its hour partition values derived from ``time``."""
    time = at(time) if isinstance(time, str) else time
    partition_values = (
        (time.year, time.month, time.day, time.hour) if time else (None,) * 4
    )
    return (time, user, antenna, used, app, *partition_values)


def user(name: str | None, quota: int | None = 100, email: str | None = "") -> tuple:
    """Build a user row. By default, the email is derived from the user ID (``name``)."""
    return (name, "Made Up", f"{name}@example.com" if email == "" else email, quota)


def payload(
    time: str,
    user: str | None = "u1",
    used: int | None = 1,
    antenna: str = "A",
    app: str = "CHAT",
) -> bytes:
    """Build a valid JSON message payload."""
    values = (f"{at(time).isoformat()}Z", user, antenna, used, app)
    return json.dumps(dict(zip(schemas.EVENT.names, values, strict=True))).encode()


def _to_arrow_table(schema: StructType, rows: Iterable[tuple]) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark: SparkSession, schema: StructType, *rows: tuple) -> DataFrame:
    """Create a DataFrame from the rows, interpreting timestamps as UTC."""
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def write_dataset(directory: Path, **tables: Iterable[tuple]) -> str:
    """Write the tables as a Parquet dataset and return its path. Omitted tables are written empty."""
    directory.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLES.items():
        pq.write_table(
            _to_arrow_table(schema, tables.get(name, [])), directory / f"{name}.parquet"
        )
    return str(directory)


class FakeTopic:
    """A file-backed fake Kafka topic. Each ``send`` writes one file, which is read as one micro-batch."""

    def __init__(self, spark: SparkSession, directory: Path) -> None:
        directory.mkdir(parents=True)
        self.source = ParquetInput(
            spark, str(directory), schemas.MESSAGE, files_per_batch=1
        )
        self._folder = directory
        self._offset = 0

    def send(self, *payloads: bytes | None) -> None:
        start_offset, self._offset = self._offset, self._offset + len(payloads)
        rows = [
            (offset, 0, at("12:00"), value)
            for offset, value in enumerate(payloads, start_offset)
        ]
        temp_path = self._folder / f".{start_offset}"
        pq.write_table(_to_arrow_table(schemas.MESSAGE, rows), temp_path)
        os.utime(temp_path, (1e9 + start_offset, 1e9 + start_offset))
        temp_path.rename(self._folder / f"{start_offset}.parquet")


class _EdgeCaseRowGenerator:
    """Sample rows from small pools of edge cases so that ties, boundary values, nulls and duplicates are common."""

    USERS = (
        "hot",
        "hot",
        "hot",
        "hot",
        "hot",
        "u1",
        "u2",
        "u3",
        "u4",
        "ü5",
        "new",
        "U1",
        " u2",
        "",
        None,
        "7",
    )
    ANTENNAS = ("A", "A", "A", "B", "C", "D", "a", "Ä", "", None)
    APPS = (
        "CHAT",
        "CHAT",
        "chat",
        " CHAT ",
        "MAPS",
        "café",
        "café",
        "straße",
        "",
        " ",
        "x" * 1800,
        None,
    )
    BYTES = (0, 10, 10, 25, 50, 50, 100, 400, -10, -150, None)
    QUOTAS = (0, 50, 100, 100, 400, 2000, None)
    EMAILS = (
        "a@example.com",
        " A@Example.com",
        "b@example.com",
        "c@example.com",
        "",
        None,
        None,
    )
    JUNK = (
        None,
        b"",
        b"[]",
        b"{}",
        b"null",
        b"ping",
        b'{"id":"u1","bytes":',
        b'[{"id":"u1"}]',
        b"\x8f\xc0",
    )

    def __init__(self, seed: int) -> None:
        self._random = random.Random(seed)
        self._pick = self._random.choice

    def _time(self, start: str, hours: int) -> datetime:
        window_start = at(start) + timedelta(
            minutes=5 * self._random.randrange(12 * hours)
        )
        return window_start + timedelta(
            microseconds=self._pick((0, 0, 0, 1, -1, 60_000_000, 61_500_000))
        )

    def _odd_time(self, start: str, hours: int) -> datetime | None:
        return self._pick(
            [self._time(start, hours)] * 60 + [None, self._time("2000-01-01", 1)]
        )

    def _with_repeats(self, rows: list[tuple]) -> list[tuple]:
        rows = rows + self._random.choices(rows, k=len(rows) // 8)
        self._random.shuffle(rows)
        return rows

    def _fields(self) -> tuple:
        bytes_used = (
            5_000_000_000 if self._random.random() < 0.01 else self._pick(self.BYTES)
        )
        return (
            self._pick(self.USERS),
            bytes_used,
            self._pick(self.ANTENNAS),
            self._pick(self.APPS),
        )

    def usage_events(self) -> list[tuple]:
        rows = [
            event(self._odd_time("2024-02-29 17:00", 12), *self._fields())
            for _ in range(700)
        ]
        mispartitioned_rows = [(*row[:5], *self._pick(rows)[5:]) for row in rows[:20]]
        return self._with_repeats(
            [*rows, *mispartitioned_rows, (*rows[0][:8], None), (None,) * 9]
        )

    def _payload(self, received_at: datetime) -> bytes | None:
        if self._random.random() < 0.08:
            return self._pick(self.JUNK)
        event_time = received_at.replace(tzinfo=UTC) - timedelta(
            minutes=self._pick((-1, 0, 0, 0, 1, 5, 6, 11, 70, 300))
        )
        local_time = event_time.astimezone(timezone(timedelta(hours=5, minutes=30)))
        epoch_seconds = int(event_time.timestamp())
        timestamp_variants = [
            event_time.isoformat(),
            local_time.isoformat(),
            f"{event_time:%Y-%m-%d %H:%M:%S}",
            epoch_seconds,
        ]
        raw_timestamp = self._pick(
            timestamp_variants * 8
            + [epoch_seconds * 1000, str(epoch_seconds), "unset", None]
        )
        user_id, bytes_used, antenna, app = self._fields()
        fields = {
            "timestamp": raw_timestamp,
            "id": user_id,
            "antenna_id": antenna,
            "bytes": bytes_used,
            "app": app,
        }
        overrides = (
            {"bytes": "5"},
            {"bytes": 1.5},
            {"bytes": 2**64},
            {"id": 7},
            {"r": {"bytes": 1}, "b": [], "ö": True},
        )
        return json.dumps(fields | self._pick([{}] * 30 + list(overrides))).encode()

    def device_messages(self) -> list[tuple]:
        arrival_times = sorted(
            [self._time("00:00", 10) for _ in range(500)]
            + [at("06:00"), at("08:02:30")] * 4
        )
        offsets, rows = [0, 2**14 - 60, 2**33], []
        for received_at in arrival_times:
            partition = self._pick((0, 1, 1, 2))
            offsets[partition] += self._pick([1] * 30 + [2, 50_000])
            is_duplicate = rows and self._random.random() < 0.1
            value = (
                self._pick(rows[-20:])[3]
                if is_duplicate
                else self._payload(received_at)
            )
            rows.append((offsets[partition], partition, received_at, value))
        self._random.shuffle(rows)
        return rows

    def drift_messages(self) -> list[tuple]:
        drift_seconds = (5, 5.001, 60, 60.001, 3e6, -86_400, -86_401)
        times = [
            at("10:00") + timedelta(seconds=self._pick(drift_seconds))
            for _ in range(20)
        ]
        return [
            (offset, 1000, at("10:00"), payload(str(time), self._pick(self.USERS)))
            for offset, time in enumerate(times)
        ]

    def _user(self, user_id: str | None) -> tuple:
        return (
            user_id,
            self._pick(("Ann", "Zoë", None)),
            self._pick(self.EMAILS),
            self._pick(self.QUOTAS),
        )

    def user_metadata(self) -> list[tuple]:
        fixed_rows = [
            user("hot", 400),
            user("hot", 400),
            user("u3", None),
            user("u4", 100, None),
        ]
        user_ids = ("hot", "u1", "u1", "u2", "u2", "ü5", "", None, "7", "idle", "idle")
        return self._with_repeats(
            fixed_rows + [self._user(user_id) for user_id in user_ids]
        )

    def user_loads(self) -> list[tuple]:
        times = [
            None,
            *(self._time("2024-02-29 16:00", 12) for _ in range(8)),
            at("2024-02-29 20:00"),
        ]
        user_ids = ("hot", "hot", "hot", "u1", "u3", "new", "later", "", None)
        return [
            (load_number, self._pick(times), *self._user(self._pick(user_ids)))
            for load_number in range(60, 0, -1)
        ]

    def antenna_readings(self) -> list[tuple]:
        metrics = ["devices_count"] * 8 + [
            "Devices_Count",
            "devices_count ",
            "power_draw_w",
            None,
        ]
        value_pools = (self.ANTENNAS, metrics, (0, 0, 3, 8, 20, -1, None))
        start_times = ["2024-02-29 17:00"] * 60 + ["00:00"] * 200
        return self._with_repeats(
            [
                (self._odd_time(start, 9), *map(self._pick, value_pools))
                for start in start_times
            ]
        )

    def antenna_metadata(self) -> list[tuple]:
        locations_by_antenna = {
            "A": ("Port", "Port", "Élan"),
            "B": ("Port",),
            "C": (None, "port"),
            "": (None,),
            None: ("Nowhere",),
        }
        return [
            (antenna, location)
            for antenna, locations in locations_by_antenna.items()
            for location in locations
        ]


def write_edge_case_dataset(directory: Path, seed: int = 1) -> str:
    """Write a small dataset of generated edge-case rows and return its path."""
    generator = _EdgeCaseRowGenerator(seed)
    return write_dataset(
        directory, **{name: getattr(generator, name)() for name in TABLES}
    )
