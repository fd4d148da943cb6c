"""Test data builders and result comparison helpers."""

import json
import math
import re
import uuid
from collections.abc import Callable, Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path
from time import monotonic, sleep

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clickloom import schemas

MIDNIGHT = datetime(2025, 3, 14, tzinfo=UTC)
T0 = int(MIDNIGHT.timestamp())


def at(seconds: float | None) -> datetime | None:
    """Return the timestamp ``seconds`` after ``MIDNIGHT``."""
    return None if seconds is None else MIDNIGHT + timedelta(seconds=seconds)


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def make_user_clicks(spark: SparkSession, *clicks: float | tuple | None) -> DataFrame:
    """Create clicks for one user and category from offsets in seconds or (second, product) pairs."""
    pairs = [click if isinstance(click, tuple) else (click, "lamp") for click in clicks]
    rows = [
        ("lights", product, "u1", at(second), "upvote") for second, product in pairs
    ]
    return table(spark, rows, schemas.CLICKS)


def events(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create activity events from (type, ip, second, category) tuples.

    Events arrive in input order and never before their event time.
    """
    records, arrival = [], -1
    for event_id, (event_type, ip, second, category) in enumerate(rows):
        arrival = max(arrival + 1, second or 0)
        unix_time = None if second is None else T0 + second
        records.append((event_id, event_type, ip, unix_time, category, at(arrival)))
    return table(spark, records, schemas.ACTIVITY_EVENTS)


def event_json(event_type: str, ip: str, unix_time: int, category: int = 1) -> str:
    """Serialize a complete event in the producer's JSON format."""
    return json.dumps(
        {"type": event_type, "ip": ip, "unix_time": unix_time, "category_id": category}
    )


def messages(
    spark: SparkSession, rows: Iterable[tuple], first_offset: int = 0
) -> DataFrame:
    """Create activity topic records from (arrival second, payload) tuples."""
    records = [
        (schemas.ACTIVITY_TOPIC, 0, offset, at(second), as_bytes(payload))
        for offset, (second, payload) in enumerate(rows, first_offset)
    ]
    return table(spark, records, schemas.MESSAGES)


def as_bytes(payload: str | bytes | None) -> bytes | None:
    """Encode strings as UTF-8; return bytes and None unchanged."""
    return payload.encode() if isinstance(payload, str) else payload


def rows_of(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, nulls first, with timestamps in UTC."""
    if columns:
        result = result.select(list(columns))
    arrow_table = result.toArrow() if isinstance(result, DataFrame) else result
    return in_order(
        zip(*(column.to_pylist() for column in arrow_table.columns), strict=True)
    )


def in_order(rows: Iterable[tuple]) -> list[tuple]:
    """Sort tuples with nulls first, using floats only as tiebreakers."""

    def sort_key(row: tuple) -> list:
        exact_key = [
            (value is not None, 0 if isinstance(value, float) else value)
            for value in row
        ]
        return [exact_key, [value for value in row if isinstance(value, float)]]

    return sorted(rows, key=sort_key)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for name in schemas.TABLES:
            connection.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual_df: DataFrame, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and float rounding."""
    actual = actual_df.toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for got, wanted in zip(rows_of(actual), rows_of(expected), strict=True):
        assert got == wanted or all(map(_close, got, wanted)), f"{got} != {wanted}"


def simulate_crash_before_commit(checkpoint_dir: Path | str) -> None:
    """Delete the latest commit of each query in a stopped job.

    This simulates a crash after the last batch's output was written.
    """
    for commits_dir in Path(str(checkpoint_dir).removeprefix("file:")).glob(
        "*/commits"
    ):
        last_batch_id = max(
            (int(path.name) for path in commits_dir.glob("[0-9]*")), default=0
        )
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)


def collect_task_metrics(
    spark: SparkSession, log_dir: Path, action: Callable[[], object]
) -> list[dict]:
    """Return the metrics from the Spark event log for each task that runs during ``action``."""
    [log_path] = log_dir.glob("[!.]*")
    with log_path.open(errors="replace") as log_file:

        def read_until_marker() -> str:
            # The log is written asynchronously, so run a marker job and wait for it to appear.
            marker, text = uuid.uuid4().hex, ""
            spark.range(1).toDF(marker).collect()
            deadline = monotonic() + 60
            while marker not in (text := text + log_file.read()):
                assert monotonic() < deadline
                sleep(0.05)
            return text.partition(marker)[0]

        log_file.seek(0, 2)
        read_until_marker()
        action()
        tasks = re.findall(
            r'^\{"Event":"SparkListenerTaskEnd".*', read_until_marker(), re.M
        )
    return [
        task["Task Metrics"]
        for task in map(json.loads, tasks)
        if "Task Metrics" in task
    ]


def count_shuffled_rows(
    spark: SparkSession, log_dir: Path, action: Callable[[], object]
) -> int:
    """Count the shuffle records written during ``action``."""
    tasks = collect_task_metrics(spark, log_dir, action)
    return sum(
        task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in tasks
    )


def _close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
