"""Sink writes are idempotent and safe to interrupt."""

import json
from functools import partial
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, when

from clickloom import filesystem
from clickloom.functions.times import DAY
from clickloom.settings import sql_settings, stream_defaults
from clickloom.sinks.connectors import Connector, cassandra_table, kafka_topic
from clickloom.sinks.folders import append_missing, read_folder
from clickloom.sinks.keyed_table import CounterTable, KeyedTable, partition_by_day
from clickloom.workspace import checkpoint_root, run_concurrently, temporary_folder
from tests.helpers import rows_of, table

SCHEMA = "key string, value bigint"


@pytest.fixture
def keyed(spark, tmp_path):
    return KeyedTable(
        spark, str(tmp_path / "keyed table"), SCHEMA, ["key"], merge_every=2
    )


def test_upsert_keeps_latest_write_per_key_across_compactions(spark, keyed):
    assert rows_of(keyed.read()) == []
    keyed.upsert(table(spark, [("a", 1), ("b", 1), (None, 1)], SCHEMA))
    for rows, deleted_key in [([(None, 2), ("c", 2)], "a"), ([("a", 3)], "c")]:
        keyed.upsert(
            table(spark, rows, SCHEMA), delete=table(spark, [(deleted_key, 0)], SCHEMA)
        )
    assert rows_of(keyed.read()) == [(None, 2), ("a", 3), ("b", 1)]

    keyed.upsert(
        table(spark, [("d", 4)], SCHEMA), delete=table(spark, [("b", 0)], SCHEMA)
    )
    keyed.upsert(table(spark, [], SCHEMA), note="done")
    assert rows_of(keyed.read()) == [(None, 2), ("a", 3), ("d", 4)]
    assert rows_of(keyed.read(before=2)) == [(None, 2), ("b", 1), ("c", 2)]
    assert keyed.note() == "done"

    for deleted_key in "ad":
        keyed.upsert(
            table(spark, [], SCHEMA), delete=table(spark, [(deleted_key, 0)], SCHEMA)
        )
    assert rows_of(keyed.read()) == [(None, 2)]


def test_counter_upsert_is_idempotent_and_rejects_stale_versions(spark, tmp_path):
    counters = CounterTable(
        spark, str(tmp_path), f"{SCHEMA}, peak_value bigint", ["key"]
    )
    increments = table(spark, [("a", 5), (None, 1)], SCHEMA).withColumn(
        "peak_value", col("value")
    )
    for version in (0, 1, 1):
        counters.upsert(increments, version)
    assert rows_of(counters.read()) == [(None, 2, 1), ("a", 10, 5)]
    with pytest.raises(ValueError, match="another progress folder"):
        counters.upsert(increments, 0)


def test_upsert_after_thousands_of_versions_accesses_few_paths(
    spark, tmp_path, monkeypatch
):
    increment = table(spark, [("a", 1)], SCHEMA)
    CounterTable(spark, str(tmp_path), SCHEMA, ["key"]).upsert(increment)
    first_commit = json.loads((tmp_path / "_log/0").read_text())
    for version in range(1, 5000):
        (tmp_path / f"_log/{version}").write_text(
            json.dumps(first_commit | {"number": version})
        )
        (tmp_path / f"data/superseded-{version}").mkdir()

    accessed = []
    exists = filesystem.exists
    glob = filesystem.glob
    monkeypatch.setattr(
        filesystem, "exists", lambda *a: accessed.append(a) or exists(*a)
    )
    monkeypatch.setattr(
        filesystem, "glob", lambda *a: accessed.extend(glob(*a)) or glob(*a)
    )
    restarted = CounterTable(spark, str(tmp_path), SCHEMA, ["key"])
    assert restarted.next_version() == 5000 and len(accessed) < 50
    accessed.clear()
    restarted.upsert(increment)
    assert len(accessed) < 10 and rows_of(restarted.read()) == [("a", 2)]


def test_cleanup_bounds_directory_count_and_preserves_previous_run_data(
    spark, tmp_path
):
    increment = table(spark, [("a", 1)], SCHEMA)
    CounterTable(spark, str(tmp_path), SCHEMA, ["key"]).upsert(increment)
    [previous_run_dir] = tmp_path.glob("data/*")
    counters = CounterTable(spark, str(tmp_path), SCHEMA, ["key"])
    for _ in range(40):
        counters.upsert(increment)
    assert rows_of(counters.read()) == [("a", 41)]
    assert (
        len(counters.read().inputFiles()) == 6
        and len(list(tmp_path.glob("data/*"))) < 25
    )
    counters.release_old_versions()
    assert counters.superseded_folders() == [f"file:{previous_run_dir}"]


def test_upsert_reads_and_rewrites_only_affected_day_partition(spark, tmp_path):
    daily_table = KeyedTable(
        spark,
        str(tmp_path),
        SCHEMA,
        ["value"],
        partition_by_day("value"),
        merge_every=2,
    )
    daily_table.upsert(table(spark, [("old", day * DAY) for day in range(3)], SCHEMA))
    files_before = set(daily_table.read().inputFiles())
    update = table(spark, [("new", DAY)], SCHEMA)
    [partition_file] = daily_table.lookup(update).inputFiles()
    daily_table.upsert(update)
    assert files_before - set(daily_table.read().inputFiles()) == {partition_file}
    assert rows_of(daily_table.read()) == [("new", DAY), ("old", 0), ("old", 2 * DAY)]


def test_failed_upsert_leaves_table_unchanged(spark, keyed):
    keyed.upsert(table(spark, [("a", 1)], SCHEMA))
    df = spark.range(8).selectExpr("string(id) AS key", "id AS value")
    failing_expr = when(col("value") == 7, raise_error("stop")).otherwise(col("value"))
    with pytest.raises((PySparkException, Py4JJavaError)):
        keyed.upsert(df.withColumn("value", failing_expr))
    assert rows_of(keyed.read()) == [("a", 1)]
    keyed.upsert(df)
    assert keyed.read().count() == 9


def test_only_missing_keys_are_appended(spark, tmp_path):
    for rows in ([], [("a/b", 1), ("a/b", 1)], [("a/b", 1), ("c d", 2)], [("c d", 2)]):
        append_missing(
            table(spark, rows, SCHEMA), str(tmp_path), ["value"], partition_by=["key"]
        )
    actual = read_folder(spark, str(tmp_path), SCHEMA)
    assert rows_of(actual) == [("a/b", 1), ("a/b", 1), ("c d", 2)]


def test_append_reads_only_affected_partitions(spark, tmp_path):
    (tmp_path / "key=other").mkdir()
    (tmp_path / "key=other/broken.parquet").write_text(
        "made up, and not readable as Parquet"
    )
    for _ in range(2):
        append_missing(
            table(spark, [("a", 1)], SCHEMA), str(tmp_path), ["value"], ["key"]
        )
    assert spark.read.parquet(f"{tmp_path}/key=a").count() == 1


@pytest.mark.parametrize(
    ("connector", "columns"),
    [
        (
            cassandra_table("db", "site", "alerts"),
            ["has_ip", "ip", "window_start", "problem", "ts", "id"],
        ),
        (kafka_topic("broker:9092", "events"), ["value"]),
    ],
)
def test_connector_writes_only_configured_columns(spark, tmp_path, connector, columns):
    schema = (
        "payload string, ip string, problem string, ts long, id long, window_start long"
    )
    fake_connector = Connector("parquet", {"path": str(tmp_path)}, connector.columns)
    fake_connector.append(table(spark, [("{}", "a", "p", 1, 2, 0)], schema))
    assert spark.read.parquet(str(tmp_path)).columns == columns


def test_temporary_folder_is_created_under_checkpoint_root_and_cleanup_keeps_root(
    spark,
):
    root = Path(checkpoint_root(spark).removeprefix("file:"))
    with temporary_folder(spark) as temp_uri:
        temp_dir = Path(temp_uri.removeprefix("file:"))
        assert temp_dir.is_dir() and temp_dir.parent == root
    assert root.is_dir() and not temp_dir.exists()


def test_settings_are_restored(spark):
    keys = [
        "spark.sql.shuffle.partitions",
        "spark.sql.optimizer.windowGroupLimitThreshold",
    ]
    original_values = [spark.conf.get(key) for key in keys]
    with sql_settings(spark, dict.fromkeys(keys, "3")):
        assert [spark.conf.get(key) for key in keys] == ["3", "3"]
    assert [spark.conf.get(key) for key in keys] == original_values


def test_session_config_overrides_stream_defaults(spark):
    provider_key = "spark.sql.streaming.stateStore.providerClass"
    assert "RocksDB" in stream_defaults(spark)[provider_key]
    with sql_settings(spark, {provider_key: "another"}):
        assert (
            not {provider_key, "spark.sql.shuffle.partitions"}
            & stream_defaults(spark).keys()
        )


def test_concurrent_write_failure_is_raised_after_other_writes_finish(spark, tmp_path):
    def write(path: str) -> None:
        spark.range(3).write.parquet(path)

    write(f"{tmp_path}/taken")
    with pytest.raises(PySparkException, match="already exists"):
        run_concurrently(
            spark, [partial(write, f"{tmp_path}/{name}") for name in ("taken", "free")]
        )
    assert spark.read.parquet(f"{tmp_path}/free").count() == 3
