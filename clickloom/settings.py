"""Spark configuration: CLI defaults and temporary overrides scoped to a single step."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_STATE_STORE = "spark.sql.streaming.stateStore"

# Static configs: only the ``settings`` passed to :func:`build_session` can override them.
_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording each expression's call site would slow down building plans for every micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single micro-batch can use more generated classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Each default applies only if the deployment has not set it.
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

# Keep open-window state for millions of IP addresses off the JVM heap.
_ROCKSDB_STATE_SETTINGS = {
    f"{_STATE_STORE}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    app_name: str, settings: Mapping[str, object] | None = None
) -> SparkSession:
    """Build a session with ``settings``, leaving the master and resources to ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name)
    spark = builder.config(map={**_STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    for key, value in DEFAULT_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def sql_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply ``settings``. Streaming queries started inside the block retain them."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get(_SHUFFLE_PARTITIONS))


def stream_defaults(spark: SparkSession) -> dict[str, str]:
    """Return streaming defaults for unset configs: RocksDB state and one partition per core."""
    defaults = {
        **_ROCKSDB_STATE_SETTINGS,
        _SHUFFLE_PARTITIONS: str(spark.sparkContext.defaultParallelism),
    }
    return {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
