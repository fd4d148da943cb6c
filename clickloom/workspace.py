"""Manage intermediate results in the shared directory set by ``spark.checkpoint.dir``.

No data is stored solely in executor memory or on executor disks, so losing an executor only
requires recomputing its tasks.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from clickloom.filesystem import ManagedFolder

Materializer = Callable[[DataFrame], DataFrame]

_JOB_FOLDER: ContextVar[str | None] = ContextVar("job_folder", default=None)


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared directory for intermediate results. It may be unset only in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="clickloom-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{_JOB_FOLDER.get() or checkpoint_root(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Create a randomly named temporary directory and delete it on exit."""
    temp_dir = ManagedFolder(spark, checkpoint_root(spark))
    try:
        yield temp_dir.path
    finally:
        temp_dir.remove()


@contextmanager
def freeing_intermediates(spark: SparkSession) -> Iterator[None]:
    """Scope this thread's :func:`new_temp_path` calls to one directory that is deleted on exit.

    Operators return DataFrames that lazily read their intermediate tables, so only the caller knows
    when cleanup is safe. Write the result inside the block, to a path chosen outside it.
    """
    with temporary_folder(spark) as temp_dir:
        token = _JOB_FOLDER.set(temp_dir)
        try:
            yield
        finally:
            _JOB_FOLDER.reset(token)


def materialize(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``rows`` as Parquet to a new directory and read them back.

    This truncates the lineage, freezes non-deterministic values, and gives the planner accurate
    size statistics for choosing join strategies.
    """
    spark = rows.sparkSession
    path = path or new_temp_path(spark, "table")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Lazily persist ``rows`` and unpersist on exit. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def keeping() -> Iterator[Materializer]:
    """Yield a function that persists DataFrames with :func:`cached` until the block exits.

    Intended for operators that read an intermediate result twice. Spark usually reuses the shuffle
    exchanges for both reads, but not downstream of cached data such as a cached micro-batch.
    """
    with ExitStack() as stack:
        yield lambda rows: stack.enter_context(cached(rows))


def checkpoint(rows: DataFrame) -> DataFrame:
    """Truncate the lineage, preserving partitioning and row order within partitions."""
    checkpoint_root(rows.sparkSession)
    return rows.checkpoint()


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], object]]
) -> None:
    """Run independent actions concurrently to use cores that would otherwise be idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    for future in futures:
        future.result()
