"""Merge-on-read upserts into Parquet, for deployments without a database or a table format.

Each write appends only its changed rows as a new run, and reads resolve them to one row per key.
To limit the file count, a partition's runs are compacted once ``merge_every`` of them accumulate at
the same level (tiered compaction). Write amplification is therefore logarithmic, and partitions
that receive no writes are never rewritten.
"""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, pmod, struct, xxhash64
from pyspark.sql.types import StructType

from clickloom import filesystem
from clickloom.functions.columns import ColumnOrName, integer_divide, floor_to
from clickloom.functions.times import DAY
from clickloom.operators.joins import join_null_safe
from clickloom.sinks.folders import empty_dataframe

# Day partitions wrap after about three years, so outlier timestamps cannot add them without bound.
_DAY_PARTS = 1024
# Retain a version's files for this many subsequent writes so in-flight readers can finish.
_RETAINED_VERSIONS = 16


def partition_by_day(epoch_seconds: ColumnOrName) -> Column:
    """Return a partition expression based on the UTC day of ``epoch_seconds``."""
    return pmod(integer_divide(floor_to(epoch_seconds, DAY), DAY), lit(_DAY_PARTS))


def partition_by_hash(*columns: str, buckets: int = 4) -> Column:
    """Return a hash partition expression. Many tasks can still write and compact each bucket."""
    return pmod(xxhash64(*columns), lit(buckets))


@dataclass(frozen=True)
class _Version:
    """A manifest of each partition's runs as (folder name, compaction level), oldest first."""

    number: int = -1
    parts: dict[str, list[tuple[str, int]]] = field(default_factory=dict)
    note: str | None = None


class KeyedTable:
    """A single-writer table with one row per ``key``, partitioned by the key expression ``part``.

    Each version is a small manifest listing its data folders. It is committed atomically, so an
    interrupted job leaves the table readable. Streams use their batch ID as the version. A retried
    batch reads the same prior snapshot and its write is skipped, giving exactly-once updates.

    The writer deletes only the superseded folders that it created itself.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        part: Column | None = None,
        merge_every: int = 8,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)
        self.key = list(key)
        self.part = lit(0) if part is None else part
        self.merge_every = merge_every
        self._values = [name for name in self.schema.names if name not in self.key]
        self._stored = StructType.fromDDL(
            f"{schema}, _deleted boolean, _version bigint"
        )
        self._logged = 0
        self._own: dict[filesystem.ManagedFolder, int] = {}

    def read(
        self, before: int | None = None, near: DataFrame | None = None
    ) -> DataFrame:
        """Read the latest snapshot, or the last one preceding version ``before``.

        If ``near`` is given, prune the scan to the partitions that its rows map to.
        """
        return self._current(self._version(before), near)

    def lookup(self, keys_df: DataFrame, before: int | None = None) -> DataFrame:
        """Return the rows that match ``keys_df`` on whichever key columns it contains.

        Those columns must be sufficient to determine the partition.
        """
        keys_df = keys_df.select(
            *[name for name in self.key if name in keys_df.columns]
        )
        return self._current(self._version(before), keys_df, keys_df.distinct())

    def next_version(self) -> int:
        """Return the default version number for the next write, which is 0 for a new table."""
        return self._version().number + 1

    def note(self) -> str | None:
        """Return the note stored with the latest version."""
        return self._version().note

    def replace(self, df: DataFrame, version: int | None = None) -> None:
        """Overwrite the entire table with ``df``."""
        self._write(
            df.withColumn("_deleted", lit(False)), version, None, onto=_Version()
        )

    def upsert(
        self,
        df: DataFrame,
        version: int | None = None,
        *,
        delete: DataFrame | None = None,
        note: str | None = None,
    ) -> None:
        """Upsert ``df`` and delete the keys in ``delete``. Keys must be unique across both."""
        changes_df = df.select(*self.schema.names, lit(False).alias("_deleted"))
        if delete is not None:
            tombstones_df = delete.select(*self.key, lit(True).alias("_deleted"))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        self._write(changes_df, version, note, onto=self._version())

    def release_old_versions(self, retain: int = 0) -> None:
        """Delete this writer's folders that the last ``retain + 1`` versions do not reference."""
        for folder, last_used in list(self._own.items()):
            if last_used < self._logged - retain:
                folder.remove()
                del self._own[folder]

    def superseded_folders(self) -> list[str]:
        """List folders the latest version does not reference, e.g. those from earlier job runs."""
        referenced = {
            name for runs in self._version().parts.values() for name, _ in runs
        }
        folders = filesystem.glob(self.spark, f"{self.path}/data/*")
        return [
            folder for folder in folders if folder.rpartition("/")[2] not in referenced
        ]

    def _settle(self, changes_df: DataFrame) -> DataFrame:
        """Deduplicate by key, keeping the change with the highest version."""
        latest = max_by(struct(*self._values, "_deleted", "_version"), "_version")
        return (
            changes_df.groupBy(*self.key)
            .agg(latest.alias("_row"))
            .select(*self.key, "_row.*")
        )

    def _current(
        self,
        version: _Version,
        near: DataFrame | None,
        keys_df: DataFrame | None = None,
    ) -> DataFrame:
        partitions = version.parts
        if near is not None and len(partitions) > 1:
            partition_ids = {
                str(part) for (part,) in near.select(self.part).distinct().collect()
            }
            partitions = {
                part: runs for part, runs in partitions.items() if part in partition_ids
            }
        df = self._scan(partitions)
        if keys_df is not None:
            df = join_null_safe(df, keys_df, keys_df.columns, "left_semi")
        if any(len(runs) > 1 for runs in partitions.values()):
            df = self._settle(df)
        return df.filter(~col("_deleted")).select(*self.schema.names)

    def _scan(self, partitions: dict[str, list]) -> DataFrame:
        paths = [
            f"{self.path}/data/{name}/part={part}"
            for part in partitions
            for name, _ in partitions[part]
        ]
        if not paths:
            return empty_dataframe(self.spark, self._stored)
        return self.spark.read.schema(self._stored).parquet(
            *paths, recursiveFileLookup=True
        )

    def _write(
        self,
        changes_df: DataFrame,
        version: int | None,
        note: str | None,
        onto: _Version,
    ) -> None:
        latest_version = self._version().number
        version = latest_version + 1 if version is None else version
        if version < latest_version:
            raise ValueError(
                f"{self.path} is already at version {latest_version}, past {version}: "
                "it belongs to a stream with another progress folder"
            )
        if version == latest_version:
            return
        partitions = {part: list(runs) for part, runs in onto.parts.items()}
        df = changes_df.withColumn("_version", lit(version).cast("bigint"))
        level = 0
        while runs_to_compact := self._add_run(df, partitions, level):
            df = self._settle(self._scan(runs_to_compact))
            level = level + 1
            # A tombstone is only needed while an older run may still contain its key.
            has_older = self.part.isin(
                [int(part) for part in runs_to_compact if partitions[part]]
            )
            df = df.filter(has_older | ~col("_deleted"))
        self._commit(
            _Version(
                version, {part: runs for part, runs in partitions.items() if runs}, note
            )
        )

    def _add_run(
        self, df: DataFrame, partitions: dict[str, list], level: int
    ) -> dict[str, list]:
        """Write ``df`` as a new run in ``partitions``, then pop and return the runs to compact."""
        folder = filesystem.ManagedFolder(self.spark, f"{self.path}/data")
        self._own[folder] = self._logged
        run_df = df.select(*self._stored.names, self.part.alias("part"))
        run_df.hint("rebalance", "part").write.partitionBy("part").parquet(
            folder.path, "append"
        )
        runs_to_compact = {}
        for path in filesystem.glob(self.spark, f"{folder.path}/part=*"):
            part = path.rpartition("=")[2]
            runs = partitions[part] = [*partitions.get(part, []), (folder.name, level)]
            if sum(run_level == level for _, run_level in runs) >= self.merge_every:
                runs_to_compact[part] = [run for run in runs if run[1] == level]
                partitions[part] = [run for run in runs if run[1] != level]
        return runs_to_compact

    def _commit(self, version: _Version) -> None:
        manifest_path = f"{self.path}/_log/{self._logged}"
        filesystem.write_text_atomically(
            self.spark, manifest_path, json.dumps(asdict(version))
        )
        self._logged += 1
        referenced = {name for runs in version.parts.values() for name, _ in runs}
        self._own |= {
            folder: self._logged for folder in self._own if folder.name in referenced
        }
        self.release_old_versions(_RETAINED_VERSIONS)

    def _version(self, before: int | None = None) -> _Version:
        """Load the latest manifest, or the last one preceding version ``before``.

        Log entries are numbered consecutively, so an exponential search finds the last one without
        listing the folder.
        """
        step = 1
        while step:
            if filesystem.exists(
                self.spark, f"{self.path}/_log/{self._logged + step - 1}"
            ):
                self._logged, step = self._logged + step, step * 2
            else:
                step //= 2
        for log_index in reversed(range(self._logged)):
            manifest_json = filesystem.read_text(
                self.spark, f"{self.path}/_log/{log_index}"
            )
            version = _Version(**json.loads(manifest_json))
            if before is None or version.number < before:
                return version
        return _Version()


class CounterTable(KeyedTable):
    """A keyed table whose upserts increment counters, so a trigger need not read existing rows.

    Columns prefixed with ``peak_`` are aggregated with max instead of sum.
    """

    def _settle(self, changes_df: DataFrame) -> DataFrame:
        max_cols = [
            "_deleted",
            "_version",
            *[n for n in self._values if n.startswith("peak_")],
        ]
        return changes_df.groupBy(*self.key).agg(
            *[F.max(name).alias(name) for name in max_cols],
            *[F.sum(name).alias(name) for name in self._values if name not in max_cols],
        )
