"""Streaming source for lines appended to text files. Spark's file source only detects new files."""

import json
import sys
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

from clickloom import filesystem
from clickloom.shipping import register_module_by_value

register_module_by_value(__name__)

BLOCK_BYTES = 16 << 20

_LOOK_BACK_BYTES = 4096


@dataclass(frozen=True)
class TriggerLimit:
    """A rate limit of ``max_bytes`` per trigger. Remaining data is deferred to the next trigger.

    Spark does not pass a restarted query's offset to a Python source, so it is read from the
    query's ``checkpoint`` folder. With ``availableNow``, Spark runs only one batch for such a
    source, so use a limit only with a recurring trigger.
    """

    max_bytes: int
    checkpoint: str

    def options(self, spark: SparkSession) -> dict[str, int | str]:
        """Return source options with the byte limit and the query's last planned offset, if any."""
        offset_files = filesystem.glob(spark, f"{self.checkpoint}/offsets/[0-9]*")
        if not offset_files:
            return {"max_bytes": self.max_bytes}
        latest_file = max(offset_files, key=lambda path: int(path.rpartition("/")[2]))
        _version, _metadata, offset = filesystem.read_text(
            spark, latest_file
        ).splitlines()
        return {"max_bytes": self.max_bytes, "planned": offset}


def tail_files(
    spark: SparkSession,
    folder: str,
    block_bytes: int = BLOCK_BYTES,
    limit: TriggerLimit | None = None,
) -> DataFrame:
    """Stream lines from all new and growing files under ``folder``.

    The stream offset tracks the bytes read per file, and new bytes are read in parallel blocks. A
    line is emitted once its line feed has been written. The output has the columns of
    ``stream_lines`` plus each line's starting ``byte_offset``.
    The files are read by Arrow, so they must be on a mounted path or a store that Arrow can open.
    """
    spark.dataSource.register(TailSource)
    reader = spark.readStream.format(TailSource.name()).option(
        "block_bytes", block_bytes
    )
    return reader.load(
        filesystem.qualify_path(spark, folder), **limit.options(spark) if limit else {}
    )


class TailSource(DataSource):
    """The Python data source behind :func:`tail_files`."""

    @classmethod
    def name(cls) -> str:
        return "file_tail"

    def schema(self) -> str:
        return "path string, block_start bigint, line_text string, byte_offset bigint"

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return TailReader(
            self.options["path"],
            int(self.options["block_bytes"]),
            int(self.options.get("max_bytes", sys.maxsize)),
            json.loads(self.options.get("planned", "{}")).get("lengths", {}),
        )


class TailReader(DataSourceStreamReader):
    """Plans byte ranges from file sizes. A line belongs to the range containing its line feed."""

    def __init__(
        self, folder: str, block_bytes: int, max_bytes: int, planned: dict
    ) -> None:
        self.folder = folder.removeprefix("file:")
        self.block_bytes = block_bytes
        self.max_bytes = max_bytes
        self.planned = planned

    def initialOffset(self) -> dict:
        return {"lengths": {}}

    def latestOffset(self) -> dict:
        end_offsets, remaining_bytes = {}, self.max_bytes
        for path, size in sorted(self._file_sizes().items()):
            start_offset = _resume_offset(self.planned.get(path, 0), size)
            end_offsets[path] = min(size, start_offset + remaining_bytes)
            remaining_bytes -= end_offsets[path] - start_offset
        self.planned = end_offsets
        return {"lengths": end_offsets}

    def _file_sizes(self) -> dict[str, int]:
        arrow_fs, root = fs.FileSystem.from_uri(self.folder)
        sizes = {}
        for info in arrow_fs.get_file_info(fs.FileSelector(root, True, recursive=True)):
            path = info.path.removeprefix(root).lstrip("/")
            if info.is_file and not any(
                part.startswith(("_", ".")) for part in path.split("/")
            ):
                sizes[path] = info.size
        return sizes

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        task_ranges = [[]]
        remaining_bytes = self.block_bytes
        for path, end_offset in end["lengths"].items():
            start_offset = _resume_offset(start["lengths"].get(path, 0), end_offset)
            for block_start in range(start_offset, end_offset, self.block_bytes):
                size = min(self.block_bytes, end_offset - block_start)
                if size > remaining_bytes:
                    task_ranges.append([])
                    remaining_bytes = self.block_bytes
                task_ranges[-1].append((path, block_start, size))
                remaining_bytes -= size
        return [InputPartition(ranges) for ranges in task_ranges]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        arrow_fs, root = fs.FileSystem.from_uri(self.folder)
        for path, block_start, size in partition.value:
            with arrow_fs.open_input_file(f"{root}/{path}") as file:
                block_data, line_break, _ = file.read_at(size, block_start).rpartition(
                    b"\n"
                )
                if not line_break:
                    continue
                line_prefix = _read_partial_line(file, block_start)
            content = line_prefix + block_data
            lines = content.decode(errors="replace").split("\n")
            lf_offsets = np.flatnonzero(np.frombuffer(content, np.uint8) == ord("\n"))
            yield pa.record_batch(
                {
                    "path": pa.repeat(quote(path), len(lines)),
                    "block_start": pa.repeat(block_start, len(lines)),
                    "line_text": pa.array(lines, pa.string()),
                    "byte_offset": np.append(0, lf_offsets + 1)
                    + (block_start - len(line_prefix)),
                }
            )


def _resume_offset(offset: int, file_size: int) -> int:
    """Return ``offset``, or 0 if it is past the end of a file truncated by log rotation."""
    return offset if offset <= file_size else 0


def _read_partial_line(file: pa.NativeFile, end: int) -> bytes:
    """Read the bytes after the preceding line break, up to offset ``end``."""
    chunks = []
    while end > 0:
        start = max(end - _LOOK_BACK_BYTES, 0)
        _, line_break, chunk = file.read_at(end - start, start).rpartition(b"\n")
        chunks.append(chunk)
        end = 0 if line_break else start
    return b"".join(reversed(chunks))
