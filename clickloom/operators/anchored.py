"""Fixed-length sessions, each starting at the first click at least ``length_s`` after the last start.

Each session start depends on the previous one, so window functions cannot compute them, and a shared
login may have no inactivity gap to split on. The work is instead parallelized over one-hour blocks:

1. Compute each block's *routes* (state transitions). For every click that could be the block's
   first session start, a route records the resulting session count and last session start in the
   block. Adjacent clicks with the same outcome share a route.
2. Scan each key's routes in a single streaming pass to select the one that applies to each block.
3. Assign the clicks in each block to sessions, using the session start that precedes the block.

A block holds one entry per distinct millisecond, so its size is bounded by its duration rather than
by traffic. That is up to 3.6 million per hour; reduce ``block_s`` if a hot key may approach this.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    arrow_udf,
    col,
    collect_list,
    element_at,
    inline_outer,
    lit,
    posexplode_outer,
    row_number,
    size,
    sort_array,
    struct,
    timestamp_millis,
    unix_millis,
    when,
)

from clickloom.functions.columns import floor_to
from clickloom.functions.times import HOUR, format_utc
from clickloom.operators.sessions import SESSION_KEYS
from clickloom.shipping import register_module_by_value
from clickloom.workspace import Materializer

register_module_by_value(__name__)

LENGTH_S = 300

# ``key`` wraps the key columns in a struct, which makes joins on them null-safe.
_BLOCK_KEYS = ["block", "key"]
_ROUTES_TYPE = (
    "array<struct<latest_entry: bigint, last_start: bigint, sessions: bigint>>"
)


def sessionize_clicks_anchored(
    clicks: DataFrame,
    keys: Sequence[str] = SESSION_KEYS,
    length_s: int = LENGTH_S,
    block_s: int = HOUR,
) -> DataFrame:
    """Sessionize clicks, returning one row per key and distinct millisecond of ``event_time``.

    ``event_count`` is the number of clicks at that time. Within each key, ``session_no`` starts at
    0 and ``row_no`` at 1. Clicks with a null timestamp are ignored.
    """
    return sessionize_counts_anchored(
        clicks.withColumn("event_count", lit(1)), keys, length_s, block_s
    )


def sessionize_counts_anchored(
    click_counts: DataFrame,
    keys: Sequence[str] = SESSION_KEYS,
    length_s: int = LENGTH_S,
    block_s: int = HOUR,
    keep: Materializer | None = None,
) -> DataFrame:
    """Like :func:`sessionize_clicks_anchored`, but each row represents ``event_count`` clicks.

    The blocks are read twice. If ``click_counts`` comes from a cached table, pass a materializer
    from ``workspace.keeping`` as ``keep`` to avoid recomputing them.
    """
    if length_s <= 0:
        raise ValueError("the session length must be positive")
    length_ms = length_s * 1000
    block_ms = block_s * 1000
    blocks = (
        click_counts.filter(col("event_time").isNotNull())
        .groupBy(*keys, unix_millis("event_time").alias("ms"))
        .agg(F.sum("event_count").alias("event_count"))
        .groupBy(floor_to("ms", block_ms).alias("block"), struct(*keys).alias("key"))
        .agg(sort_array(collect_list(struct("ms", "event_count"))).alias("moments"))
    )
    if keep is not None:
        blocks = keep(blocks)

    def accumulate_session_starts(starts: Column, ms: Column) -> Column:
        is_new_session = ms >= element_at(starts, -1) + length_ms
        return when(is_new_session, array_append(starts, ms)).otherwise(starts)

    return (
        blocks.join(
            _compute_block_entry_states(blocks, length_ms, block_ms),
            _BLOCK_KEYS,
            "left",
        )
        .withColumn(
            "starts",
            aggregate("moments.ms", array("start_before"), accumulate_session_starts),
        )
        .select("*", posexplode_outer("moments").alias("position", "moment"))
        .withColumn(
            "begun", F.filter("starts", lambda start: start <= col("moment.ms"))
        )
        .select(
            "key.*",
            timestamp_millis("moment.ms").alias("event_time"),
            "moment.event_count",
            (col("sessions_before") + size("begun") - 2).alias("session_no"),
            timestamp_millis(element_at("begun", -1)).alias("session_start"),
            (col("rows_before") + col("position") + 1).alias("row_no"),
        )
    )


def session_timeline(
    clicks: DataFrame, user_id: str, category: str, length_s: int = LENGTH_S
) -> DataFrame:
    """Return a user's sorted click times in one category, with the session start and running end."""
    user_clicks = clicks.filter(
        (col("user_id") == user_id) & (col("category") == category)
    )
    return (
        sessionize_clicks_anchored(user_clicks, length_s=length_s)
        .select(
            *SESSION_KEYS,
            "event_time",
            "row_no",
            "session_no",
            format_utc("session_start").alias("session_start"),
            format_utc("event_time").alias("session_end"),
        )
        .orderBy("event_time")
    )


def _compute_block_entry_states(
    blocks: DataFrame, length_ms: int, block_ms: int
) -> DataFrame:
    """Compute the last session start and the cumulative session and row counts before each block."""
    routes_udf = arrow_udf(
        lambda times: _list_routes(times, length_ms, block_ms), _ROUTES_TYPE
    )
    key_window = Window.partitionBy("key").orderBy("latest_entry")
    routes = (
        blocks.withColumn("routes", routes_udf("moments.ms"))
        .select(*_BLOCK_KEYS, size("moments").alias("rows"), inline_outer("routes"))
        .withColumn("opens_key", row_number().over(key_window) == 1)
        .sortWithinPartitions("key", "latest_entry")
    )
    key_schema = routes.select(*_BLOCK_KEYS).schema.toDDL()
    return routes.mapInArrow(
        partial(_follow_routes, length_ms=length_ms),
        f"{key_schema}, start_before bigint, sessions_before bigint, rows_before bigint",
    )


def _list_routes(blocks: pa.ListArray, length_ms: int, block_ms: int) -> pa.ListArray:
    """Compute each block's routes from its sorted timestamps, vectorized across the batch."""
    times = blocks.flatten().to_numpy()
    block_sizes = blocks.value_lengths().to_numpy()
    block_indices = np.repeat(np.arange(len(blocks)), block_sizes)
    block_ends = np.cumsum(block_sizes)

    # Concatenate the blocks on one timeline so a single search finds every next session start.
    offset_ms = times % block_ms
    timeline = block_indices * block_ms + offset_ms
    next_indices = np.searchsorted(timeline, timeline + length_ms)
    next_indices = np.where(
        next_indices < block_ends[block_indices], next_indices, np.arange(len(times))
    )

    # An earlier session extends less than length_ms into the block, limiting candidate first starts.
    is_candidate = np.roll(offset_ms < length_ms, 1)
    is_candidate[block_ends - block_sizes] = True
    entry_indices = np.flatnonzero(is_candidate)

    last_indices = entry_indices
    session_counts = np.ones(len(entry_indices), dtype=np.int64)
    while (has_next := next_indices[last_indices] != last_indices).any():
        session_counts += has_next
        last_indices = next_indices[last_indices]

    is_run_end = (np.diff(last_indices, append=-1) != 0) | (
        np.diff(session_counts, append=-1) != 0
    )
    routes = pa.StructArray.from_arrays(
        [
            times[entry_indices[is_run_end]],
            times[last_indices[is_run_end]],
            session_counts[is_run_end],
        ],
        ["latest_entry", "last_start", "sessions"],
    )
    route_offsets = np.searchsorted(
        block_indices[entry_indices[is_run_end]], np.arange(len(blocks) + 1)
    )
    return pa.ListArray.from_arrays(route_offsets, routes)


def _follow_routes(
    batches: Iterator[pa.RecordBatch], length_ms: int
) -> Iterator[pa.RecordBatch]:
    """Scan routes sorted by key and time in constant memory, emitting each block's entry state."""
    column_names = (
        "opens_key",
        "block",
        "rows",
        "latest_entry",
        "last_start",
        "sessions",
    )
    current_block = session_start = total_sessions = total_rows = None
    for batch in batches:
        positions, states = [], []
        routes = zip(
            *(batch[name].to_numpy(False).tolist() for name in column_names),
            strict=True,
        )
        for position, (
            is_new_key,
            block,
            row_count,
            latest_entry,
            last_start,
            session_count,
        ) in enumerate(routes):
            if is_new_key:
                current_block = None
                session_start = block - length_ms
                total_sessions = 0
                total_rows = 0
            if block != current_block:
                positions.append(position)
                states.append((session_start, total_sessions, total_rows))
                current_block = block
                total_rows = total_rows + row_count
            if latest_entry >= session_start + length_ms:
                session_start = last_start
                total_sessions = total_sessions + session_count
        if positions:
            yield pa.record_batch(
                [
                    *batch.select(_BLOCK_KEYS).take(positions).columns,
                    *np.array(states).T,
                ],
                [*_BLOCK_KEYS, "start_before", "sessions_before", "rows_before"],
            )
