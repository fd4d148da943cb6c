"""Frequent sequential pattern mining over session actions, using prefix growth (PrefixSpan).

A session on a shared login can contain millions of clicks, but few of them contribute a new short
pattern. Long sessions are first pruned of redundant clicks, per slot and then per session. A pruned
session contains exactly the same patterns, and its size is bounded by its distinct event types.

Identical sequences are then deduplicated and searched in the task that reads them, so only counts
are shuffled. Spark's built-in PrefixSpan would collect all sessions sharing a prefix in one task.
"""

from collections.abc import Iterator, Sequence
from functools import partial, reduce
from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_position,
    broadcast,
    col,
    collect_list,
    concat,
    count,
    dense_rank,
    element_at,
    explode,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    reverse,
    size,
    sort_array,
    struct,
    transform,
)

from clickloom.functions.columns import let
from clickloom.operators.sessions import (
    GAP_S,
    SESSION_ID_KEYS,
    SESSION_KEYS,
    SLOT_KEYS,
    aggregate_click_slots,
    assign_span_session_ids,
    time_slot,
)
from clickloom.shipping import register_module_by_value
from clickloom.workspace import materialize, temporary_folder

register_module_by_value(__name__)

# Sessions with at most this many clicks are cheaper to search directly than to prune first.
_MAX_SHORT_SESSION_ACTIONS = 64


def mine_action_patterns(
    clicks: DataFrame,
    min_support_percent: float = 1,
    max_steps: int = 5,
    gap_s: int = GAP_S,
) -> DataFrame:
    """Find event type patterns of two or more steps in at least ``min_support_percent`` of sessions.

    A session contains a pattern if the steps occur at strictly increasing times; they need not be
    adjacent. Every row of ``clicks`` must have a user, a category and a timestamp.
    """
    with temporary_folder(clicks.sparkSession) as temp_dir:
        slots = assign_span_session_ids(
            aggregate_click_slots(clicks, gap_s=gap_s), gap_s=gap_s
        )
        session_window = Window.partitionBy(*SESSION_ID_KEYS)
        slots = materialize(
            slots.withColumn("slot_no", monotonically_increasing_id()).select(
                *SLOT_KEYS,
                F.min("slot_no").over(session_window).alias("session"),
                (
                    F.sum("event_count").over(session_window)
                    > _MAX_SHORT_SESSION_ACTIONS
                ).alias("is_long"),
            ),
            f"{temp_dir}/slots",
        )
        session_count = slots.select("session").distinct().count()
        actions = _get_session_actions(clicks, slots, max_steps, gap_s)
        sequences = materialize(
            _deduplicate_sequences(actions), f"{temp_dir}/sequences"
        )
        # Sessions without actions have no sequence, but still count towards the support threshold.
        min_support = max(ceil(session_count * min_support_percent / 100), 1)
        return materialize(
            _find_frequent_patterns(sequences, min_support, max_steps, temp_dir)
            .filter(size("steps") >= 2)
            .select(
                *[get("steps", i).alias(f"step_{i + 1}") for i in range(max_steps)],
                "sessions",
                (col("sessions") / max(session_count, 1)).alias("session_share"),
            )
        )


def _get_session_actions(
    clicks: DataFrame, slots: DataFrame, max_steps: int, gap_s: int
) -> DataFrame:
    """Return the distinct actions per ``session``, pruning redundant ones from long sessions."""
    actions = (
        clicks.select(*SESSION_KEYS, "event_time", "event_type").dropna().distinct()
    )
    actions = actions.withColumn("slot", time_slot(gap_s)).join(slots, list(SLOT_KEYS))
    is_long = col("is_long")
    columns = ("session", "slot", "event_time", "event_type")
    pruned = actions.filter(is_long).select(*columns)
    for group_keys in (["session", "slot"], ["session"]):
        pruned = _prune_redundant_actions(pruned, group_keys, max_steps)
    return actions.filter(~is_long).select(*columns).union(pruned)


def _deduplicate_sequences(actions: DataFrame) -> DataFrame:
    """Return each distinct sequence of ``actions``, with its session count in ``copies``.

    For each action, ``later`` holds the number of actions with a strictly later timestamp.
    """

    def count_later_actions(times: Column) -> Column:
        counts = transform(
            times, lambda time: (array_position(times, time) - 1).cast("int")
        )
        return reverse(counts)

    latest_first = sort_array(
        collect_list(struct("event_time", "event_type")), asc=False
    )
    return (
        actions.repartition("session")
        .groupBy("session")
        .agg(latest_first.alias("latest_first"))
        .select(
            reverse("latest_first.event_type").alias("actions"),
            let(col("latest_first.event_time"), count_later_actions).alias("later"),
        )
        .groupBy("actions", "later")
        .agg(count("*").alias("copies"))
    )


def _find_frequent_patterns(
    sequences: DataFrame, min_support: int, max_steps: int, temp_dir: str
) -> DataFrame:
    """Find the patterns in at least ``min_support`` sessions, one pattern length per pass.

    A match consists of a sequence, the id of a frequent ``prefix`` it contains, and the earliest
    ``position`` from which that prefix can be extended. Matches are numerous but cheap to compute,
    so each pass recomputes them.
    """
    transitions = materialize(
        _build_transitions(sequences, min_support), f"{temp_dir}/moves"
    )
    empty_prefix_id = lit(0).cast("bigint")
    matches = transitions.withColumns({"prefix": empty_prefix_id, "position": lit(0)})
    prefixes = transitions.sparkSession.range(1).select(
        empty_prefix_id.alias("prefix"), array().cast("array<string>").alias("steps")
    )
    patterns_by_length = []
    for length in range(1, max_steps + 1):
        candidates = matches.select(
            "moves", "copies", "prefix", inline(get("moves", "position"))
        )
        frequent = materialize(
            candidates.groupBy("prefix", "step")
            .agg(F.sum("copies").alias("sessions"))
            .filter(col("sessions") >= min_support)
            .join(prefixes, "prefix")
            .withColumn("steps", concat("steps", array("step")))
            .withColumn("number", monotonically_increasing_id()),
            f"{temp_dir}/patterns-{length}",
        )
        patterns_by_length.append(frequent.select("steps", "sessions"))
        prefix_id = col("number").alias("prefix")
        prefixes = frequent.select(prefix_id, "steps")
        frequent_matches = candidates.join(frequent, ["prefix", "step"])
        matches = frequent_matches.select("moves", "copies", prefix_id, "position")
    return reduce(DataFrame.union, patterns_by_length)


def _build_transitions(sequences: DataFrame, min_support: int) -> DataFrame:
    """For each sequence index, list each remaining frequent ``step`` and the ``position`` after it."""
    frequent_types = (
        sequences.select("copies", explode(array_distinct("actions")).alias("kind"))
        .groupBy("kind")
        .agg(F.sum("copies").alias("sessions"))
        .filter(col("sessions") >= min_support)
        .agg(collect_list("kind").alias("kinds"))
    )
    sequence_length = size("actions")

    def build_suffix_transitions(suffix: Column) -> Column:
        def build_transition(step: Column) -> Column:
            index_from_end = array_position(suffix, step).cast("int") - size(suffix) - 1
            position = sequence_length - element_at("later", index_from_end)
            return struct(step.alias("step"), position.alias("position"))

        return transform(array_intersect("kinds", suffix), build_transition)

    transitions = transform(
        "actions",
        lambda _, i: let(
            F.slice("actions", i + 1, sequence_length), build_suffix_transitions
        ),
    )
    return sequences.crossJoin(broadcast(frequent_types)).select(
        transitions.alias("moves"), "copies"
    )


def _prune_redundant_actions(
    actions: DataFrame, group_keys: Sequence[str], max_steps: int
) -> DataFrame:
    """Keep only the actions that complete a new pattern of up to ``max_steps`` in their group."""
    time_rank = dense_rank().over(Window.partitionBy(*group_keys).orderBy("event_time"))
    row_number = F.row_number().over(
        Window.partitionBy(*group_keys).orderBy("event_time")
    )
    ranked = actions.withColumns({"moment": time_rank, "place": row_number})
    prune_batches = partial(_prune_action_batches, max_steps=max_steps)
    return ranked.sortWithinPartitions(*group_keys, "place").mapInArrow(
        prune_batches, actions.schema
    )


def _prune_action_batches(
    batches: Iterator[pa.RecordBatch], max_steps: int
) -> Iterator[pa.RecordBatch]:
    """Filter sorted actions by tracking the shortest new pattern each event type would complete.

    The length is 1 for an unseen event type. Otherwise it is one more than the length of the
    shortest new pattern since that type last occurred, so memory usage does not grow with group
    size.
    """
    min_lengths, current_lengths, current_rank = {}, {}, None
    for batch in batches:
        keep_mask = []
        columns = (
            batch[name].to_numpy(False).tolist()
            for name in ("place", "moment", "event_type")
        )
        for row_number, time_rank, action in zip(*columns, strict=True):
            if row_number == 1:
                min_lengths, current_lengths = {}, {}
            elif time_rank != current_rank:
                extended_length = min(current_lengths.values()) + 1
                min_lengths = {
                    event_type: min(length, extended_length)
                    for event_type, length in min_lengths.items()
                }
                min_lengths, current_lengths = (
                    min_lengths | dict.fromkeys(current_lengths, extended_length),
                    {},
                )
            current_rank, current_lengths[action] = time_rank, min_lengths.get(
                action, 1
            )
            keep_mask.append(current_lengths[action] <= max_steps)
        yield batch.drop_columns(["moment", "place"]).filter(keep_mask)
