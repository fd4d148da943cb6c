"""Audit topic messages for schema drift, redeliveries and offset gaps."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_max,
    bit_count,
    bit_or,
    btrim,
    call_function,
    coalesce,
    col,
    count,
    greatest,
    inline,
    length,
    lit,
    pmod,
    regexp_extract_all,
    size,
    struct,
    when,
)

from clickloom.functions import json_text
from clickloom.functions.columns import floor_to, one_if
from clickloom.operators.messages import EVENT_FIELDS, is_plain_event
from clickloom.operators.ordering import with_previous

_OFFSETS_PER_WORD = 64
_OFFSETS_PER_CHUNK = 100_000 * _OFFSETS_PER_WORD


def profile_payload_fields(messages: DataFrame) -> DataFrame:
    """Profile top-level field names and types per topic, flagging those in the declared schema."""
    declared_fields = array(
        *[
            struct(lit(name).alias("field_name"), lit(json_type).alias("value_kind"))
            for name, json_type in EVENT_FIELDS.items()
        ]
    )
    inferred_fields = json_text.infer_field_types(json_text.decode_utf8("payload"))
    fields = when(is_plain_event("payload"), declared_fields).otherwise(inferred_fields)
    return (
        messages.select("topic", "arrived_at", inline(fields))
        .groupBy("topic", "field_name", "value_kind")
        .agg(
            count("*").alias("messages"),
            F.min("arrived_at").alias("first_seen"),
            F.max("arrived_at").alias("last_seen"),
        )
        .withColumn(
            "declared",
            array_contains(declared_fields, struct("field_name", "value_kind")),
        )
    )


def audit_offsets(messages: DataFrame) -> DataFrame:
    """Report the offset range, redeliveries and offset gaps for each topic partition.

    Offsets are packed into 64-bit bitmap words before the shuffle. A gap is then a run of zeros
    inside a word, or lies between the last offset of one word and the first of the next.
    """
    keys = ["topic", "partition_no"]
    offset = col("offset_no")
    bit = call_function(
        "shiftleft", lit(1).cast("bigint"), pmod(offset, _OFFSETS_PER_WORD)
    )
    bitmaps = messages.groupBy(
        *keys, floor_to(offset, _OFFSETS_PER_WORD).alias("word")
    ).agg(
        F.min(offset).alias("first_offset"),
        F.max(offset).alias("last_offset"),
        count("*").alias("deliveries"),
        bit_or(bit).alias("present"),
    )
    chunk = floor_to("word", _OFFSETS_PER_CHUNK)
    inner_gaps = regexp_extract_all(btrim(F.bin("present"), lit("0")), lit("(0+)"))
    gap_before = coalesce(col("first_offset") - col("previous.last_offset") - 1, lit(0))
    num_distinct = F.sum(bit_count("present"))
    return (
        with_previous(bitmaps, keys, ["word"], chunk, ["last_offset"])
        .groupBy(*keys)
        .agg(
            F.min("first_offset").alias("first_offset"),
            F.max("last_offset").alias("last_offset"),
            F.sum("deliveries").alias("deliveries"),
            (F.sum("deliveries") - num_distinct).alias("redeliveries"),
            (F.max("last_offset") - F.min("first_offset") + 1 - num_distinct).alias(
                "missing_offsets"
            ),
            F.sum(size(inner_gaps) + one_if(gap_before > 0)).alias("gaps"),
            F.max(greatest(length(array_max(inner_gaps)), gap_before)).alias(
                "longest_gap"
            ),
        )
    )
