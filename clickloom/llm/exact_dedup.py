"""Exact deduplication with separate handling of heavy hitters, using only the DataFrame API.

A Misra-Gries summary finds candidate frequent digests, and a second pass counts them exactly. The
canonical row of each is broadcast, so their duplicates are resolved map-side. Only the remaining
digests are shuffled, and none can account for more than ``1 / (counters + 1)`` of the rows.

Texts are compared after collapsing each run of ASCII whitespace to one space; null equals empty.
The smallest ``doc_id`` is kept, with null ids ranked last. If rows tie, as identical rows do,
exactly one is kept.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    lower,
    monotonically_increasing_id,
    row_number,
    sha2,
    struct,
    transform,
    unhex,
)

from clickloom.llm.columns import seniority, collapse_whitespace, wrap_rows
from clickloom.llm.storage import checkpoint_rows
from clickloom.workspace import temporary_folder

# Spark's freqItems supports at most 10,000 counters.
COUNTERS = 4096


def find_exact_duplicates(docs: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    Empty input gives an empty result, and other columns are ignored. No text is shuffled.
    """
    digests = checkpoint_rows(_compute_row_digests(docs))
    joined = digests.join(
        broadcast(find_heavy_hitters(digests, counters)), "digest", "left"
    )
    frequent = joined.filter(col("winner").isNotNull())
    window = Window.partitionBy("digest")
    infrequent = joined.filter(col("winner").isNull()).withColumns(
        {"winner": F.min("place").over(window), "group_size": count("*").over(window)}
    )
    return frequent.unionByName(infrequent).select(
        "place.doc_id",
        col("winner.doc_id").alias("keep_id"),
        "group_size",
        (col("place.row_no") == col("winner.row_no")).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """Keep one unmodified row per duplicate group, preserving all columns regardless of name."""
    with temporary_folder(docs.sparkSession) as temp_dir:
        heavy_hitters = find_heavy_hitters(
            checkpoint_rows(_compute_row_digests(docs), f"{temp_dir}/digests"), counters
        )
    window = Window.partitionBy("digest").orderBy("seniority", "row.text")
    return (
        wrap_rows(docs, digest=_digest(), seniority=seniority())
        .join(broadcast(heavy_hitters), "digest", "left")
        .filter(col("winner").isNull() | (col("seniority") == col("winner.seniority")))
        .withColumn("rank", row_number().over(window))
        .filter(col("rank") == 1)
        .select("row.*")
    )


def find_heavy_hitters(digests: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """Find digests that occur in more than ``1 / (counters + 1)`` of the rows.

    Returns each ``digest`` with its canonical row (``winner``) and ``group_size``. There are at
    most ``counters`` of them, which bounds the broadcast size. ``freqItems`` is Spark's mergeable
    Misra-Gries summary: it may return false positives but has no false negatives. It treats equal
    binary values as distinct, so digests are passed as hex strings.
    """
    summary = digests.select(F.hex("digest").alias("hex")).freqItems(
        ["hex"], support=1 / counters
    )
    candidates = summary.select(
        explode(transform("hex_freqItems", unhex)).alias("digest")
    )
    min_group_size = max(digests.count() // (counters + 1) + 1, 2)
    return checkpoint_rows(
        digests.join(broadcast(candidates), "digest", "left_semi")
        .groupBy("digest")
        .agg(F.min("place").alias("winner"), count("*").alias("group_size"))
        .filter(col("group_size") >= min_group_size)
    )


def _digest() -> Column:
    return unhex(sha2(collapse_whitespace(), 256))


def _compute_row_digests(docs: DataFrame) -> DataFrame:
    """Compute each row's ``digest`` and unique sort key (``place``).

    Checkpoint the result to keep the generated row numbers stable.
    """
    row_no = monotonically_increasing_id().alias("row_no")
    sort_key = struct(seniority().alias("seniority"), row_no, "doc_id")
    return docs.select(_digest().alias("digest"), sort_key.alias("place"))
