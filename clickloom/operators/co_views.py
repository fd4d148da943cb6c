"""Product co-occurrence within sessions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct

from clickloom.operators.overlaps import count_overlaps
from clickloom.operators.sessions import (
    GAP_S,
    SESSION_KEYS,
    SLOT_KEYS,
    aggregate_click_slots,
    assign_span_session_ids,
    time_slot,
)
from clickloom.workspace import materialize


def find_co_viewed_products(
    clicks: DataFrame, top_n: int = 5, min_shared_sessions: int = 2, gap_s: int = GAP_S
) -> DataFrame:
    """For each product, find the ``top_n`` other products that share the most sessions with it.

    ``lift`` is the ratio of that count to the count expected under independence. Every row of
    ``clicks`` must have a user, a category and a timestamp. Long sessions are not truncated.
    """
    slots = assign_span_session_ids(
        aggregate_click_slots(clicks, gap_s=gap_s), gap_s=gap_s
    )
    session_products = materialize(
        clicks.select(*SESSION_KEYS, time_slot(gap_s).alias("slot"), "product")
        .distinct()
        .join(slots, list(SLOT_KEYS), "left")
        .select(
            col("category").alias("scope"),
            "user_id",
            "session_id",
            col("product").alias("member"),
        )
        .distinct()
    )
    memberships = session_products.filter(col("member").isNotNull())
    product_counts = memberships.groupBy("scope", "member").agg(
        count("*").cast("double").alias("seen")
    )
    session_counts = session_products.groupBy("scope").agg(
        count_distinct("user_id", "session_id").alias("all")
    )
    expected_count = col("seen") * col("other_seen") / col("all")
    return (
        count_overlaps(
            memberships, ["user_id", "session_id"], min_shared_sessions, top_n
        )
        .join(product_counts, ["scope", "member"])
        .join(product_counts.toDF("scope", "other", "other_seen"), ["scope", "other"])
        .join(session_counts, "scope")
        .select(
            col("scope").alias("category"),
            col("member").alias("product"),
            col("other").alias("other_product"),
            "pair_rank",
            col("shared").alias("together"),
            (col("shared") / expected_count).alias("lift"),
        )
    )
