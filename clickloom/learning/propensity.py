"""Add-to-cart propensity scoring based on the first three clicks of a session."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, log1p, row_number

from clickloom.functions.columns import is_true
from clickloom.functions.times import seconds_between
from clickloom.learning.logistic import fit_logistic
from clickloom.operators.journeys import ADD_TO_CART
from clickloom.operators.sessions import (
    GAP_S,
    SESSION_ID_KEYS,
    SESSION_KEYS,
    SLOT_KEYS,
    aggregate_click_slots,
    assign_span_session_ids,
    time_slot,
)
from clickloom.workspace import materialize

OPENING_CLICKS = 3

# Event types that signal interest or disinterest, keyed by the name of their count feature.
_SIGNALS = {
    "stock_checks": "check stock",
    "price_watches": "watch price",
    "upvotes": "upvote",
    "downvotes": "downvote",
    "dismissals": "hide details",
}


def extract_opening_features(clicks: DataFrame, gap_s: int = GAP_S) -> DataFrame:
    """Extract features from the first ``OPENING_CLICKS`` clicks of each session.

    Sessions with fewer clicks, or with an add-to-cart event among those clicks, are excluded. The
    ``carted`` label indicates whether an add-to-cart event occurred later in the session.
    """
    sort_keys = ["event_time", "product", "event_type"]
    is_cart = is_true(col("event_type") == ADD_TO_CART)
    slots = assign_span_session_ids(
        aggregate_click_slots(clicks, bool_or(is_cart).alias("carted"), gap_s=gap_s),
        gap_s=gap_s,
    ).withColumn("carted", F.max("carted").over(Window.partitionBy(*SESSION_ID_KEYS)))

    def select_first_clicks(df: DataFrame, keys: tuple[str, ...]) -> DataFrame:
        position = row_number().over(Window.partitionBy(*keys).orderBy(*sort_keys))
        return df.withColumn("position", position).filter(
            col("position") <= OPENING_CLICKS
        )

    candidates = select_first_clicks(
        clicks.withColumn("slot", time_slot(gap_s)), SLOT_KEYS
    )
    return (
        select_first_clicks(candidates.join(slots, list(SLOT_KEYS)), SESSION_ID_KEYS)
        .groupBy(*SESSION_ID_KEYS, "carted")
        .agg(
            F.min("event_time").alias("session_start"),
            seconds_between(F.min("event_time"), F.max("event_time")).alias(
                "opening_s"
            ),
            count_if(~is_cart).alias("browsing_clicks"),
            *[
                count_if(col("event_type") == event_type).alias(name)
                for name, event_type in _SIGNALS.items()
            ],
        )
        .filter(col("browsing_clicks") == OPENING_CLICKS)
    )


def score_cart_propensity(
    clicks: DataFrame, train_before: Column, gap_s: int = GAP_S
) -> DataFrame:
    """Train on eligible sessions that start before ``train_before`` and score the rest."""
    sessions = materialize(extract_opening_features(clicks, gap_s))
    features = {
        **{name: col(name) for name in _SIGNALS},
        "opening_s": log1p("opening_s"),
    }
    is_training = col("session_start") < train_before
    model = fit_logistic(sessions.filter(is_training), features, "carted")
    return sessions.filter(~is_training).select(
        *SESSION_KEYS,
        "session_start",
        "carted",
        model.score(features).alias("cart_score"),
    )
