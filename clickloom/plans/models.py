"""Machine learning jobs, with time-based train/test splits to prevent data leakage."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from clickloom.learning import addresses
from clickloom.learning.features import build_address_profiles
from clickloom.learning.pauses import fit_pause_mixture
from clickloom.learning.propensity import score_cart_propensity
from clickloom.learning.recommender import recommend_items
from clickloom.operators.activity import (
    address_totals,
    assign_event_windows,
    aggregate_window_activity,
)
from clickloom.operators.sessions import filter_complete_clicks
from clickloom.sources.tables import read_table
from clickloom.workspace import materialize, new_temp_path

VERDICT_CUTOFF = date(2025, 3, 24)
CLICK_CUTOFF = datetime(2025, 3, 13, tzinfo=UTC)


def bot_classifier(
    spark: SparkSession, data_dir: str, train_before: date = VERDICT_CUTOFF
) -> DataFrame:
    """Train a bot classifier on verdicts before the cutoff, save it and score every IP."""
    profiles = materialize(
        build_address_profiles(read_table(spark, data_dir, "activity_events"))
    )
    verdicts = read_table(spark, data_dir, "ip_verdicts").filter(
        col("reviewed_on") < train_before
    )
    model = addresses.train_bot_model(profiles, verdicts)
    model.save(spark, f"{new_temp_path(spark, 'bot-model')}/model.json")
    return (
        addresses.score_bots(profiles, model)
        .join(verdicts, "ip", "left")
        .select(
            "ip", "calls", col("is_bot").isNotNull().alias("in_training"), "bot_score"
        )
    )


def bot_score_thresholds(
    spark: SparkSession, data_dir: str, train_before: date = VERDICT_CUTOFF
) -> DataFrame:
    """Compute the bot classifier's precision and recall at nine thresholds on held-out verdicts."""
    holdout = read_table(spark, data_dir, "ip_verdicts").filter(
        col("reviewed_on") >= train_before
    )
    return addresses.sweep_score_thresholds(
        bot_classifier(spark, data_dir, train_before), holdout
    )


def ip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an unsupervised anomaly score for each IP."""
    events = read_table(spark, data_dir, "activity_events")
    return addresses.score_anomalies(build_address_profiles(events))


def ip_behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group active IPs into five clusters by behaviour."""
    windowed_df = assign_event_windows(read_table(spark, data_dir, "activity_events"))
    return addresses.cluster_addresses(
        address_totals(aggregate_window_activity(windowed_df))
    )


def session_timeout_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate typical gaps within and between sessions to validate the five-minute timeout."""
    return fit_pause_mixture(
        filter_complete_clicks(read_table(spark, data_dir, "shop_events"))
    )


def session_cart_propensity(
    spark: SparkSession, data_dir: str, train_before: datetime = CLICK_CUTOFF
) -> DataFrame:
    """Predict each held-out session's add-to-cart probability from its first three clicks."""
    clicks = filter_complete_clicks(read_table(spark, data_dir, "shop_events"))
    return score_cart_propensity(clicks, lit(train_before))


def product_recommender(
    spark: SparkSession, data_dir: str, train_before: datetime = CLICK_CUTOFF
) -> DataFrame:
    """Recommend ten unseen products per user, training on clicks before the cutoff."""
    clicks = filter_complete_clicks(
        read_table(spark, data_dir, "shop_events"), "product"
    )
    return recommend_items(clicks.filter(col("event_time") < train_before))
