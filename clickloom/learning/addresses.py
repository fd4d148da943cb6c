"""Model-based bot detection: classification, anomaly detection and clustering of IP addresses."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, lit, log, log1p, sqrt

from clickloom.learning.features import behaviour_features, standardize
from clickloom.learning.logistic import LogisticModel, fit_logistic
from clickloom.operators.ordering import with_row_no
from clickloom.operators.rule_tuning import confusion_matrices
from clickloom.workspace import materialize

# Use non-redundant features so that no single signal is overweighted in the distance.
_ANOMALY_FEATURES = (
    "calls",
    "click_share",
    "calls_per_minute",
    "categories_per_minute",
    "irregularity",
)


def train_bot_model(profiles: DataFrame, verdicts: DataFrame) -> LogisticModel:
    """Train a classifier on the address profiles that have a non-null ``is_bot`` label."""
    examples = profiles.join(verdicts.filter(col("is_bot").isNotNull()), "ip")
    return fit_logistic(examples, behaviour_features(), "is_bot")


def score_bots(profiles: DataFrame, model: LogisticModel) -> DataFrame:
    """Add ``bot_score``, between 0 and 1, to address profiles."""
    return profiles.withColumn("bot_score", model.score(behaviour_features()))


def sweep_score_thresholds(
    scored: DataFrame, verdicts: DataFrame, percents: Sequence[int] = range(10, 100, 10)
) -> DataFrame:
    """Compute precision and recall against ``verdicts`` at each ``min_score`` threshold.

    As with the fixed rules, an address without traffic is not flagged.
    """
    score = col("bot_score")
    predictions = {percent / 100: score >= percent / 100 for percent in percents}
    return confusion_matrices(
        verdicts.join(scored, "ip", "left"), predictions, "min_score"
    )


def score_anomalies(profiles: DataFrame, flag_percent: int = 5) -> DataFrame:
    """Score address profiles by the Euclidean norm of their feature z-scores.

    ``flagged`` marks the top ``flag_percent``, rounded up, with ties broken by ascending ``ip``.
    """
    profiles = materialize(profiles)
    features = behaviour_features()
    scaled, row_count = standardize(
        profiles, [features[name] for name in _ANOMALY_FEATURES]
    )
    distance = sqrt(sum(F.pow(z_score, 2) for z_score in scaled))
    scored = profiles.select("ip", "calls", F.round(distance, 9).alias("anomaly_score"))
    return (
        with_row_no(scored, [desc("anomaly_score"), "ip"])
        .withColumn("flagged", (col("row_no") - 1) * 100 < row_count * flag_percent)
        .drop("row_no")
    )


def cluster_addresses(
    totals: DataFrame, num_clusters: int = 5, min_calls: int = 10, seed: int = 0
) -> DataFrame:
    """Cluster active addresses from ``address_totals`` with k-means on volume, clicks and peaks."""
    active = materialize(
        totals.filter(col("calls") >= min_calls).select(
            "ip",
            "calls",
            (col("click_count") / col("calls")).alias("click_share"),
            "peak_calls",
            "peak_categories",
        )
    )
    features = [
        log("calls"),
        col("click_share"),
        log("peak_calls"),
        log1p("peak_categories"),
    ]
    scaled, row_count = standardize(active, features)
    if row_count == 0:
        return active.withColumn("cluster_no", lit(0))
    points = active.withColumn("features", array_to_vector(array(*scaled)))
    kmeans = KMeans(
        k=num_clusters, seed=seed, maxIter=50, tol=0.01, predictionCol="cluster_no"
    )
    return kmeans.fit(points).transform(points).drop("features")
