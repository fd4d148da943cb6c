"""Streaming bot scoring with a model that is retrained as verdicts arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.streaming import StreamingQuery

from clickloom import filesystem
from clickloom.learning.features import volume_features
from clickloom.learning.logistic import LogisticModel, fit_logistic
from clickloom.operators.activity import PEAKS, address_totals
from clickloom.schemas import VERDICTS
from clickloom.sinks.folders import append_batch
from clickloom.sinks.keyed_table import CounterTable, KeyedTable, partition_by_hash
from clickloom.streaming.clock import DEFAULT_CLOCK, EventClock
from clickloom.streaming.run import StreamRun
from clickloom.streaming.totals import ADDRESS_TOTALS_SCHEMA
from clickloom.streaming.windows import aggregate_arrival_minutes

BOT_SCORES_SCHEMA = (
    "batch_id bigint, ip string, calls bigint, bot_score double, model_version bigint, "
    "model_examples bigint"
)


def start_bot_scoring(
    events: DataFrame,
    verdicts: DataFrame,
    run: StreamRun,
    models_path: str,
    scores_path: str,
    clock: EventClock = DEFAULT_CLOCK,
) -> list[StreamingQuery]:
    """Append a new score for every IP address that was active in a just-closed one-minute window.

    A micro-batch that contains verdicts first fits a model on all verdicts so far and saves it
    under ``models_path``. That batch and later ones use the new model. Until both classes have been
    seen, the model predicts the base rate and every batch retries training.
    """
    spark = events.sparkSession
    schema = ", ".join([ADDRESS_TOTALS_SCHEMA, *[f"{name} bigint" for name in PEAKS]])
    totals = CounterTable(
        spark, f"{run.progress}/totals", schema, ["ip"], partition_by_hash("ip")
    )
    labels = KeyedTable(spark, f"{run.progress}/verdicts", VERDICTS, ["ip"])

    def score_batch(batch: DataFrame, batch_id: int) -> None:
        minute_counts = batch.filter(col("is_bot").isNull())
        labeled = batch.filter(col("is_bot").isNotNull())
        totals.upsert(address_totals(minute_counts), batch_id)
        has_verdicts = not labeled.isEmpty()
        if has_verdicts:
            latest_verdicts = labeled.groupBy("ip").agg(
                F.max(struct("reviewed_on", "is_bot")).alias("v")
            )
            labels.upsert(latest_verdicts.select("ip", "v.*"), batch_id)

        version, model = load_latest_model(spark, models_path)
        if version < batch_id and (has_verdicts or not model.weights):
            training_data = totals.lookup(labels.read()).join(labels.read(), "ip")
            version = batch_id
            model = fit_logistic(training_data, volume_features(), "is_bot")
            model.save(spark, f"{models_path}/{version:012d}.json")

        scored = totals.lookup(minute_counts).select(
            lit(batch_id).cast("bigint").alias("batch_id"),
            "ip",
            "calls",
            model.score(volume_features()).alias("bot_score"),
            lit(version).cast("bigint").alias("model_version"),
            lit(model.examples).cast("bigint").alias("model_examples"),
        )
        append_batch(scored, scores_path, batch_id)

    minute_counts = aggregate_arrival_minutes(
        events.filter(col("ip").isNotNull()), run, clock
    )
    labeled = verdicts.filter(col("is_bot").isNotNull())
    updates = minute_counts.unionByName(labeled, allowMissingColumns=True)
    return [run.each_batch(updates, "scores", score_batch, hold=True)]


def load_latest_model(
    spark: SparkSession, models_path: str
) -> tuple[int, LogisticModel]:
    """Return the latest version and model, or -1 and a model that scores 0.5 if none is saved."""
    for path in filesystem.glob(spark, f"{models_path}/[0-9]*.json")[-1:]:
        version = int(path.rpartition("/")[2].removesuffix(".json"))
        return version, LogisticModel.load(spark, path)
    return -1, LogisticModel({}, 0.0, 0)
