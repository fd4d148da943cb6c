"""Logistic regression, fitted by MLlib and applied as a plain column expression."""

import json
import uuid
from collections.abc import Mapping
from dataclasses import asdict, dataclass
from math import log

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, count_if, exp, lit

from clickloom import filesystem

# Round weights to this many decimals to remove floating-point noise from task completion order.
_DECIMALS = 6
_EXAMPLES_PER_TASK = 200_000


@dataclass(frozen=True)
class LogisticModel:
    """A fitted model: weights by feature name, intercept and number of training examples."""

    weights: dict[str, float]
    intercept: float
    examples: int

    def score(self, features: Mapping[str, Column]) -> Column:
        """Return the predicted probability of the positive class."""
        terms = (weight * features[name] for name, weight in self.weights.items())
        return 1 / (1 + exp(-sum(terms, lit(self.intercept))))

    def save(self, spark: SparkSession, path: str) -> None:
        """Atomically write the model to a new JSON file."""
        staging_path = f"{path.rpartition('/')[0] or '.'}/_{uuid.uuid4().hex}"
        filesystem.write_text(spark, staging_path, json.dumps(asdict(self), indent=2))
        filesystem.publish(spark, staging_path, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LogisticModel":
        """Load a model written by :meth:`save`."""
        return cls(**json.loads(filesystem.read_text(spark, path)))


def fit_logistic(
    examples: DataFrame,
    features: Mapping[str, Column],
    label: str,
    reg_param: float = 0.01,
) -> LogisticModel:
    """Fit a model to the boolean ``label``, or an intercept-only one if either class is missing."""
    vector = array_to_vector(
        array(*[feature.cast("double") for feature in features.values()])
    )
    train_df = examples.select(
        col(label).cast("double").alias("label"), vector.alias("features")
    )
    train_df.persist()
    try:
        row_count, positives = train_df.agg(
            count("*"), count_if(col("label") == 1)
        ).first()
        if positives in (0, row_count):
            return LogisticModel(
                {}, log((positives + 1) / (row_count - positives + 1)), row_count
            )
        coalesced = train_df.coalesce(row_count // _EXAMPLES_PER_TASK + 1)
        model = LogisticRegression(regParam=reg_param, maxIter=50, tol=1e-4).fit(
            coalesced
        )
    finally:
        train_df.unpersist()
    coefficients = model.coefficients.toArray().round(_DECIMALS).tolist()
    weights = dict(zip(features, coefficients, strict=True))
    return LogisticModel(weights, round(model.intercept, _DECIMALS), row_count)
