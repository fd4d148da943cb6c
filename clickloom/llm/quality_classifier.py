"""A quality classifier: a support vector machine on naive Bayes features (Wang and Manning, 2012).

Each text is represented by its set of word unigrams, word bigrams and word-shape n-grams, hashed to
a fixed number of features. Each indicator is scaled by its class log-count ratio, and a linear
hinge-loss model is fitted by dual coordinate descent (Hsieh et al., 2008).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, octet_length, xxhash64

from clickloom.llm import arrays
from clickloom.llm.storage import checkpoint_rows
from clickloom.shipping import broadcast_with_code
from clickloom.workspace import temporary_folder

_FEATURE_BITS = 20
_FEATURES = 1 << _FEATURE_BITS
_WORD_NGRAMS, _SHAPE_NGRAMS = (1, 2), (1, 2, 3)
# A margin of 1 maps to a score of 1 / (1 + e^-3), about 0.95.
_SCORE_SLOPE = 3.0


def _shape_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint8)
    for first, last in ("AZ", "az", "09"):
        table[ord(first) : ord(last) + 1] = ord(first)
    table[0x80:] = ord("a")
    return table


# Word shapes keep symbols and collapse runs of capitals, other letters and digits to A, a and 0.
_SHAPES = _shape_table()


@dataclass(frozen=True)
class Training:
    """Training settings. The labelled rows are sampled pseudo-randomly to bound memory use.

    The sample holds at most ``max_examples`` untruncated texts, and stops after the text that
    brings the total number of nonzero features to ``max_indicators``. ``cost`` is the SVM's C
    parameter, which trades off hinge loss against L2 regularization.
    """

    max_examples: int = 20_000
    max_indicators: int = 10_000_000
    cost: float = 1.0
    smoothing: float = 1.0
    tolerance: float = 0.05
    max_epochs: int = 100


@dataclass(frozen=True)
class QualityModel:
    """A linear model with one weight per hashed n-gram, premultiplied by its log-count ratio."""

    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> pa.Array:
        """Return each text's margin, mapped to [0, 1] by a sigmoid."""
        features, offsets = _extract_features(texts)
        sums = np.bincount(
            arrays.parent_indices(offsets), self.weights[features], len(texts)
        )
        margins = sums * _l2_scale_factors(offsets) + self.bias
        return pa.array(0.5 + 0.5 * np.tanh(_SCORE_SLOPE * margins / 2))

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the model as one row of ``bias`` and ``weights`` (little-endian float32)."""
        weights = self.weights.astype("<f4").tobytes()
        return spark.createDataFrame(
            pa.table({"bias": [self.bias], "weights": [weights]})
        )

    @classmethod
    def from_table(cls, table: DataFrame) -> "QualityModel":
        """Load a model serialized by :meth:`as_table`, so it can be reused on later crawls."""
        row = table.select("bias", "weights").first()
        if row is None or len(row.weights) != 4 * _FEATURES:
            raise ValueError(f"expected a quality model with {_FEATURES} weights")
        return cls(np.frombuffer(row.weights, "<f4"), row.bias)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    config: Training = Training(),
) -> QualityModel:
    """Fit a model to the ``text`` of the ``docs`` whose ``doc_id`` has a label of 0 or 1.

    Null ids and other labels are excluded. Documents and labels are deduplicated by ``doc_id``,
    keeping the lowest label. With no training examples, every text scores 0.5.
    """
    features, offsets, is_good = _sample_training_data(docs, labels, label_col, config)
    pos_counts, neg_counts = (
        np.bincount(
            features[np.repeat(class_mask, np.diff(offsets))], minlength=_FEATURES
        )
        + config.smoothing
        for class_mask in (is_good, ~is_good)
    )
    log_ratios = np.log(pos_counts / pos_counts.sum()) - np.log(
        neg_counts / neg_counts.sum()
    )
    weights, bias = _dual_coordinate_descent(
        features, offsets, log_ratios, np.where(is_good, 1.0, -1.0), config
    )
    return QualityModel((weights * log_ratios).astype(np.float32), bias)


def score_documents(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``score`` in [0, 1] for each full text, and ``predicted`` (1 if score >= 0.5, else 0).

    A null or empty text has no n-grams and is scored on the bias alone. All rows and other columns
    are preserved; existing ``score`` and ``predicted`` columns are replaced. No shuffle is needed.
    """
    scored = docs.withColumn("score", _score(docs.sparkSession, model))
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def keep_good_documents(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score at least ``threshold``, unchanged."""
    return docs.filter(_score(docs.sparkSession, model) >= threshold)


def _score(spark: SparkSession, model: QualityModel) -> Column:
    broadcast_model = broadcast_with_code(spark, model)
    return arrays.chunked_udf(lambda: broadcast_model.value.score, "double")(
        col("text")
    )


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct feature indices as one flat array, with per-text offsets."""
    words, offsets = arrays.split_words(texts)
    encoded = words.dictionary_encode()
    word_ids = encoded.indices.to_numpy()
    text_indices = arrays.parent_indices(offsets)
    word_hashes = arrays.hash_strings(encoded.dictionary)[word_ids]
    shape_hashes = ~arrays.hash_words(_word_shapes(encoded.dictionary))[word_ids]
    # A word that repeats the previous word gets a reserved shape hash.
    shape_hashes[~arrays.run_starts(word_ids, text_indices)] = 0
    keys = []
    for tokens, orders in ((word_hashes, _WORD_NGRAMS), (shape_hashes, _SHAPE_NGRAMS)):
        for n in orders:
            hashes = arrays.hash_ngrams(tokens, n)
            features = (hashes >> np.uint64(64 - _FEATURE_BITS)).view(np.int64)
            start_text_idx = text_indices[: len(features)]
            end_text_idx = text_indices[n - 1 :]
            keys.append(
                (start_text_idx << _FEATURE_BITS | features)[
                    start_text_idx == end_text_idx
                ]
            )
    keys = np.sort(np.concatenate(keys))
    keys = keys[arrays.run_starts(keys)]
    offsets = np.searchsorted(keys, np.arange(len(texts) + 1) << _FEATURE_BITS)
    return (keys & _FEATURES - 1).astype(np.int32), offsets


def _word_shapes(words: pa.Array) -> pa.Array:
    raw, offsets = arrays.flatten_binaries(words, np.uint8)
    char_classes = _SHAPES[raw]
    keep = arrays.run_starts(char_classes) | ~np.isin(char_classes, list(b"Aa0"))
    keep[offsets[:-1]] = True
    return arrays.to_binary_array(
        char_classes[keep], arrays.lengths_to_offsets(keep)[offsets]
    )


def _l2_scale_factors(offsets: np.ndarray) -> np.ndarray:
    """Return each text's L2 normalization factor, so that long texts do not dominate."""
    return 1 / np.sqrt(np.maximum(np.diff(offsets), 1))


def _extract_packed_features(texts: pa.Array) -> pa.Array:
    return arrays.to_binary_array(*_extract_features(texts))


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, label_col: str, config: Training
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the training sample's features, per-text offsets and boolean labels.

    Ids are sampled first, so only that bounded list is broadcast and no text is shuffled.
    """
    sample_order = [xxhash64("doc_id"), "doc_id"]
    sampled_labels = (
        labels.filter(col(label_col).isin(0, 1))
        .groupBy("doc_id")
        .agg((F.min(label_col) == 1).alias("is_good"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(sample_order)
        .limit(config.max_examples)
    )
    featurize = arrays.chunked_udf(lambda: _extract_packed_features, "binary")
    preceding_rows = Window.orderBy(sample_order).rowsBetween(
        Window.unboundedPreceding, -1
    )
    with temporary_folder(docs.sparkSession) as temp_dir:
        examples = checkpoint_rows(
            docs.select("doc_id", "text")
            .join(broadcast(sampled_labels), "doc_id")
            .select("doc_id", "is_good", featurize(col("text")).alias("features"))
            .groupBy("doc_id", "is_good")
            .agg(F.min("features").alias("features")),
            f"{temp_dir}/examples",
        )
        within_limit = (
            examples.select("doc_id", (octet_length("features") / 4).alias("size"))
            .withColumn("before", coalesce(F.sum("size").over(preceding_rows), lit(0)))
            .filter(col("before") < config.max_indicators)
        )
        table = examples.join(broadcast(within_limit), "doc_id", "left_semi").toArrow()
    table = table.sort_by("doc_id")
    features, offsets = arrays.flatten_binaries(
        table["features"].combine_chunks(), np.int32
    )
    return features, offsets, table["is_good"].to_numpy()


def _dual_coordinate_descent(
    features: np.ndarray,
    offsets: np.ndarray,
    log_ratios: np.ndarray,
    labels: np.ndarray,
    config: Training,
) -> tuple[np.ndarray, float]:
    """Fit weights and bias by minimizing ``|w|^2 / 2 + cost * hinge loss``, one dual at a time."""
    weights = np.zeros(_FEATURES)
    bias = 0.0
    duals = np.zeros(len(labels))
    examples = np.split(features, offsets[1:-1])
    scales = _l2_scale_factors(offsets)
    rng = np.random.default_rng(0)
    active_set = all_indices = np.arange(len(labels))
    for _ in range(config.max_epochs):
        max_gradient = 0.0
        for i in rng.permutation(active_set):
            feature_ids = examples[i].astype(np.intp)
            values = log_ratios[feature_ids] * scales[i]
            gradient = labels[i] * (weights[feature_ids] @ values + bias) - 1
            dual = min(
                max(duals[i] - gradient / (values @ values + 1), 0.0), config.cost
            )
            if step := (dual - duals[i]) * labels[i]:
                weights[feature_ids] += step * values
                bias, duals[i], max_gradient = (
                    bias + step,
                    dual,
                    max(max_gradient, abs(gradient)),
                )
        if max_gradient <= config.tolerance and active_set is all_indices:
            break
        # Shrinking: iterate over support vectors until they converge, then recheck all examples.
        active_set = (
            all_indices if max_gradient <= config.tolerance else np.flatnonzero(duals)
        )
    return weights, float(bias)
