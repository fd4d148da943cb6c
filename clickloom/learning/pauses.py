"""A two-component log-normal mixture model of click gaps within and between sessions."""

from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, floor, unix_seconds, var_pop

from clickloom.functions.columns import floor_to
from clickloom.functions.times import DAY, HOUR
from clickloom.operators.ordering import with_previous
from clickloom.operators.sessions import SESSION_KEYS

_BINS_PER_UNIT = 4096
_START_MEANS = (log(30), log(DAY))
_MIN_VARIANCE = 1e-12
_TOLERANCE = 1e-11
_MAX_ITERATIONS = 20_000


def fit_pause_mixture(clicks: DataFrame) -> DataFrame:
    """Fit the ``within`` and ``between`` mixture components to the log gaps between clicks.

    Spark aggregates the gaps into a histogram in one pass, and expectation-maximisation runs on
    the histogram. Each bin is 1/4096 wide and stores its exact mean and variance, keeping the fit
    accurate to about eight digits. All possible gaps span fewer than 100,000 bins.
    """
    histogram = pause_histogram(clicks).toArrow().sort_by("mean")
    counts, means, variances = (column.to_numpy() for column in histogram.columns)
    params = (
        _fit_gaussian_mixture(counts, means, variances)
        if len(counts)
        else [[None, None]] * 3
    )
    weight, mean, stddev = (pa.array(values, pa.float64()) for values in params)
    return clicks.sparkSession.createDataFrame(
        pa.table(
            {
                "component": ["within", "between"],
                "gaps": [int(counts.sum())] * 2,
                "weight": weight,
                "mean_log": mean,
                "sd_log": stddev,
            }
        )
    )


def pause_histogram(clicks: DataFrame) -> DataFrame:
    """Bin the log gaps between clicks and return each bin's count, mean and variance.

    Gaps are measured per session key between distinct timestamps, truncated to seconds.
    """
    seconds = clicks.select(
        *SESSION_KEYS, unix_seconds("event_time").alias("second")
    ).distinct()
    log_gap = F.log(col("second") - col("previous.second"))
    return (
        with_previous(
            seconds, SESSION_KEYS, ["second"], floor_to("second", HOUR), ["second"]
        )
        .filter(col("previous").isNotNull())
        .groupBy(floor(log_gap * _BINS_PER_UNIT).alias("bin"))
        .agg(
            count("*").alias("count"),
            avg(log_gap).alias("mean"),
            var_pop(log_gap).alias("variance"),
        )
        .drop("bin")
    )


def _fit_gaussian_mixture(
    counts: np.ndarray, means: np.ndarray, variances: np.ndarray
) -> np.ndarray:
    """Return the two fitted components' weights, means and standard deviations, sorted by mean."""
    params = np.array([[0.5, 0.5], _START_MEANS, [1.0, 1.0]])
    for _ in range(_MAX_ITERATIONS):
        weight, mean, stddev = params[:, :, None]
        log_density = np.log(weight / stddev) - ((means - mean) / stddev) ** 2 / 2
        responsibilities = np.exp(log_density - np.logaddexp(*log_density))
        soft_counts = np.maximum(responsibilities, np.finfo(float).tiny) * counts
        total = soft_counts.sum(axis=1)
        new_mean = soft_counts @ means / total
        variance = (soft_counts * ((means - new_mean[:, None]) ** 2 + variances)).sum(
            axis=1
        ) / total
        previous_params = params
        params = np.array(
            [
                total / counts.sum(),
                new_mean,
                np.sqrt(np.maximum(variance, _MIN_VARIANCE)),
            ]
        )
        if np.abs(params - previous_params).max() < _TOLERANCE:
            return params[:, np.argsort(params[1], kind="stable")]
    raise ArithmeticError(
        f"the pause mixture has not converged in {_MAX_ITERATIONS} iterations"
    )
