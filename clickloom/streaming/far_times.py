"""Backfill support for event times that overflow a timestamp, such as values in microseconds."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    lit,
    pmod,
    struct,
    when,
)

from clickloom.functions.columns import integer_divide, is_true, one_if
from clickloom.functions.times import HOUR
from clickloom.operators.joins import join_salted
from clickloom.operators.ordering import with_row_no
from clickloom.streaming.clock import SPAN_S
from clickloom.streaming.replay import BACKFILL_CLOCK

# Hours closer to the Unix epoch than this (about 3,400 years) are not remapped.
_OUTLIER_THRESHOLD_HOURS = 30_000_000


class OutlierTimeMapper:
    """Map outlier times in ``events`` into the backfill clock's range and restore them in results.

    Only empty hours are removed from the time axis, and one is kept on each side of every event.
    This preserves event order, offsets within the hour and all gaps of up to an hour, so windows,
    watermarks and blocks behave as they would on the original times.
    """

    def __init__(self, events: DataFrame, time_col: str = "unix_time") -> None:
        self.folded, self._hours = events, None
        hour = _epoch_hour(time_col)
        outliers = events.filter(_is_outlier_hour(_epoch_hour(time_col)))
        if outliers.isEmpty():
            return
        boundaries = [lit(sign * _OUTLIER_THRESHOLD_HOURS) for sign in (-1, 1)]
        outlier_hours = outliers.select(
            explode(array(hour - 1, hour, hour + 1, *boundaries)).alias("true")
        )
        outlier_hours = with_row_no(
            outlier_hours.filter(_is_outlier_hour(col("true"))).distinct(), ["true"]
        )
        past_count, total_count = outlier_hours.agg(
            count_if(col("true") < 0), count("*")
        ).first()
        start_s = (-_OUTLIER_THRESHOLD_HOURS - past_count) * HOUR
        end_s = (_OUTLIER_THRESHOLD_HOURS + total_count - past_count) * HOUR
        if (
            start_s < BACKFILL_CLOCK.origin_s
            or end_s > BACKFILL_CLOCK.origin_s + SPAN_S
        ):
            raise ValueError(
                f"{total_count} far hours do not fit the clock; is {time_col} in seconds?"
            )
        base_hour = when(col("true") < 0, -_OUTLIER_THRESHOLD_HOURS).otherwise(
            _OUTLIER_THRESHOLD_HOURS - 1
        )
        self._hours = outlier_hours.select(
            "true", (base_hour + col("row_no") - past_count).alias("folded")
        )
        self.folded = _remap_outlier_times(events, time_col, self._hours)

    def unfold(self, df: DataFrame, *time_cols: str) -> DataFrame:
        """Return ``df`` with the original epoch seconds restored in ``time_cols``."""
        for time_col in time_cols if self._hours is not None else ():
            df = _remap_outlier_times(
                df, time_col, self._hours.select("folded", "true")
            )
        return df


def _epoch_hour(time_col: str) -> Column:
    return integer_divide(time_col, HOUR) - one_if(col(time_col) % HOUR < 0)


def _is_outlier_hour(hour: Column) -> Column:
    return is_true(F.abs(hour) >= _OUTLIER_THRESHOLD_HOURS)


def _remap_outlier_times(
    df: DataFrame, time_col: str, hour_mapping: DataFrame
) -> DataFrame:
    is_outlier = _is_outlier_hour(_epoch_hour(time_col))
    outliers = df.filter(is_outlier).withColumn("_from", _epoch_hour(time_col))
    remapped = join_salted(
        outliers, hour_mapping.toDF("_from", "_to"), ["_from"], struct(*df.columns)
    )
    remapped = remapped.withColumn(
        time_col, col("_to") * HOUR + pmod(time_col, lit(HOUR))
    )
    return df.filter(~is_outlier).unionByName(remapped.select(*df.columns))
