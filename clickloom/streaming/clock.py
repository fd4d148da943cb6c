"""Event-time handling for streams: watermarks, windows and the end-of-input signal."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    format_string,
    lit,
    raise_error,
    timestamp_seconds,
    unix_seconds,
    when,
)

from clickloom.functions.columns import ColumnOrName, as_column
from clickloom.operators.lateness import LATENESS_S
from clickloom.operators.messages import BAD_TIME, MAX_AHEAD_S
from clickloom.streaming.run import StreamRun

# A clock covers about 126,000 years. The end-of-input sentinel is far enough beyond that range to
# close every window even with unlimited lateness, but still fits in a Spark timestamp.
SPAN_S = 4 * 10**12
_NEVER_LATE_S = SPAN_S
_END_S = 9 * 10**12


@dataclass(frozen=True)
class EventClock:
    """Watermark policy that closes a window once event time is ``lateness_s`` past its end.

    With ``lateness_s=None``, windows close only at the end of the input and no event is ever late.
    Spark's watermark starts at 1970; use a negative ``origin_s`` to support earlier times. Event
    times more than ``max_ahead_s`` after arrival are rejected, unless ``max_ahead_s`` is ``None``.
    """

    lateness_s: int | None = LATENESS_S
    origin_s: int = 0
    max_ahead_s: int | None = MAX_AHEAD_S

    def objection(
        self, seconds: ColumnOrName, arrived_at: ColumnOrName = "arrived_at"
    ) -> Column:
        """Return ``BAD_TIME`` if an epoch second is out of range or too far ahead, otherwise null.

        A single far-future time would permanently advance the watermark and make all subsequent
        events late.
        """
        seconds = as_column(seconds)
        is_valid = self._covers(seconds)
        if self.max_ahead_s is not None:
            is_valid &= seconds <= unix_seconds(arrived_at) + self.max_ahead_s
        return when(~is_valid, BAD_TIME)

    def stamp(self, df: DataFrame, seconds: ColumnOrName, run: StreamRun) -> DataFrame:
        """Add the watermarked ``clock`` column. A time outside the clock's range raises an error.

        The end-of-input signal of ``run`` advances the watermark past all windows.
        """
        seconds = as_column(seconds)
        range_error = raise_error(
            format_string("the stream's clock cannot tell %s", seconds)
        )
        offset_s = when(self._covers(seconds), seconds - self.origin_s).otherwise(
            range_error
        )
        timestamped = df.withColumn("clock", timestamp_seconds(offset_s))
        delay = (
            f"{_NEVER_LATE_S if self.lateness_s is None else self.lateness_s} seconds"
        )
        end_time = timestamp_seconds(lit(_END_S))
        # Avoid nulls, or a not-null filter pushed down from a join would drop the sentinel early.
        sentinel = run.end_signal(df.sparkSession).select(
            *[lit(0).cast(field.dataType) for field in df.schema], end_time
        )
        return (
            timestamped.union(sentinel)
            .withWatermark("clock", delay)
            .filter(col("clock") < end_time)
        )

    def window(self, length_s: int, slide_s: int | None = None) -> Column:
        """Return epoch-aligned time windows over the ``clock`` column."""
        slide_s = slide_s or length_s
        durations = (length_s, slide_s, -self.origin_s % slide_s)
        return F.window("clock", *[f"{seconds} seconds" for seconds in durations])

    def seconds(self, timestamp: ColumnOrName) -> Column:
        """Convert a ``clock`` timestamp or window bound back to epoch seconds."""
        return unix_seconds(timestamp) + self.origin_s

    def _covers(self, seconds: Column) -> Column:
        return seconds.between(self.origin_s, self.origin_s + SPAN_S)


DEFAULT_CLOCK = EventClock()
