"""Data quality checks for click exports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collate,
    count,
    count_if,
    datediff,
    desc,
    first,
    trim,
    unix_seconds,
)

from clickloom.functions.times import utc_day
from clickloom.sources.click_csv import CLICK_COLUMNS

TEXT_COLUMNS = ("category", "product", "user_id", "event_type")


def profile_export_delays(clicks: DataFrame) -> DataFrame:
    """Count distinct clicks by UTC day and the delay until their first export (``days_late``).

    ``complete_share`` is the cumulative fraction of the day's clicks exported, which shows how long
    a daily report must wait for late data. ``exported_again`` counts clicks repeated in a later export.
    """
    day_window = Window.partitionBy("click_day")
    complete_share = F.sum("clicks").over(day_window.orderBy("days_late")) / F.sum(
        "clicks"
    ).over(day_window)
    return (
        clicks.filter(col("event_time").isNotNull())
        .groupBy(*CLICK_COLUMNS)
        .agg(
            F.min("export_day").alias("first_export"),
            F.max("export_day").alias("last_export"),
        )
        .withColumn("click_day", utc_day(unix_seconds("event_time")))
        .groupBy("click_day", datediff("first_export", "click_day").alias("days_late"))
        .agg(
            count("*").alias("clicks"),
            count_if(col("last_export") > col("first_export")).alias("exported_again"),
        )
        .withColumn("complete_share", complete_share)
    )


def find_spelling_variants(
    clicks: DataFrame, columns: Sequence[str] = TEXT_COLUMNS
) -> DataFrame:
    """Find values that differ from the most common spelling only in case, padding or Unicode form.

    Sessions and rankings compare text exactly, so each variant splits a user, category or product.
    ``usual_spelling`` is the spelling with the most clicks, with ties broken in ascending order.
    """
    normalized_spelling = collate(trim("spelling"), "UNICODE_CI")
    frequency_window = Window.partitionBy("column_name", normalized_spelling).orderBy(
        desc("clicks"), "spelling"
    )
    return (
        clicks.unpivot([], list(columns), "column_name", "spelling")
        .filter(col("spelling").isNotNull())
        .groupBy("column_name", "spelling")
        .agg(count("*").alias("clicks"))
        .withColumns(
            {
                "usual_spelling": first("spelling").over(frequency_window),
                "usual_clicks": first("clicks").over(frequency_window),
            }
        )
        .filter(col("spelling") != col("usual_spelling"))
    )
