"""Statistics over the sessions returned by :func:`summarize_sessions`."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    greatest,
    inline,
    lag,
    lead,
    lit,
    min_by,
    percentile,
    sequence,
    struct,
    sum_distinct,
    timestamp_seconds,
    try_divide,
    unix_seconds,
    when,
)

from clickloom.functions.columns import is_true, one_if
from clickloom.functions.rules import DEFAULT_RULES, BotRules
from clickloom.functions.times import DAY, MINUTE, period_start, utc_day
from clickloom.operators.anchored import LENGTH_S, sessionize_clicks_anchored
from clickloom.operators.sessions import (
    GAP_S,
    SESSION_KEYS,
    aggregate_click_slots,
    assign_span_session_ids,
    aggregate_session_spans,
)

# The duration buckets: their bounds, their labels in minutes, and the report column of each.
SHORT_S, LONG_S = 60, 300
SHORT, MEDIUM, LONG = "<1", "1 to 5", ">5"
BUCKET_COLUMNS = {SHORT: "users_under_1", MEDIUM: "users_1_to_5", LONG: "users_over_5"}


def mean_durations(sessions: DataFrame) -> DataFrame:
    """Compute the distinct and per-session means of ``duration_s`` for each category.

    ``avg_distinct_s`` deduplicates each user's durations; ``avg_per_session_s`` includes every
    session. ``sessions`` is the number of sessions with a non-null duration.
    """
    return (
        sessions.groupBy(*SESSION_KEYS, "duration_s")
        .agg(count("duration_s").alias("timed"))
        .groupBy("category")
        .agg(
            F.sum("timed").alias("sessions"),
            avg("duration_s").alias("avg_distinct_s"),
            try_divide(
                F.sum(col("duration_s").cast("double") * col("timed")), F.sum("timed")
            ).alias("avg_per_session_s"),
        )
    )


def bucket_users(
    sessions: DataFrame,
    short_s: int = SHORT_S,
    long_s: int = LONG_S,
    distinct: bool = True,
) -> DataFrame:
    """Bucket the users in each category by their total session duration.

    With ``distinct``, equal durations count once. The middle bucket includes both bounds, and users
    whose durations are all null fall into the long bucket.
    """
    total = sum_distinct("duration_s") if distinct else F.sum("duration_s")
    return (
        sessions.groupBy("category", "user_id")
        .agg(total.alias("total_s"))
        .withColumn(
            "duration_bucket", _duration_bucket(col("total_s"), short_s, long_s)
        )
    )


def pivot_buckets(buckets: DataFrame) -> DataFrame:
    """Count non-null users per category, with one column per bucket. Empty buckets are null."""
    return (
        buckets.groupBy("category")
        .pivot("duration_bucket", list(BUCKET_COLUMNS))
        .agg(count("user_id"))
        .withColumnsRenamed(BUCKET_COLUMNS)
    )


def category_report(sessions: DataFrame) -> DataFrame:
    """Return the session count, mean distinct duration and users per bucket for each category."""
    bucket = _duration_bucket(col("total_s"))
    has_user = one_if(col("user_id").isNotNull())
    user_counts = [
        F.sum(when(bucket == label, has_user)).alias(name)
        for label, name in BUCKET_COLUMNS.items()
    ]
    return (
        sessions.groupBy(*SESSION_KEYS)
        .agg(
            count("*").alias("sessions"),
            sum_distinct("duration_s").alias("total_s"),
            count_distinct("duration_s").alias("durations"),
        )
        .groupBy("category")
        .agg(
            F.sum("sessions").alias("sessions"),
            try_divide(F.sum("total_s"), F.sum("durations")).alias("avg_duration_s"),
            *user_counts,
        )
    )


def active_time_percentiles(
    sessions: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute exact, interpolated percentiles of ``active_s`` per category and overall.

    Percentiles come from a histogram with one row per distinct number of seconds. The overall row
    has a null category.
    """
    histogram = sessions.groupBy("category", "active_s").count()
    quantiles = [percent / 100 for percent in percentiles]
    return (
        histogram.rollup("category")
        .agg(
            F.sum("count").alias("sessions"),
            percentile("active_s", quantiles, col("count")).alias("found"),
            F.max("active_s").alias("max_s"),
        )
        .select(
            "category",
            "sessions",
            *[
                col("found")[i].alias(f"p{percent}_s")
                for i, percent in enumerate(percentiles)
            ],
            "max_s",
        )
    )


def sweep_gaps(
    clicks: DataFrame, gaps_s: Sequence[int] = (60, 300, 900, 1800, 3600)
) -> DataFrame:
    """Compute session counts and sizes per category for several timeouts in one pass.

    Slots are sized for the shortest timeout and shared by all timeouts. Each session's metrics come
    from running totals at its last slot, which avoids a per-session aggregation and a second sort.
    """
    window = Window.partitionBy(*SESSION_KEYS).orderBy("first_s")
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    first_s = col("first_s")
    last_s = col("last_s")
    cum_count = col("events_seen")

    def build_running_stats(gap_s: int) -> Column:
        is_start = ~is_true(col("pause_before") <= gap_s)
        start_s = F.max(when(is_start, first_s)).over(running_window)
        prior_count = F.max(when(is_start, cum_count - col("event_count"))).over(
            running_window
        )
        return struct(
            lit(gap_s).alias("gap_s"),
            (last_s - start_s).alias("active_s"),
            (cum_count - prior_count).alias("event_count"),
        )

    slots = (
        aggregate_click_slots(clicks, gap_s=min(gaps_s))
        .withColumn("first_s", unix_seconds("first_event"))
        .withColumn("last_s", unix_seconds("last_event"))
        .withColumns(
            {
                "pause_before": first_s - lag(last_s).over(window),
                "pause_after": lead(first_s).over(window) - last_s,
                "events_seen": F.sum("event_count").over(running_window),
            }
        )
    )
    return (
        slots.withColumn(
            "by_gap", array(*map(build_running_stats, sorted(set(gaps_s))))
        )
        .select("category", "pause_after", inline("by_gap"))
        .filter(~is_true(col("pause_after") <= col("gap_s")))
        .groupBy("gap_s", "category")
        .agg(
            count("*").alias("sessions"),
            count_if(col("event_count") == 1).alias("single_event_sessions"),
            avg("active_s").alias("avg_active_s"),
            F.max("event_count").alias("max_events"),
        )
    )


def compare_session_rules(
    clicks: DataFrame, gap_s: int = GAP_S, length_s: int = LENGTH_S
) -> DataFrame:
    """Count the inactivity sessions per category that the fixed-length rule preserves or splits."""
    slots = aggregate_click_slots(
        sessionize_clicks_anchored(clicks, length_s=length_s),
        F.min("session_no").alias("first_no"),
        F.max("session_no").alias("last_no"),
        gap_s=gap_s,
    )
    sessions = aggregate_session_spans(
        assign_span_session_ids(slots, gap_s=gap_s),
        F.min("first_no").alias("first_no"),
        F.max("last_no").alias("last_no"),
    )
    window = Window.partitionBy(*SESSION_KEYS).orderBy("session_id")
    first_no = col("first_no")
    last_no = col("last_no")
    shares_anchor = (col("no_before") == first_no) | is_true(col("no_after") == last_no)
    return (
        sessions.withColumns(
            {
                "no_before": lag(last_no, default=-1).over(window),
                "no_after": lead(first_no).over(window),
            }
        )
        .groupBy("category")
        .agg(
            count("*").alias("gap_sessions"),
            F.sum(last_no - col("no_before")).alias("anchored_sessions"),
            count_if((first_no == last_no) & ~shares_anchor).alias(
                "identical_sessions"
            ),
            count_if(first_no < last_no).alias("split_sessions"),
        )
    )


def daily_metrics(sessions: DataFrame) -> DataFrame:
    """Compute sessions, users, returning users, bounce rate and active time by UTC start date.

    Each day has one row per category, plus an overall row with a null category.
    """
    user_days = (
        sessions.withColumn("session_day", utc_day(unix_seconds("session_start")))
        .groupingSets(
            [("user_id", "session_day", "category"), ("user_id", "session_day")],
            "user_id",
            "session_day",
            "category",
        )
        .agg(
            count("*").alias("started"),
            count_if(col("event_count") == 1).alias("bounces"),
            F.sum("active_s").alias("active_s"),
        )
    )
    first_day = F.min("session_day").over(Window.partitionBy(*SESSION_KEYS))
    return (
        user_days.withColumn("returning", col("session_day") > first_day)
        .groupBy("session_day", "category")
        .agg(
            F.sum("started").alias("sessions"),
            count("*").alias("users"),
            count_if("returning").alias("returning_users"),
            (F.sum("bounces") / F.sum("started")).alias("bounce_rate"),
            (F.sum("active_s") / F.sum("started")).alias("avg_active_s"),
        )
    )


def retention_cohorts(clicks: DataFrame) -> DataFrame:
    """Compute retention by ``days_later`` for each cohort of users first seen on a UTC day."""
    day = utc_day(unix_seconds("event_time")).alias("day")
    cohort_size = F.max("users").over(Window.partitionBy("cohort_day"))
    return (
        clicks.select("user_id", day)
        .distinct()
        .withColumn("cohort_day", F.min("day").over(Window.partitionBy("user_id")))
        .groupBy("cohort_day", datediff("day", "cohort_day").alias("days_later"))
        .agg(count("*").alias("users"))
        .withColumn("retention", col("users") / cohort_size)
    )


def peak_concurrency(sessions: DataFrame) -> DataFrame:
    """Return peak concurrent sessions per category and UTC day, measured at session starts.

    Sessions that cross midnight are reopened on each day, so each day is computed independently
    from at most one row per second.
    """
    start = unix_seconds("session_start")
    day = col("day")
    days = sequence(
        period_start("session_start", DAY), period_start("last_event", DAY), lit(DAY)
    )
    deltas = array(
        struct(greatest(start, day), lit(1), start >= day),
        struct(unix_seconds("last_event") + 1, lit(-1), lit(False)),
    )
    per_second = (
        sessions.withColumn("day", explode(days))
        .select("category", "day", inline(deltas).alias("second", "change", "starts"))
        .groupBy("category", "day", "second")
        .agg(F.sum("change").alias("change"), count_if("starts").alias("started"))
    )
    running_window = Window.partitionBy("category", "day").orderBy("second")
    return (
        per_second.withColumn("open", F.sum("change").over(running_window))
        .filter(col("started") > 0)
        .groupBy("category", "day")
        .agg(
            F.sum("started").alias("sessions_started"),
            F.max("open").alias("peak_open"),
            min_by("second", struct(-col("open"), "second")).alias("peak_second"),
        )
        .select(
            "category",
            utc_day("day").alias("session_day"),
            "sessions_started",
            "peak_open",
            timestamp_seconds("peak_second").alias("peak_at"),
        )
    )


def find_scripted_users(
    clicks: DataFrame, rules: BotRules = DEFAULT_RULES
) -> DataFrame:
    """Return the users that violate the category rule or the rate rule in any minute."""
    return (
        clicks.groupBy("user_id", period_start("event_time", MINUTE))
        .agg(count_distinct("category").alias("categories"), count("*").alias("calls"))
        .filter(rules.volume_problem().isNotNull())
        .select("user_id")
        .distinct()
    )


def stats_without_users(sessions: DataFrame, flagged_users: DataFrame) -> DataFrame:
    """Compute session counts and mean active time per category, with and without flagged users."""
    is_clean = col("flagged").isNull()
    clean_count = F.sum(when(is_clean, col("started")))
    return (
        sessions.groupBy(*SESSION_KEYS)
        .agg(count("*").alias("started"), F.sum("active_s").alias("active_s"))
        .join(flagged_users.withColumn("flagged", lit(True)), "user_id", "left")
        .groupBy("category")
        .agg(
            F.sum("started").alias("sessions"),
            coalesce(clean_count, lit(0)).alias("clean_sessions"),
            count("flagged").alias("flagged_users"),
            (F.sum("active_s") / F.sum("started")).alias("avg_active_s"),
            (F.sum(when(is_clean, col("active_s"))) / clean_count).alias(
                "clean_avg_active_s"
            ),
        )
    )


def _duration_bucket(
    total_s: Column, short_s: int = SHORT_S, long_s: int = LONG_S
) -> Column:
    return (
        when(total_s < short_s, SHORT).when(total_s <= long_s, MEDIUM).otherwise(LONG)
    )
