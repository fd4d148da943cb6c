"""Reports derived from per-minute alerts, and normalization of stored alerts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    count,
    count_distinct,
    dense_rank,
    size,
    struct,
    try_divide,
)

from clickloom.functions.addresses import normalize_client_address, is_ipv4, get_subnet
from clickloom.functions.columns import (
    integer_divide,
    floor_to,
    sum_if,
    with_column_once,
)
from clickloom.functions.rules import DEFAULT_RULES, BotRules
from clickloom.functions.times import DAY, MINUTE, to_seconds
from clickloom.operators.activity import (
    COUNTERS,
    count_by_category,
    filter_alerts,
    assign_event_windows,
)
from clickloom.workspace import materialize

_MINUTE_KEYS = ["ip", "window_start"]


def merge_episodes(events: DataFrame, rules: BotRules = DEFAULT_RULES) -> DataFrame:
    """Merge each IP's consecutive alerting minutes into episodes, regardless of which rules fired."""
    category_counts = materialize(
        _flag_minute_counts(assign_event_windows(events), rules).filter("alerts")
    )
    row_number = F.row_number().over(Window.partitionBy("ip").orderBy("window_start"))
    alert_minutes = (
        category_counts.groupBy(*_MINUTE_KEYS)
        .agg(F.sum("calls").alias("minute_calls"))
        .withColumn("episode", integer_divide("window_start", MINUTE) - row_number)
    )
    return (
        category_counts.join(alert_minutes, _MINUTE_KEYS)
        .groupBy("ip", "episode")
        .agg(
            F.min("window_start").alias("episode_start"),
            (F.max("window_start") + MINUTE).alias("episode_end"),
            F.sum("calls").alias("calls"),
            F.max("minute_calls").alias("peak_calls"),
            count_distinct("category_id").alias("categories"),
        )
        .drop("episode")
    )


def clean_traffic(events: DataFrame, rules: BotRules = DEFAULT_RULES) -> DataFrame:
    """Aggregate traffic per category and UTC day, counting each IP's alerting minutes as suspect."""
    is_clean = ~col("alerts")
    return (
        _flag_minute_counts(assign_event_windows(events), rules)
        .groupBy("category_id", floor_to("window_start", DAY).alias("day_start"))
        .agg(
            F.sum("calls").alias("calls"),
            sum_if(~is_clean, "calls").alias("suspect_calls"),
            sum_if(is_clean, "click_count").alias("clean_clicks"),
            sum_if(is_clean, "view_count").alias("clean_views"),
        )
        .withColumn("clean_click_rate", try_divide("clean_clicks", "clean_views"))
    )


def subnet_alerts(events: DataFrame, rules: BotRules = DEFAULT_RULES) -> DataFrame:
    """Find /24 subnets whose combined traffic from non-alerting IPs violates a rule in a minute."""
    subnet_activity = (
        _flag_minute_counts(assign_event_windows(events).filter(is_ipv4("ip")), rules)
        .filter(~col("alerts"))
        .withColumn("subnet", get_subnet("ip"))
        .groupBy("subnet", "window_start")
        .agg(
            # The sets are bounded: a subnet has at most 256 IPs, each within the category threshold.
            size(collect_set("ip")).cast("bigint").alias("ips"),
            size(collect_set("category_id")).alias("categories"),
            *[F.sum(counter).alias(counter) for counter in COUNTERS],
        )
    )
    return filter_alerts(subnet_activity, rules).select(
        "subnet", "window_start", "problem", "ips", "calls"
    )


def client_alerts(events: DataFrame, rules: BotRules = DEFAULT_RULES) -> DataFrame:
    """Compute alerts after :func:`normalize_client_address` to catch bots varying ports or proxies.

    ``missed`` flags alerts that no raw variant of the address triggers on its own.
    """
    category_counts = with_column_once(
        _flag_minute_counts(assign_event_windows(events), rules),
        "ip",
        normalize_client_address("ip"),
    )
    client_activity = (
        category_counts.filter(col("ip").isNotNull())
        .groupBy(*_MINUTE_KEYS)
        .agg(
            count_distinct("category_id").alias("categories"),
            *[F.sum(counter).alias(counter) for counter in COUNTERS],
            (~bool_or("alerts")).alias("missed"),
        )
    )
    return filter_alerts(client_activity, rules).select(
        *_MINUTE_KEYS, "problem", "calls", "missed"
    )


def flag_shared_ids(alerts: DataFrame) -> DataFrame:
    """Add ``id_shared`` to flag alerts that would collide in a table keyed by ``id``."""
    duplicate_ids = alerts.groupBy("id").count().filter(col("count") > 1)
    return alerts.join(duplicate_ids, "id", "left").select(
        *alerts.columns, col("count").isNotNull().alias("id_shared")
    )


def normalize_stored_alerts(history: DataFrame) -> DataFrame:
    """Drop stored alerts with a null IP and normalize ``ts`` to seconds across writers."""
    return history.filter(col("ip").isNotNull()).withColumn("ts", to_seconds("ts"))


def find_repeat_offenders(history: DataFrame, min_days: int = 3) -> DataFrame:
    """Find the IPs with stored alerts on at least ``min_days`` UTC days.

    Alerts are deduplicated by IP, problem and minute.
    """
    daily_alerts = (
        normalize_stored_alerts(history)
        .groupBy("ip", "problem", integer_divide(floor_to("ts", DAY), DAY).alias("day"))
        .agg(
            count_distinct(floor_to("ts", MINUTE)).alias("alerts"),
            F.max("ts").alias("last_ts"),
        )
        .withColumn(
            "day_no", dense_rank().over(Window.partitionBy("ip").orderBy("day"))
        )
    )
    streak_window = Window.partitionBy("ip", col("day") - col("day_no"))
    return (
        daily_alerts.withColumns(
            {
                "streak": col("day") - F.min("day").over(streak_window) + 1,
                "of_problem": F.sum("alerts").over(Window.partitionBy("ip", "problem")),
            }
        )
        .groupBy("ip")
        .agg(
            F.sum("alerts").alias("alerts"),
            F.max("day_no").cast("bigint").alias("alert_days"),
            F.max("streak").alias("longest_streak"),
            F.max("last_ts").alias("last_ts"),
            F.min(struct(-col("of_problem"), "problem"))["problem"].alias(
                "main_problem"
            ),
        )
        .filter(col("alert_days") >= min_days)
    )


def _flag_minute_counts(windowed_events: DataFrame, rules: BotRules) -> DataFrame:
    """Count events per IP, minute and category; ``alerts`` flags the IP's rule-violating minutes."""
    minute_window = Window.partitionBy(*_MINUTE_KEYS)
    return (
        count_by_category(windowed_events, *_MINUTE_KEYS)
        .select(
            struct("*").alias("cell"),
            count("category_id").over(minute_window).alias("categories"),
            *[
                F.sum(counter).over(minute_window).alias(counter)
                for counter in COUNTERS
            ],
        )
        .select("cell.*", rules.broken().alias("alerts"))
    )
