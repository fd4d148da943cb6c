"""Site traffic analysis: IP profiles, spike and click ring detection, and approximate metrics."""

from pyspark.sql import DataFrame, SparkSession

from clickloom.operators import profiles, sketches
from clickloom.operators.activity import assign_event_windows
from clickloom.operators.rings import find_click_rings
from clickloom.sources.tables import read_table
from clickloom.workspace import materialize, new_temp_path


def ip_behaviour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each IP's event volume, category switching, peak rate and timing regularity."""
    return profiles.profile_addresses(_read_events(spark, data_dir))


def category_traffic_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hourly traffic spikes per category, with the top contributing IP for each."""
    return profiles.find_spikes(_read_events(spark, data_dir))


def click_ring_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of IPs that repeatedly click the same category in the same minute."""
    return find_click_rings(_read_events(spark, data_dir))


def ip_window_activity_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events and approximate distinct categories per IP and minute.

    Each group uses a fixed amount of memory.
    """
    windowed_events = assign_event_windows(
        _read_events(spark, data_dir), keep_anonymous=True
    )
    return sketches.approximate_window_activity(windowed_events)


def approx_unique_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a visitor sketch per category and day, and estimate all totals from the sketches."""
    visitor_sketches = sketches.summarize_visitors(_read_events(spark, data_dir))
    return sketches.estimate_visitors(
        materialize(visitor_sketches, new_temp_path(spark, "visitor-sketches"))
    )


def approx_arrival_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly arrival delay quantiles to help choose a watermark delay."""
    return sketches.delay_quantiles(_read_events(spark, data_dir))


def heavy_hitter_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IPs that account for at least 0.2% of a day's traffic, using bounded memory."""
    return sketches.heavy_hitters(_read_events(spark, data_dir))


def _read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "activity_events")
