"""Detect click rings: IPs that repeatedly click the same category in the same minutes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, coalesce, col, count, lit, xxhash64

from clickloom.operators.activity import CLICK, assign_event_windows
from clickloom.operators.graphs import connected_components
from clickloom.operators.joins import join_salted
from clickloom.operators.overlaps import summarize_links
from clickloom.workspace import materialize, temporary_folder

_TARGET_KEYS = ["category_id", "window_start"]


def find_click_rings(
    events: DataFrame, max_clicks: int = 3, min_shared: int = 3
) -> DataFrame:
    """Return each linked IP with its ``ring`` (the smallest member), ``ring_size`` and ``links``.

    A *target* is a (category, minute) pair, and an IP *hits* it with over ``max_clicks`` clicks.
    IPs sharing at least ``min_shared`` targets are linked; each connected component is a ring.

    IPs driven by the same script hit identical targets, so they are collapsed to one representative
    (``leader``). Link counts and connectivity for near-duplicates are computed without enumerating
    every pair.
    """
    with temporary_folder(events.sparkSession) as temp_dir:
        hits = materialize(_find_shared_hits(events, max_clicks), f"{temp_dir}/hits")
        return materialize(_build_rings(hits, min_shared, temp_dir))


def _build_rings(hits: DataFrame, min_shared: int, temp_dir: str) -> DataFrame:
    members = _group_ips_with_identical_hits(hits, min_shared, temp_dir)
    leaders = members.filter(col("ip") == col("leader")).select("leader", "twins")
    memberships = (
        hits.withColumnRenamed("ip", "leader")
        .join(leaders.toDF("leader", "weight"), "leader")
        .select(
            lit("").alias("scope"),
            col("leader").alias("member"),
            "weight",
            *_TARGET_KEYS,
        )
    )
    links = materialize(
        summarize_links(memberships, _TARGET_KEYS, min_shared), f"{temp_dir}/links"
    )
    degrees = links.groupBy(col("member").alias("leader")).agg(
        F.sum("partners").alias("linked")
    )
    edges = links.select(col("member").alias("source"), col("other").alias("target"))
    components = connected_components(edges.dropna(), f"{temp_dir}/components")
    leader_rings = (
        leaders.join(degrees, "leader", "left")
        .join(components.toDF("leader", "component"), "leader", "left")
        .select(
            "leader",
            "twins",
            coalesce("component", "leader").alias("ring"),
            (col("twins") - 1 + coalesce("linked", lit(0))).alias("links"),
        )
        .filter(col("links") > 0)
    )
    leader_rings = materialize(leader_rings, f"{temp_dir}/placed")
    ring_sizes = leader_rings.groupBy("ring").agg(F.sum("twins").alias("ring_size"))
    leader_stats = join_salted(leader_rings, ring_sizes, ["ring"], col("leader"))
    ring_members = join_salted(
        members.drop("twins"), leader_stats, ["leader"], col("ip")
    )
    return ring_members.select("ip", "ring", "ring_size", "links")


def _find_shared_hits(events: DataFrame, max_clicks: int) -> DataFrame:
    """Return the (IP, target) pairs for targets hit by more than one IP."""
    hits = (
        assign_event_windows(events)
        .filter((col("event_type") == CLICK) & col("category_id").isNotNull())
        .groupBy("ip", *_TARGET_KEYS)
        .count()
        .filter(col("count") > max_clicks)
        .drop("count")
    )
    shared_targets = hits.groupBy(*_TARGET_KEYS).count().filter(col("count") > 1)
    return hits.join(shared_targets, _TARGET_KEYS, "left_semi")


def _group_ips_with_identical_hits(
    hits: DataFrame, min_shared: int, temp_dir: str
) -> DataFrame:
    """Group IPs by a 128-bit hash of their targets.

    Returns ``ip``, ``leader`` (the group's smallest IP) and ``twins`` (the group size).
    """
    fingerprint_cols = ["targets", "hash_1", "hash_2"]
    fingerprints = (
        hits.groupBy("ip")
        .agg(
            count("*").alias("targets"),
            bit_xor(xxhash64(lit(1), *_TARGET_KEYS)).alias("hash_1"),
            bit_xor(xxhash64(lit(2), *_TARGET_KEYS)).alias("hash_2"),
        )
        .filter(col("targets") >= min_shared)
    )
    fingerprints = materialize(fingerprints, f"{temp_dir}/prints")
    groups = fingerprints.groupBy(*fingerprint_cols).agg(
        F.min("ip").alias("leader"), count("*").alias("twins")
    )
    members = join_salted(fingerprints, groups, fingerprint_cols, col("ip"))
    return materialize(members.select("ip", "leader", "twins"), f"{temp_dir}/members")
