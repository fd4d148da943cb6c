"""Exact counts of the groups that two members share, without enumerating pairs in large groups.

A group of up to ``small_group`` members produces a bounded number of pairs per member, which are
aggregated before the shuffle. Larger groups are never expanded. Their members are hashed into
shards, and each task processes one *tile* (a shard-by-shard block) of the co-occurrence matrix. It
adds the small-group counts for that tile, and emits either each member's top neighbours or only
link counts and a spanning forest. The shard count scales with the measured load, so the input size
and work per tile stay roughly constant.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    greatest,
    inline,
    pmod,
    row_number,
    sqrt,
    struct,
    to_json,
    xxhash64,
)

from clickloom.operators.forests import UnionFind
from clickloom.shipping import register_module_by_value
from clickloom.workspace import materialize

register_module_by_value(__name__)

MAX_SMALL_GROUP_SIZE = 64
PAIRS_PER_TILE = 1_000_000

_MEMBERSHIPS_PER_SHARD = 500_000


def count_overlaps(
    memberships: DataFrame,
    group_cols: Sequence[str],
    min_shared: int,
    top_k: int | None = None,
    small_group: int = MAX_SMALL_GROUP_SIZE,
    tile_pairs: int = PAIRS_PER_TILE,
) -> DataFrame:
    """Return ordered (``member``, ``other``) pairs per ``scope`` sharing ``min_shared`` or more groups.

    ``memberships`` must have distinct, non-null rows of the strings ``scope`` and ``member`` plus
    ``group_cols``; it is read twice. ``shared`` is the number of common groups. If ``top_k`` is set,
    each member keeps that many pairs, ranked in ``pair_rank`` by ``shared`` and then by name.
    """
    pairs, tiles = _build_pairs_and_tiles(
        memberships, group_cols, min_shared, small_group, tile_pairs
    )
    if tiles is not None:
        tile_overlaps = tiles.applyInPandas(
            lambda tile: _count_tile_overlaps(tile, min_shared, top_k),
            "scope string, member string, other string, shared bigint",
        )
        pairs = tile_overlaps.unionByName(pairs)
    if top_k is None:
        return pairs
    rank_window = Window.partitionBy("scope", "member").orderBy(desc("shared"), "other")
    ranked = pairs.withColumn("pair_rank", row_number().over(rank_window))
    return ranked.where(col("pair_rank") <= top_k)


def summarize_links(
    memberships: DataFrame,
    group_cols: Sequence[str],
    min_shared: int,
    small_group: int = MAX_SMALL_GROUP_SIZE,
    tile_pairs: int = 100 * PAIRS_PER_TILE,
) -> DataFrame:
    """Summarize the overlap graph for computing weighted degrees and connected components.

    Members are linked if they share at least ``min_shared`` groups. ``memberships`` is as for
    :func:`count_overlaps`, plus each member's integer ``weight``. Summing ``partners`` per
    ``member`` gives the total weight of its neighbours. Rows with a non-null ``other`` are edges
    that preserve the graph's connectivity. A tile emits at most two rows per member, regardless
    of the number of links.
    """
    pairs, tiles = _build_pairs_and_tiles(
        memberships, group_cols, min_shared, small_group, tile_pairs, "weight"
    )
    links = pairs.select("scope", "member", "other", col("weight").alias("partners"))
    if tiles is None:
        return links
    summaries = tiles.applyInPandas(
        lambda tile: _summarize_tile(tile, min_shared),
        "scope string, member string, other string, partners bigint",
    )
    return summaries.unionByName(links)


def _build_pairs_and_tiles(
    memberships: DataFrame,
    group_cols: Sequence[str],
    min_shared: int,
    small_group: int,
    tile_pairs: int,
    *extra_cols: str,
) -> tuple[DataFrame, GroupedData | None]:
    """Return the pairs fully counted from small groups, and tiles for the remaining pairs.

    The tiles are ``None`` if no group is large. ``extra_cols`` are passed through from the
    ``other`` member of each pair.
    """
    candidates = _candidate_memberships(memberships, group_cols, min_shared)
    is_large = col("size") > small_group
    meets_threshold = col("shared") >= min_shared
    pairs = (
        candidates.where(~is_large)
        .groupBy("scope", *group_cols)
        .agg(
            collect_list(struct(col("member").alias("other"), *extra_cols)).alias(
                "members"
            )
        )
        .select("scope", "members", explode("members.other").alias("member"))
        .select("scope", "member", inline("members"))
        .where(col("member") != col("other"))
        .groupBy("scope", "member", "other", *extra_cols)
        .agg(count("*").alias("shared"))
    )
    large_memberships = candidates.where(is_large).select(
        "scope", "member", *extra_cols, to_json(struct(*group_cols)).alias("group")
    )
    if large_memberships.isEmpty():
        return pairs.where(meets_threshold), None
    shards = materialize(_assign_shards(candidates, small_group, tile_pairs))
    untiled_pairs, tiles = _assign_tiles(pairs, large_memberships, shards)
    return untiled_pairs.where(meets_threshold), tiles


def _candidate_memberships(
    memberships: DataFrame, group_cols: Sequence[str], min_shared: int
) -> DataFrame:
    """Prune memberships that cannot contribute to a pair, and add each group's ``size``."""
    frequent_members = (
        memberships.groupBy("scope", "member").count().where(col("count") >= min_shared)
    )
    candidates = memberships.join(frequent_members, ["scope", "member"], "left_semi")
    group_sizes = candidates.groupBy("scope", *group_cols).agg(count("*").alias("size"))
    return materialize(
        candidates.join(group_sizes.where(col("size") > 1), ["scope", *group_cols])
    )


def _assign_shards(
    memberships: DataFrame, small_group: int, tile_pairs: int
) -> DataFrame:
    """Assign a ``shard`` to every member of a large group."""
    members = (
        memberships.groupBy("scope", "member")
        .agg(
            count_if(col("size") > small_group).alias("large"),
            F.sum("size").alias("pairs"),
        )
        .where(col("large") > 0)
    )
    required_shards = greatest(
        F.sum("large") / _MEMBERSHIPS_PER_SHARD, sqrt(F.sum("pairs") / tile_pairs)
    )
    shard_counts = members.groupBy("scope").agg(ceil(required_shards).alias("shards"))
    return members.join(shard_counts, "scope").select(
        "scope", "member", pmod(xxhash64("member"), "shards").alias("shard")
    )


def _assign_tiles(
    pairs: DataFrame, large_memberships: DataFrame, shards: DataFrame
) -> tuple[DataFrame, GroupedData]:
    other_renames = {"member": "other", "shard": "other_shard"}
    sharded_pairs = pairs.join(shards, ["scope", "member"], "left").join(
        shards.withColumnsRenamed(other_renames), ["scope", "other"], "left"
    )
    in_tile = col("shard").isNotNull() & col("other_shard").isNotNull()

    sharded = large_memberships.join(shards, ["scope", "member"])
    group_shards = sharded.groupBy("scope", "group").agg(
        collect_set("shard").alias("reach")
    )
    replicated = sharded.join(group_shards, ["scope", "group"]).withColumn(
        "reach", explode("reach")
    )
    tile_rows = replicated.withColumnRenamed("reach", "other_shard")
    tile_columns = replicated.withColumnsRenamed(other_renames).withColumnRenamed(
        "reach", "shard"
    )

    tiles = (
        sharded_pairs.where(in_tile)
        .unionByName(tile_rows, allowMissingColumns=True)
        .unionByName(tile_columns, allowMissingColumns=True)
        .groupBy("scope", "shard", "other_shard")
    )
    return sharded_pairs.where(~in_tile).drop("shard", "other_shard"), tiles


def _count_tile_overlaps(
    tile: pd.DataFrame, min_shared: int, top_k: int | None
) -> pd.DataFrame:
    member_codes, members = pd.factorize(tile["member"])
    other_codes, others = pd.factorize(tile["other"], sort=True)
    neighbours_by_member, counts = [], []
    for shared in _iter_matrix_product_rows(tile, member_codes, other_codes):
        neighbours = np.flatnonzero(shared >= min_shared)
        if top_k is not None:
            # Keep one extra, since the candidates may include a self-pair.
            neighbours = neighbours[
                np.argsort(-shared[neighbours], kind="stable")[: top_k + 1]
            ]
        neighbours_by_member.append(neighbours)
        counts.append(shared[neighbours])
    result = pd.DataFrame(
        {
            "scope": tile["scope"].iloc[0],
            "member": members.repeat(
                [len(neighbours) for neighbours in neighbours_by_member]
            ),
            "other": others[np.concatenate(neighbours_by_member)],
            "shared": np.concatenate(counts),
        }
    )
    return result[result["member"] != result["other"]]


def _summarize_tile(tile: pd.DataFrame, min_shared: int) -> pd.DataFrame:
    # Factorize both sides together, members first, so they share one union-find index space.
    codes, names = pd.factorize(pd.concat([tile["member"], tile["other"]]))
    member_codes, other_codes = codes.reshape(2, -1)
    weights, degrees = np.zeros((2, len(names)), np.int64)
    weights[other_codes[other_codes >= 0]] = tile["weight"].to_numpy()[other_codes >= 0]
    forest = UnionFind(len(names))
    for member_code, shared in enumerate(
        _iter_matrix_product_rows(tile, member_codes, other_codes)
    ):
        neighbours = np.flatnonzero(shared >= min_shared)
        degrees[member_code] = weights[neighbours[neighbours != member_code]].sum()
        forest.unite(np.full_like(neighbours, member_code), neighbours)
    children, roots = forest.edges()
    others = np.full(len(names), None)
    others[children] = names[roots]
    result = pd.DataFrame(
        {
            "scope": tile["scope"].iloc[0],
            "member": names,
            "other": others,
            "partners": degrees,
        }
    )
    return result[result["other"].notna() | (degrees > 0)]


def _iter_matrix_product_rows(
    tile: pd.DataFrame, member_codes: np.ndarray, other_codes: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield each row of the product of a tile's (member, group) and (group, other) matrices."""
    group_codes, groups = pd.factorize(tile["group"])
    # Treat each small-group pair count as a weighted group containing only its two members.
    group_codes = np.where(
        group_codes < 0, len(groups) + np.arange(len(tile)), group_codes
    )
    weights = tile["shared"].fillna(1).to_numpy(dtype=float)

    other_rows = np.flatnonzero(other_codes >= 0)
    other_rows = other_rows[np.argsort(group_codes[other_rows], kind="stable")]
    group_size = np.bincount(group_codes[other_rows], minlength=group_codes.max() + 1)
    group_end = np.cumsum(group_size)

    member_rows = np.flatnonzero(member_codes >= 0)
    member_rows = member_rows[np.argsort(member_codes[member_rows], kind="stable")]
    for member_groups in np.split(
        group_codes[member_rows], np.cumsum(np.bincount(member_codes[member_rows]))[:-1]
    ):
        sizes = group_size[member_groups]
        matches = other_rows[
            np.repeat(group_end[member_groups] - np.cumsum(sizes), sizes)
            + np.arange(sizes.sum())
        ]
        yield np.bincount(other_codes[matches], weights[matches]).astype(np.int64)
