"""Item-based recommendations. An item is a (category, product) pair.

The link between two items is weighted by the number of direct transitions between them. A user's
score for an unseen item is its strongest link from an item they have seen, weighted by their clicks
and dwell time on the seen item. Popularity breaks ties and is the fallback for unlinked items.

The top-k ranking is exact even though most candidates are pruned. For a user who has seen n items,
the first n + k entries of any ranked list contain at least k unseen items, so no later entry of
that list can be in their top k. The first pass scores only the head of each list. The tail is
scored only if its next entry could still displace one of the user's current top k.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_distinct,
    desc,
    explode,
    inline,
    least,
    lit,
    log1p,
    row_number,
    sequence,
    struct,
    when,
)

from clickloom.functions.times import MINUTE, seconds_between
from clickloom.operators.joins import join_salted
from clickloom.operators.ordering import with_previous_click, with_row_no
from clickloom.operators.sessions import GAP_S
from clickloom.workspace import materialize, temporary_folder

_ITEM_KEYS = ("category", "product")
# Greater than any real score, so it survives the max aggregation and marks seen items for removal.
_SEEN_SENTINEL = float("inf")


def recommend_items(
    clicks: DataFrame, count: int = 10, gap_s: int = GAP_S
) -> DataFrame:
    """Return the top ``count`` unseen items per user, or all unseen items if there are fewer.

    Every row of ``clicks`` must have a user, category, product and event time.
    """
    with temporary_folder(clicks.sparkSession) as temp_dir:
        transitions = materialize(
            _aggregate_user_transitions(clicks, gap_s), f"{temp_dir}/steps"
        )
        # Assign item IDs in descending order of popularity so the ID doubles as a tie-breaker.
        popularity = transitions.groupBy("name").agg(
            count_distinct("user_id").alias("users")
        )
        items = with_row_no(popularity, [desc("users"), "name"]).drop("users")
        for key_col, id_col in (("name", "item"), ("origin", "other")):
            transitions = join_salted(
                transitions,
                items.toDF(key_col, id_col),
                [key_col],
                col("user_id"),
                "left",
            )
            transitions = materialize(transitions.drop(key_col), f"{temp_dir}/{id_col}")
        seen = materialize(_compute_interest_scores(transitions), f"{temp_dir}/seen")
        links = materialize(_rank_item_links(transitions), f"{temp_dir}/links")
        top_items = materialize(
            _recommend_unseen(seen, links, items.count(), count, temp_dir)
        )
    recommendations = join_salted(
        top_items, items.toDF("name", "item"), ["item"], col("user_id")
    )
    return recommendations.select("user_id", "item_rank", "name.*")


def _recommend_unseen(
    seen: DataFrame, links: DataFrame, num_items: int, count: int, temp_dir: str
) -> DataFrame:
    head_size = 2 * count
    score = col("interest") * col("moves")
    in_head = col("place") <= head_size
    top_links = links.groupBy("item").agg(
        collect_list(when(in_head, struct("other", "moves"))).alias("head"),
        F.max(when(~in_head, col("moves"))).alias("next_moves"),
        F.count("*").alias("links"),
    )
    user_links = join_salted(seen, top_links, ["item"], col("user_id"))
    rank_limits = seen.groupBy("user_id").agg((F.count("*") + count).alias("reach"))
    popular = rank_limits.select(
        "user_id", _explode_candidate_ranks(1, lit(num_items)), lit(0.0)
    )
    head_candidates = user_links.select("*", inline("head")).select(
        "user_id", "other", score
    )
    initial_top = materialize(
        _select_top_unseen(seen, head_candidates.union(popular), count),
        f"{temp_dir}/leading",
    )
    thresholds = (
        initial_top.groupBy("user_id")
        .agg(F.min("score").alias("bar"))
        .join(rank_limits, "user_id")
    )
    tail_candidates = (
        user_links.join(thresholds.filter(col("reach") > head_size), "user_id")
        .filter(col("interest") * col("next_moves") >= col("bar"))
        .withColumn("place", _explode_candidate_ranks(head_size + 1, col("links")))
        .join(links, ["item", "place"])
        .select("user_id", "other", score)
    )
    return _select_top_unseen(
        seen, initial_top.drop("item_rank").union(tail_candidates), count
    )


def _select_top_unseen(seen: DataFrame, candidates: DataFrame, count: int) -> DataFrame:
    """Return each user's top ``count`` candidates by score, excluding items they have seen."""
    rank_window = Window.partitionBy("user_id").orderBy(desc("score"), "item")
    return (
        seen.select("user_id", "item", lit(_SEEN_SENTINEL).alias("score"))
        .union(candidates)
        .groupBy("user_id", "item")
        .agg(F.max("score").alias("score"))
        .filter(col("score") < _SEEN_SENTINEL)
        .withColumn("item_rank", row_number().over(rank_window))
        .filter(col("item_rank") <= count)
    )


def _explode_candidate_ranks(start_rank: int, max_rank: Column) -> Column:
    return explode(sequence(lit(start_rank), least("reach", max_rank)))


def _aggregate_user_transitions(clicks: DataFrame, gap_s: int) -> DataFrame:
    """Sum clicks and elapsed time by user, item (``name``) and previous item (``origin``)."""
    sort_keys = ["event_time", *_ITEM_KEYS]
    distinct_clicks = clicks.select("user_id", *sort_keys).distinct()
    previous_item = col("previous").dropFields("event_time")
    return (
        with_previous_click(distinct_clicks, ["user_id"], sort_keys, gap_s)
        .groupBy(
            "user_id", struct(*_ITEM_KEYS).alias("name"), previous_item.alias("origin")
        )
        .agg(
            F.count("*").alias("clicks"),
            F.sum(seconds_between("previous.event_time", "event_time")).alias(
                "origin_s"
            ),
        )
    )


def _compute_interest_scores(transitions: DataFrame) -> DataFrame:
    """Compute ``interest`` per user and seen item, counting a click as one minute of dwell time."""
    clicked = transitions.select(
        "user_id", "item", (col("clicks") * MINUTE).alias("seconds")
    )
    viewed = transitions.filter(col("other").isNotNull()).select(
        "user_id", "other", "origin_s"
    )
    interest = log1p(F.sum("seconds") / MINUTE).alias("interest")
    return clicked.union(viewed).groupBy("user_id", "item").agg(interest)


def _rank_item_links(transitions: DataFrame) -> DataFrame:
    """Count each pair's transitions in both directions (``moves``); rank per item (``place``)."""
    edges = transitions.filter(col("item") != col("other")).select(
        "item", "other", "clicks"
    )
    rank_window = Window.partitionBy("item").orderBy(desc("moves"), "other")
    return (
        edges.union(edges.select("other", "item", "clicks"))
        .groupBy("item", "other")
        .agg(F.sum("clicks").alias("moves"))
        .withColumn("place", row_number().over(rank_window))
    )
