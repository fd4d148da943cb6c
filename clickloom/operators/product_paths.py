"""Product path analysis: transitions, PageRank, cart probabilities and attribution.

All functions expect clicks with a user, a category and a time (see ``filter_complete_clicks``). A
path step is a distinct click with a product. Clicks without one extend a session but are not steps.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lag,
    last,
    lit,
    struct,
    when,
)

from clickloom.functions.columns import is_true, one_if
from clickloom.operators.graphs import pagerank, propagate
from clickloom.operators.journeys import ADD_TO_CART
from clickloom.operators.ordering import with_previous_click
from clickloom.operators.sessions import (
    GAP_S,
    SESSION_ID_KEYS,
    SESSION_KEYS,
    SLOT_KEYS,
    aggregate_click_slots,
    assign_span_session_ids,
    time_slot,
)
from clickloom.workspace import materialize

_PRODUCT_KEYS = ("category", "product")


def count_transitions(clicks: DataFrame, gap_s: int = GAP_S) -> DataFrame:
    """Count in-session transitions between different products, and their share per source."""
    transitions = (
        _session_path_steps(clicks, ["event_time", "product"], gap_s)
        .filter(col("from_product") != col("product"))
        .groupBy("category", "from_product", col("product").alias("to_product"))
        .agg(count("*").alias("moves"), count_distinct("user_id").alias("users"))
    )
    outgoing_total = F.sum("moves").over(Window.partitionBy("category", "from_product"))
    return transitions.withColumn("move_share", col("moves") / outgoing_total)


def score_products_by_pagerank(
    clicks: DataFrame, gap_s: int = GAP_S, damping: float = 0.85, iterations: int = 20
) -> DataFrame:
    """Compute weighted PageRank for each category's products over the user transition graph."""
    order = ["event_time", *_PRODUCT_KEYS]
    product_clicks = (
        clicks.filter(col("product").isNotNull()).select("user_id", *order).distinct()
    )
    node = struct(*_PRODUCT_KEYS)
    previous_node = col("previous").dropFields("event_time")
    # A click with no incoming transition gets a null source, so one table covers every node.
    transitions = materialize(
        with_previous_click(product_clicks, ["user_id"], order, gap_s)
        .groupBy(
            when(previous_node != node, previous_node).alias("source"),
            node.alias("target"),
        )
        .agg(count("*").alias("weight"))
    )
    nodes = transitions.select(col("target").alias("node"))
    edges = transitions.filter(col("source").isNotNull())
    return pagerank(nodes, edges, damping, iterations).select("node.*", "score")


def cart_probabilities(
    clicks: DataFrame, gap_s: int = GAP_S, iterations: int = 20
) -> DataFrame:
    """Estimate each product's probability of reaching the cart within ``iterations`` more steps.

    Sessions up to their first cart click are modelled as walks in a Markov chain over a category's
    products, with the cart and the end of the session as absorbing states.
    """
    # Duplicate clicks count as self-transitions, except that the first cart click ends the walk.
    repeats = when(_is_add_to_cart(), 0).otherwise(col("copies") - 1)
    incoming = _transition_struct(
        "from_product", moves=lit(1), seen=lit(0), carts=lit(0)
    )
    self_loop = _transition_struct(
        "product", moves=repeats, seen=repeats + 1, carts=one_if(_is_add_to_cart())
    )
    counts = materialize(
        _path_steps_until_cart(clicks, gap_s)
        .select(
            "category", col("product").alias("to"), inline(array(incoming, self_loop))
        )
        .filter(col("product").isNotNull())
        .groupBy(*_PRODUCT_KEYS, "to")
        .agg(*[F.sum(name).alias(name) for name in ("moves", "seen", "carts")])
        .withColumn(
            "observations", F.sum("seen").over(Window.partitionBy(*_PRODUCT_KEYS))
        )
    )
    nodes = counts.groupBy(struct(*_PRODUCT_KEYS).alias("node"), "observations").agg(
        F.sum(col("carts") / col("observations")).alias("base"), lit(0.0).alias("value")
    )
    edges = counts.filter(col("moves") > 0).select(
        struct("category", col("to").alias("product")).alias("source"),
        struct(*_PRODUCT_KEYS).alias("target"),
        (col("moves") / col("observations")).alias("weight"),
    )
    return propagate(nodes, edges, iterations).select(
        "node.*", "observations", col("value").alias("cart_probability")
    )


def attribute_carts(clicks: DataFrame, gap_s: int = GAP_S) -> DataFrame:
    """Compute first-touch, last-touch and linear attribution for each session's first cart click.

    ``first_touch`` credits the session's first product and ``last_touch`` the one added to the
    cart. ``even_credit`` is split equally among all products up to that click, and ``assists``
    counts the sessions in which a product was on that path but was not the one added.
    """
    touches = (
        _path_steps_until_cart(clicks, gap_s)
        .filter(col("cart").isNotNull())
        .groupBy(*SESSION_ID_KEYS, "product")
        .agg(
            bool_or(col("from_product").isNull()).alias("entered"),
            bool_or(_is_add_to_cart()).alias("carted"),
        )
        .withColumn("products", count("*").over(Window.partitionBy(*SESSION_ID_KEYS)))
    )
    return touches.groupBy(*_PRODUCT_KEYS).agg(
        count_if("entered").alias("first_touch"),
        count_if("carted").alias("last_touch"),
        count_if(~col("carted")).alias("assists"),
        F.sum(1 / col("products")).alias("even_credit"),
    )


def _is_add_to_cart() -> Column:
    return is_true(col("event_type") == ADD_TO_CART)


def _transition_struct(source_col: str, **counters: Column) -> Column:
    counter_cols = [
        counter.cast("bigint").alias(name) for name, counter in counters.items()
    ]
    return struct(col(source_col).alias("product"), *counter_cols)


def _path_steps_until_cart(clicks: DataFrame, gap_s: int) -> DataFrame:
    order = ["event_time", "product", "event_type"]
    return _session_path_steps(clicks, order, gap_s).filter(
        ~is_true(struct(*order) > col("cart"))
    )


def _session_path_steps(clicks: DataFrame, order: list[str], gap_s: int) -> DataFrame:
    """Return path steps with ``copies``, ``session_id``, ``from_product`` and the session's ``cart``.

    Steps are sorted within each slot. The session context a slot needs (the last product before
    it and the first cart click) comes from one summary row per slot.
    """
    has_product = col("product").isNotNull()
    summaries = aggregate_click_slots(
        clicks,
        F.max(when(has_product, struct("event_time", "product"))).alias("last_stop"),
        F.min(when(has_product & _is_add_to_cart(), struct(*order))).alias("cart"),
        gap_s=gap_s,
    )
    session_window = Window.partitionBy(*SESSION_ID_KEYS)
    preceding_window = session_window.orderBy("slot").rowsBetween(
        Window.unboundedPreceding, -1
    )
    slots = assign_span_session_ids(summaries, gap_s=gap_s).select(
        *SLOT_KEYS,
        "session_id",
        last("last_stop.product", ignorenulls=True)
        .over(preceding_window)
        .alias("carried"),
        F.min("cart").over(session_window).alias("cart"),
    )
    return (
        clicks.filter(has_product)
        .groupBy(*SESSION_KEYS, *order)
        .agg(count("*").alias("copies"))
        .withColumn("slot", time_slot(gap_s))
        .withColumn(
            "before",
            lag("product").over(Window.partitionBy(*SLOT_KEYS).orderBy(*order)),
        )
        .join(slots, list(SLOT_KEYS), "left")
        .withColumn("from_product", coalesce("before", "carried"))
    )
