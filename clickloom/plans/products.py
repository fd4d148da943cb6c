"""Queries for product dwell time and user navigation paths between products."""

from pyspark.sql import DataFrame, SparkSession

from clickloom.operators import interest, journeys, product_paths, runs
from clickloom.operators.action_patterns import mine_action_patterns
from clickloom.operators.co_views import find_co_viewed_products
from clickloom.operators.sessions import filter_complete_clicks
from clickloom.sources.tables import read_table


def product_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's runs of consecutive clicks on one product, with their durations."""
    return runs.build_product_runs(_read_clicks(spark, data_dir)).drop("ends_blank")


def product_rank_shortest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by ascending dwell time per category and return ranks one to nine."""
    return runs.shortest_viewed_products(_read_clicks(spark, data_dir))


def top_products_by_dwell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by dwell time in each category."""
    return runs.longest_viewed_products(_read_clicks(spark, data_dir))


def user_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each user's visits across categories, with entry, exit and category switches."""
    return journeys.summarize_visits(_read_complete_clicks(spark, data_dir))


def session_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions per category at each ordered funnel step: details, stock check, cart."""
    return journeys.cart_funnel(_read_complete_clicks(spark, data_dir))


def product_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count product-to-product transitions within sessions."""
    return product_paths.count_transitions(_read_complete_clicks(spark, data_dir))


def product_co_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each product, find the five products most often viewed in the same session."""
    return find_co_viewed_products(_read_complete_clicks(spark, data_dir))


def product_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's PageRank in the navigation graph."""
    return product_paths.score_products_by_pagerank(
        _read_complete_clicks(spark, data_dir)
    )


def cart_reach_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that a browsing path from each product reaches the cart."""
    return product_paths.cart_probabilities(_read_complete_clicks(spark, data_dir))


def cart_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute first-touch, last-touch and linear cart attribution for each product."""
    return product_paths.attribute_carts(_read_complete_clicks(spark, data_dir))


def session_action_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine sequences of two to five actions that occur in at least 1% of sessions."""
    return mine_action_patterns(_read_complete_clicks(spark, data_dir))


def product_vote_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count product upvotes and downvotes, one vote per user, with a conservative ranking score."""
    return interest.score_votes(_read_complete_clicks(spark, data_dir))


def price_watch_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare cart conversion rates of price-watched and view-only products per category."""
    return interest.compare_price_watchers(_read_complete_clicks(spark, data_dir))


def _read_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shop_events")


def _read_complete_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_complete_clicks(_read_clicks(spark, data_dir))
