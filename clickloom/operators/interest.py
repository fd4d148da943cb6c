"""Product interest metrics based on votes and price watches.

Both reports expect clicks with a user, a category and a time (see ``filter_complete_clicks``), and
exclude those without a product. They only use min, max and sum aggregates, which are partially
aggregated before each shuffle, so highly active users do not cause skew.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    lit,
    sqrt,
    struct,
    when,
)

from clickloom.operators.journeys import ADD_TO_CART, CART_FUNNEL

UPVOTE = "upvote"
DOWNVOTE = "downvote"
WATCH_PRICE = "watch price"
# The z-score for a two-sided 95% confidence interval.
Z_95 = 1.96


def score_votes(clicks: DataFrame, z: float = Z_95) -> DataFrame:
    """Return upvoter, downvoter and total vote counts, and a ranking ``score``, per product.

    Only a user's latest vote counts, so a single account cannot inflate a score; the downvote wins
    a timestamp tie. The score is the lower bound of the Wilson interval for the share of upvoters,
    which ranks 90 out of 100 above 2 out of 2.
    """
    vote = struct("event_time", (col("event_type") == DOWNVOTE).alias("is_down"))
    return (
        clicks.filter(
            col("product").isNotNull() & col("event_type").isin(UPVOTE, DOWNVOTE)
        )
        .groupBy("category", "product", "user_id")
        .agg(F.max(vote).is_down.alias("is_down"), count("*").alias("votes"))
        .groupBy("category", "product")
        .agg(
            count_if(~col("is_down")).alias("upvoters"),
            count_if("is_down").alias("downvoters"),
            F.sum("votes").alias("votes_cast"),
        )
        .withColumn("score", _wilson_lower_bound(col("upvoters"), col("downvoters"), z))
    )


def compare_price_watchers(clicks: DataFrame) -> DataFrame:
    """Count cart conversions per category, with and without a price watch.

    A user-product pair is ``watched`` if the user ever watched the price, and otherwise
    ``only_opened`` if they opened the details. It converts if the user adds the product to the
    cart after the first such click, in any session.
    """

    def event_time_for(event_type: str) -> Column:
        return when(col("event_type") == event_type, col("event_time"))

    open_event_type = CART_FUNNEL["opened"]
    watched_at = col("watched_at")
    opened_at = col("opened_at")
    carted_at = col("carted_at")
    return (
        clicks.filter(col("product").isNotNull())
        .filter(col("event_type").isin(WATCH_PRICE, open_event_type, ADD_TO_CART))
        .groupBy("category", "product", "user_id")
        .agg(
            F.min(event_time_for(WATCH_PRICE)).alias("watched_at"),
            F.min(event_time_for(open_event_type)).alias("opened_at"),
            F.max(event_time_for(ADD_TO_CART)).alias("carted_at"),
        )
        .filter(watched_at.isNotNull() | opened_at.isNotNull())
        .groupBy("category")
        .agg(
            count(watched_at).alias("watched"),
            count_if(carted_at > watched_at).alias("watched_then_carted"),
            count_if(watched_at.isNull()).alias("only_opened"),
            count_if(watched_at.isNull() & (carted_at > opened_at)).alias(
                "opened_then_carted"
            ),
        )
    )


def _wilson_lower_bound(upvoters: Column, downvoters: Column, z: float) -> Column:
    voters = upvoters + downvoters
    margin = z * sqrt(upvoters / voters * downvoters + z * z / 4)
    return greatest((upvoters + z * z / 2 - margin) / (voters + z * z), lit(0.0))
