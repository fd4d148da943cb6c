"""The three bot detection rules, evaluated per IP address and time window."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col, floor, greatest, lit, when

# Labels stored in alert tables. Downstream consumers match these exact strings, including the typo.
CATEGORY_SWITCH = "Frequent category switch"
EVENT_RATE = "Enormous event rate"
CLICK_RATIO = "Suspiciuos view/clicks ratio"


def click_ratio() -> Column:
    """Return the click-to-view ratio, treating a view count of zero as one."""
    return col("click_count") / greatest("view_count", lit(1))


@dataclass(frozen=True)
class BotRules:
    """Thresholds on the columns ``categories``, ``calls``, ``click_count`` and ``view_count``.

    A rule fires only when its threshold is strictly exceeded. With ``whole_ratio``, the click ratio
    is rounded down first, so 7 clicks with 2 views do not exceed the default threshold.
    """

    max_categories: int | Column = 5
    max_calls: int | Column = 1000
    max_ratio: int | Column = 3
    whole_ratio: bool = False

    def too_many_categories(self) -> Column:
        return col("categories") > self.max_categories

    def too_many_calls(self) -> Column:
        return col("calls") > self.max_calls

    def too_many_clicks(self) -> Column:
        ratio = floor(click_ratio()) if self.whole_ratio else click_ratio()
        return ratio > self.max_ratio

    def broken(self) -> Column:
        """Check whether any rule fires."""
        return (
            self.too_many_categories() | self.too_many_calls() | self.too_many_clicks()
        )

    def volume_problem(self) -> Column:
        """Return the label for the category or event rate rule, or null if neither fires.

        Both rules are monotonic: additional events cannot reverse a violation.
        """
        return when(self.too_many_categories(), CATEGORY_SWITCH).when(
            self.too_many_calls(), EVENT_RATE
        )

    def problem(self) -> Column:
        """Return the label of the first rule that fires, or null if none do."""
        return self.volume_problem().when(self.too_many_clicks(), CLICK_RATIO)


DEFAULT_RULES = BotRules()
WHOLE_RATIO_RULES = BotRules(whole_ratio=True)
