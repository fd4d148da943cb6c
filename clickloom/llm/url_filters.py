"""URL filtering with allow/block lists and association rules mined from labelled URLs.

Spark's FP-growth finds frequent token itemsets among blocked URLs. These are pruned by support and
confidence, and the remaining rules are matched through an inverted index.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import astuple, dataclass
from itertools import batched, combinations

import pyarrow as pa
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    size,
    transform,
    when,
)

from clickloom.functions.columns import ColumnOrName
from clickloom.llm.columns import text_or_empty
from clickloom.llm.storage import checkpoint_rows
from clickloom.llm.url_lists import (
    ALLOW,
    BLOCK,
    URL_PARTS,
    RuleList,
    apply_listed_rules,
)
from clickloom.settings import shuffle_partitions
from clickloom.shipping import broadcast_with_code
from clickloom.workspace import temporary_folder

_SETS_PER_BATCH = 1 << 14

TokenSet = tuple[str, ...]


@dataclass(frozen=True)
class MinedRule:
    """An association rule that blocks URLs containing all of ``tokens``.

    ``support`` is the number of matching URLs that were blocked, and ``confidence`` their fraction.
    """

    tokens: TokenSet
    support: int
    confidence: float


@dataclass(frozen=True)
class MiningConfig:
    """Thresholds and limits for association rule mining.

    A rule must match at least a ``min_support`` fraction of blocked URLs, and at least
    ``min_count`` of them.

    FP-growth enumerates every frequent subset of a URL's tokens, regardless of size. URLs with more
    than ``max_tokens`` frequent tokens are mined level-wise instead, which yields the same rules.
    A step with more than ``max_candidates`` frequent itemsets raises ``ValueError``. This bounds
    the data collected and broadcast without silently dropping rules.
    """

    min_support: float = 0.002
    min_count: int = 8
    min_confidence: float = 0.9
    max_rule_tokens: int = 3
    max_tokens: int = 10
    max_candidates: int = 1_000_000


def rules_to_table(spark: SparkSession, rules: Sequence[MinedRule]) -> DataFrame:
    """Convert mined rules to a DataFrame so they can be stored, inspected or edited before use."""
    schema = "tokens array<string>, support bigint, confidence double"
    return spark.createDataFrame([astuple(rule) for rule in rules], schema).coalesce(1)


def rules_from_table(rules_df: DataFrame) -> list[MinedRule]:
    """Collect the rules from :func:`rules_to_table`; :class:`MiningConfig` bounds the row count."""
    rules = (
        MinedRule(tuple(row.tokens), row.support, row.confidence)
        for row in rules_df.collect()
    )
    return _sort_by_confidence(rules)


def url_tokens(url: ColumnOrName = "url") -> Column:
    """Return a URL's distinct alphabetic tokens, each prefixed with host, path or query."""

    def tokenize_component(group: int, component: str) -> Column:
        text = lower(regexp_extract(text_or_empty(url), URL_PARTS, group))
        words = regexp_extract_all(text, lit(r"\p{L}+"), 0)
        return transform(words, lambda word: concat(lit(f"{component}:"), word))

    return array_distinct(
        concat(
            tokenize_component(1, "host"),
            tokenize_component(2, "path"),
            tokenize_component(3, "query"),
        )
    )


def mine_rules(
    labelled_df: DataFrame, config: MiningConfig = MiningConfig()
) -> list[MinedRule]:
    """Mine block rules from ``url`` and the boolean ``blocked`` label, highest confidence first.

    Rows with a null label are ignored, and duplicate rows are each counted. A rule is pruned if a
    subset of its tokens is already a rule. Returns no rules if there are too few blocked URLs.
    """
    spark = labelled_df.sparkSession
    with temporary_folder(spark) as temp_dir:
        tokens_df = labelled_df.select(url_tokens().alias("tokens"), "blocked").dropna()
        tokens_df = checkpoint_rows(tokens_df, f"{temp_dir}/tokens")
        n_blocked = tokens_df.filter("blocked").count()
        min_count = max(config.min_count, math.ceil(config.min_support * n_blocked), 1)
        if n_blocked < min_count:
            return []
        token_stats = _count_support(tokens_df, col("tokens"), min_count, config)
        rules, stems = _split_rules_and_stems(
            {(token,): stats for token, stats in token_stats.items()}, {}, config
        )
        if len(stems) < 2 or config.max_rule_tokens < 2:
            return _sort_by_confidence(rules)
        generator = _CandidateItemsets(
            tokens_df.filter("blocked"), sorted(stems), min_count, config, temp_dir
        )
        for _ in range(1, config.max_rule_tokens):
            if not (candidates := generator.extending(stems)):
                break
            matched_ids = _match_token_sets(spark, candidates, col("tokens"))
            itemset_stats = _count_support(tokens_df, matched_ids, min_count, config)
            new_rules, stems = _split_rules_and_stems(
                {candidates[i]: itemset_stats[i] for i in itemset_stats}, stems, config
            )
            rules += new_rules
    return _sort_by_confidence(rules)


def judge_urls(
    pages: DataFrame, listed_rules: RuleList, mined_rules: Sequence[MinedRule]
) -> DataFrame:
    """Add ``host``, ``path``, the listed ``rule``, the best ``mined_rule`` and the ``verdict``.

    A matching listed rule takes precedence. Otherwise a URL is blocked if a mined rule matches.
    The first match is reported, so ``mined_rules`` should be ordered by descending confidence.
    A null URL, or one without ``://``, has an empty host and path and is allowed. All rows and
    other columns are preserved; columns named like the new ones are overwritten. No shuffle is
    required unless the list is too large to broadcast.
    """
    token_sets = [rule.tokens for rule in mined_rules]
    index = broadcast_with_code(pages.sparkSession, _InvertedIndex(token_sets))

    def find_best_rule(tokens: pa.Array) -> pa.Array:
        return pa.array(
            map(index.value.describe_first, tokens.to_pylist()), pa.string()
        )

    fallback = when(col("mined_rule").isNull(), ALLOW).otherwise(BLOCK)
    return (
        apply_listed_rules(pages, listed_rules)
        .withColumn("mined_rule", arrow_udf(find_best_rule, "string")(url_tokens()))
        .withColumn("verdict", coalesce("verdict", fallback))
    )


class _CandidateItemsets:
    """Generates itemsets of ``singletons`` that may occur in at least ``min_count`` blocked URLs.

    A frequent itemset occurs either in more than ``_spared`` long URLs, or in at least
    ``min_count - _spared`` short ones, where FP-growth finds it. The two partitions can therefore
    be mined independently (Savasere et al., 1995).
    """

    def __init__(
        self,
        blocked_df: DataFrame,
        singletons: list[TokenSet],
        min_count: int,
        config: MiningConfig,
        temp_dir: str,
    ):
        spark = blocked_df.sparkSession
        self._mining = config
        self._tokens = [token for (token,) in singletons]
        baskets = blocked_df.select(
            _match_token_sets(spark, singletons, col("tokens")).alias("items")
        )
        baskets = checkpoint_rows(baskets, f"{temp_dir}/baskets")
        is_long = size("items") > config.max_tokens
        total, self._n_long = baskets.agg(count("*"), count_if(is_long)).first()
        self._long = baskets.filter(is_long).groupBy("items").count()
        self._spared = min(self._n_long, min_count // 2)
        self._among_short: set[TokenSet] = set()
        if (min_short_count := min_count - self._spared) <= (
            n_short := total - self._n_long
        ):
            min_support = (min_short_count - 0.5) / n_short
            n_partitions = shuffle_partitions(spark)
            model = FPGrowth(minSupport=min_support, numPartitions=n_partitions).fit(
                baskets.filter(~is_long)
            )
            itemsets = model.freqItemsets.filter(
                size("items").between(2, config.max_rule_tokens)
            )
            for items, _ in _collect_bounded(itemsets, config):
                self._among_short.add(
                    tuple(self._tokens[token_id] for token_id in sorted(items))
                )

    def extending(self, stems: Iterable[TokenSet]) -> list[TokenSet]:
        """Return the candidate k-itemsets whose (k-1)-subsets are all in ``stems``."""
        stems = set(stems)
        candidates = {
            tokens for tokens in self._among_short if stems.issuperset(_parts(tokens))
        }
        if stems and self._n_long > self._spared:
            frequent = (
                _extend_itemsets(self._long, self._tokens, stems)
                .groupBy("tokens")
                .sum("count")
            )
            frequent = frequent.filter(col("sum(count)") > self._spared)
            candidates.update(
                tuple(tokens) for tokens, _ in _collect_bounded(frequent, self._mining)
            )
        return sorted(candidates)


class _InvertedIndex:
    """Indexes token sets by their rarest token, so a URL is checked only against candidate sets."""

    def __init__(self, token_sets: Sequence[TokenSet]):
        frequencies = Counter(token for tokens in token_sets for token in tokens)
        self._token_sets = token_sets
        self._postings = defaultdict(list)
        for set_id, tokens in enumerate(token_sets):
            self._postings[min(tokens, key=frequencies.get)].append(set_id)

    def contained_in(self, tokens: Iterable[str]) -> list[int]:
        """Return the indices of the sets fully contained in ``tokens``, in ascending order."""
        query_tokens = set(tokens)
        candidates = (
            set_id for token in query_tokens for set_id in self._postings.get(token, ())
        )
        return sorted(
            set_id
            for set_id in candidates
            if query_tokens.issuperset(self._token_sets[set_id])
        )

    def describe_first(self, tokens: Iterable[str]) -> str | None:
        """Format the first set contained in ``tokens`` as a string, or return ``None``."""
        set_ids = self.contained_in(tokens)
        return " & ".join(self._token_sets[set_ids[0]]) if set_ids else None


def _match_token_sets(
    spark: SparkSession, token_sets: Sequence[TokenSet], tokens: Column
) -> Column:
    index = broadcast_with_code(spark, _InvertedIndex(token_sets))

    def match_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            map(index.value.contained_in, batch.to_pylist()), pa.list_(pa.int32())
        )

    return arrow_udf(match_batch, "array<int>")(tokens)


def _extend_itemsets(
    baskets: DataFrame, tokens: list[str], stems: set[TokenSet]
) -> DataFrame:
    """Emit each basket's k-itemsets whose (k-1)-subsets are all ``stems``, with its ``count``."""
    sorted_stems = sorted(stems)
    broadcast = broadcast_with_code(
        baskets.sparkSession, (tokens, sorted_stems, _InvertedIndex(sorted_stems))
    )

    def extend_stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_by_id, stems_by_id, index = broadcast.value
        stem_set = set(stems_by_id)
        extended = (
            {"tokens": [*stem, token], "count": basket["count"]}
            for batch in batches
            for basket in batch.to_pylist()
            if (
                basket_tokens := [
                    tokens_by_id[token_id] for token_id in basket["items"]
                ]
            )
            for stem in (
                stems_by_id[stem_id] for stem_id in index.contained_in(basket_tokens)
            )
            for token in basket_tokens
            if token > stem[-1] and stem_set.issuperset(_parts((*stem, token)))
        )
        return map(
            pa.RecordBatch.from_pylist, map(list, batched(extended, _SETS_PER_BATCH))
        )

    return baskets.mapInArrow(extend_stems, "tokens array<string>, count bigint")


def _parts(tokens: TokenSet) -> Iterator[TokenSet]:
    return combinations(tokens, len(tokens) - 1)


def _count_support(
    df: DataFrame, items: Column, min_count: int, config: MiningConfig
) -> dict:
    """Return support and confidence for each item in at least ``min_count`` blocked rows."""
    support = count_if("blocked")
    stats_df = (
        df.select(explode(items).alias("item"), "blocked")
        .groupBy("item")
        .agg(support.alias("support"), (support / count("*")).alias("confidence"))
        .filter(col("support") >= min_count)
    )
    return {
        row.item: (row.support, row.confidence)
        for row in _collect_bounded(stats_df, config)
    }


def _collect_bounded(candidates: DataFrame, config: MiningConfig) -> list[Row]:
    rows = candidates.take(config.max_candidates + 1)
    if len(rows) > config.max_candidates:
        raise ValueError(
            f"over {config.max_candidates} token sets are frequent; raise min_support"
        )
    return rows


def _split_rules_and_stems(
    itemset_stats: dict, subset_stats: dict, config: MiningConfig
) -> tuple[list[MinedRule], dict]:
    """Split itemsets into rules and stems (itemsets that may become rules when extended).

    A stem with the same support and confidence as a subset matches the same URLs, so it is pruned.
    """
    rules, stems = [], {}
    for tokens, stats in itemset_stats.items():
        if (rule := MinedRule(tokens, *stats)).confidence >= config.min_confidence:
            rules.append(rule)
        elif all(subset_stats.get(subset) != stats for subset in _parts(tokens)):
            stems[tokens] = stats
    return rules, stems


def _sort_by_confidence(rules: Iterable[MinedRule]) -> list[MinedRule]:
    return sorted(
        rules, key=lambda rule: (-rule.confidence, -rule.support, rule.tokens)
    )
