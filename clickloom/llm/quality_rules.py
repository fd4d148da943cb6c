"""Document-level and host-level quality rules, using only built-in DataFrame functions.

Rule failures are aggregated per host. Each host's failure rate is shrunk towards the corpus mean
by a beta prior fitted to all hosts, so a small host is not blocked because of a few bad pages.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    col,
    concat_ws,
    count_if,
    get,
    least,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from clickloom.functions.columns import is_true, let, with_column_once
from clickloom.llm.columns import WORD, text_or_empty
from clickloom.llm.storage import checkpoint_rows, checkpoint_with_row_no
from clickloom.operators.joins import join_salted

# Minimum and maximum prior weight, as an equivalent number of documents.
_PRIOR_WEIGHTS = (2.0, 1000.0)


@dataclass(frozen=True)
class QualityRules:
    """Rule thresholds. Word count or repetition fails a document; all four affect its host."""

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    max_symbol_percent: int = 10
    max_dup_line_percent: int = 50
    max_host_failure_rate: float = 0.5


def compute_text_metrics(
    docs: DataFrame, host: str = "source", repeat_window: int = 8
) -> DataFrame:
    """Return ``doc_id``, ``host`` and the quality metrics for each row, without a shuffle.

    * ``n_words`` and ``word_chars``: words delimited by ASCII whitespace, and their code points.
    * ``n_symbols``: occurrences of the characters ``#*$%&|<>``.
    * ``n_lines`` and ``n_dup_lines``: non-blank lines, and those that duplicate an earlier one.
    * ``n_repeat_words``: words covered by a repeated n-gram of ``repeat_window`` words.
    """
    df = docs.select("doc_id", col(host).alias("host"), text_or_empty().alias("text"))
    df = with_column_once(df, "words", regexp_extract_all("text", lit(WORD), 0))
    lines = F.filter(split("text", "\n"), lambda line: line.rlike(WORD))
    counts = {
        "n_words": size("words"),
        "word_chars": F.length(concat_ws("", "words")),
        "n_symbols": regexp_count("text", lit("[#*$%&|<>]")),
        "n_lines": size("lines"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(col("words"), repeat_window),
    }
    return with_column_once(df, "lines", lines).select(
        "doc_id",
        "host",
        *(count.cast("bigint").alias(name) for name, count in counts.items()),
    )


def apply_quality_rules(
    docs: DataFrame, host: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the output of :func:`compute_text_metrics` with row-level and host-level results.

    A row is ``kept`` unless it is ``base_failed`` or its host is ``host_blocked`` for its smoothed
    ``host_failure_rate``. A null or empty text has no words and fails. A row with a null host has
    a null rate and is checked by the document rules only. Each input row yields one output row and
    counts once, including duplicates and rows with a null id. Empty input yields an empty result,
    and other columns are ignored.
    """

    def exceeds_percent(count_col: str, percent: int, total_col: str) -> Column:
        return 100 * col(count_col) > percent * col(total_col)

    too_short = col("n_words") < rules.min_words
    metrics = checkpoint_with_row_no(
        compute_text_metrics(docs, host, rules.repeat_window)
    ).withColumn(
        "base_failed",
        too_short
        | exceeds_percent("n_repeat_words", rules.max_repeat_percent, "n_words"),
    )
    any_failed = (
        col("base_failed")
        | exceeds_percent("n_symbols", rules.max_symbol_percent, "word_chars")
        | exceeds_percent("n_dup_lines", rules.max_dup_line_percent, "n_lines")
    )
    host_rates = estimate_host_failure_rates(
        metrics.select("host", any_failed.alias("failed"))
    )
    is_blocked = is_true(col("host_failure_rate") > rules.max_host_failure_rate)
    return join_salted(metrics, host_rates, ["host"], col("row_no"), "left").select(
        *metrics.drop("row_no").columns,
        "host_failure_rate",
        is_blocked.alias("host_blocked"),
        (~col("base_failed") & ~is_blocked).alias("kept"),
    )


def estimate_host_failure_rates(outcomes: DataFrame) -> DataFrame:
    """Return each ``host``'s posterior mean rate of ``failed`` rows as ``host_failure_rate``."""
    host_counts = checkpoint_rows(
        outcomes.filter(col("host").isNotNull())
        .groupBy("host")
        .agg(F.count("*").alias("rows"), count_if("failed").alias("failures"))
    )
    prior_mean, prior_weight = _fit_beta_prior(host_counts)
    rate = (col("failures") + prior_mean * prior_weight) / (col("rows") + prior_weight)
    return host_counts.select("host", rate.alias("host_failure_rate"))


def _fit_beta_prior(host_counts: DataFrame) -> tuple[float, float]:
    """Estimate the prior's mean and weight (alpha + beta) by the method of moments.

    The variance of the observed rates, minus the sampling variance expected for these host sizes,
    estimates the intraclass correlation ``1 / (weight + 1)`` within a host (Kleinman, 1973).
    """
    rows = col("rows").cast("double")
    failures = col("failures").cast("double")
    terms = (rows, failures, rows * rows, failures * failures / rows)
    n_hosts, n_rows, n_failures, sum_sq_rows, weighted_sum_sq_rates = host_counts.agg(
        F.count("*"), *map(F.sum, terms)
    ).first()
    min_weight, max_weight = _PRIOR_WEIGHTS
    if not n_hosts:
        return 0.0, max_weight
    mean = n_failures / n_rows
    variance = mean * (1 - mean)
    overdispersion = (
        weighted_sum_sq_rates - n_failures * mean - variance * (n_hosts - 1)
    )
    if overdispersion <= 0:
        return mean, max_weight
    weight = (
        variance * (n_rows - sum_sq_rows / n_rows - (n_hosts - 1)) / overdispersion - 1
    )
    return mean, min(max(weight, min_weight), max_weight)


def _count_repeated_words(words: Column, n: int) -> Column:
    """Count the words covered by repeated n-grams.

    Most texts have none, so a fast path checks for all-distinct hashes without building strings.
    """
    starts = sequence(lit(1), size(words) - n + 1)
    ngram_hashes = let(
        transform(words, lambda word: xxhash64(word)),
        lambda hashes: transform(starts, lambda pos: xxhash64(F.slice(hashes, pos, n))),
    )

    def ngram_at(pos: Column) -> Column:
        ngram = concat_ws(" ", F.slice(words, pos, n))
        return struct(ngram.alias("phrase"), pos.alias("at"))

    duplicate_starts = let(
        sort_array(transform(starts, ngram_at)), _duplicate_window_starts
    )
    return (
        when(size(words) <= n, 0)
        .when(size(array_distinct(ngram_hashes)) == size(words) - n + 1, 0)
        .otherwise(
            let(duplicate_starts, lambda positions: _count_covered_words(positions, n))
        )
    )


def _duplicate_window_starts(windows: Column) -> Column:
    def is_duplicate(window: Column, index: Column) -> Column:
        return window.phrase.isin(
            *(get(windows, index + offset).phrase for offset in (-1, 1))
        )

    return sort_array(F.filter(windows, is_duplicate).getField("at"))


def _count_covered_words(starts: Column, n: int) -> Column:
    """Count the words covered by the n-grams at the sorted ``starts``, counting overlaps once."""
    lengths = transform(starts, lambda pos, i: least(get(starts, i + 1) - pos, lit(n)))
    return aggregate(lengths, lit(0), lambda acc, length: acc + length)
