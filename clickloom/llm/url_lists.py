"""Allow and block lists of hosts and path prefixes.

A rule matches its host and all subdomains, for paths that start with its path prefix. The longest
matching rule wins, and ties resolve to block. Instead of scanning every rule for a host, matching
looks up one prefix of the URL's path for each distinct path length among that host's rules.

Lists up to ``BROADCAST_BYTES`` are broadcast. Larger lists are joined, with the same result.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import asdict, astuple, dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    least,
    left,
    lit,
    regexp_extract,
    sequence,
    sha2,
    size,
    split,
    struct,
    transform,
    translate,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from clickloom.functions.columns import ColumnOrName, let
from clickloom.llm.columns import text_or_empty, wrap_rows
from clickloom.llm.storage import checkpoint_rows
from clickloom.operators.joins import join_salted
from clickloom.shipping import broadcast_with_code
from clickloom.workspace import temporary_folder

ALLOW, BLOCK = "allow", "block"
# Capture groups: host, path, query.
URL_PARTS = r"://([^/?#]*)([^?#]*)([^#]*)"
# Memory budget for a rule list in each Python worker: about 150,000 typical rules.
BROADCAST_BYTES = 64 << 20

# Memory overhead per indexed rule, excluding its characters.
_RULE_BYTES = 400
_MAX_HOT_URLS = 4096
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWERCASE_TABLE = str.maketrans(_ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
_RULE_SCHEMA = pa.schema(dict.fromkeys(("verdict", "host", "path"), pa.string()))
_OUTCOME_TYPE = pa.struct({"rule": pa.string(), "verdict": pa.string()})


@dataclass(frozen=True)
class ListedRule:
    """An allow or block rule for a host and its subdomains, on paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        """Host and path in one, like ``example.org/es/``."""
        return self.host + self.path


RuleList = Sequence[ListedRule] | DataFrame


def parse_listed_rules(text: str) -> list[ListedRule]:
    """Parse lines like ``block example.org/ads/``, skipping blank lines and ``#`` comments."""
    lines = enumerate(text.splitlines(), 1)
    return [
        rule
        for line_no, line in lines
        if (rule := _parse_line(line, f"line {line_no}"))
    ]


def read_listed_rules(spark: SparkSession, path: str) -> DataFrame:
    """Read rule files of any size into a DataFrame of ``verdict``, ``host`` and ``path``."""

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rules = (
                _parse_line(line, f"a line of {path}")
                for line in batch["value"].to_pylist()
            )
            yield pa.RecordBatch.from_pylist(
                [asdict(rule) for rule in rules if rule], _RULE_SCHEMA
            )

    return checkpoint_rows(
        spark.read.text(path).mapInArrow(parse_batches, from_arrow_schema(_RULE_SCHEMA))
    )


def url_host(url: ColumnOrName = "url") -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing A-Z."""
    host = regexp_extract(text_or_empty(url), URL_PARTS, 1)
    return translate(host, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def url_path(url: ColumnOrName = "url") -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return regexp_extract(text_or_empty(url), URL_PARTS, 2)


def apply_listed_rules(
    pages: DataFrame, rules: RuleList, broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Add each ``url``'s ``host`` and ``path``, the longest matching ``rule`` and its ``verdict``.

    ``rules`` is a sequence, or a DataFrame in which rows containing nulls are ignored. If no rule
    matches, ``rule`` and ``verdict`` are null. A null URL, or one without ``://``, has an empty
    host and path. All rows and other columns are preserved; columns named like the new ones are
    overwritten.
    """
    spark = pages.sparkSession
    parsed_df = pages.withColumns({"host": url_host(), "path": url_path()})
    if isinstance(rules, DataFrame):
        rules_df = rules.select(*_RULE_SCHEMA.names).dropna()
        estimated_bytes = F.sum(_RULE_BYTES + F.length(concat("host", "path")))
        if (rules_df.agg(estimated_bytes).first()[0] or 0) > broadcast_bytes:
            return _apply_by_join(parsed_df, rules_df)
        rules = [ListedRule(*row) for row in rules_df.collect()]
    elif sum(_RULE_BYTES + len(rule.name) for rule in rules) > broadcast_bytes:
        rules_df = spark.createDataFrame(
            map(astuple, rules), from_arrow_schema(_RULE_SCHEMA)
        )
        return _apply_by_join(parsed_df, rules_df)
    index = broadcast_with_code(spark, _HostIndex(rules))

    def find_longest_match(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        return pa.array(
            map(index.value.longest, hosts.to_pylist(), paths.to_pylist()),
            _OUTCOME_TYPE,
        )

    outcome = arrow_udf(find_longest_match, from_arrow_type(_OUTCOME_TYPE))(
        "host", "path"
    )
    return parsed_df.withColumns({name: outcome[name] for name in _OUTCOME_TYPE.names})


def _parse_line(line: str, location: str) -> ListedRule | None:
    match line.partition("#")[0].split():
        case []:
            return None
        case [verdict, name] if verdict in (ALLOW, BLOCK) and "://" not in name:
            host, _, path = name.partition("/")
            return ListedRule(verdict, host.translate(_LOWERCASE_TABLE), f"/{path}")
    raise ValueError(f"{location} is not 'allow|block HOST[/PATH]': {line!r}")


class _HostIndex:
    """Lookup table of verdicts by host and path, with the distinct path lengths for each host."""

    def __init__(self, rules: Sequence[ListedRule]):
        blocks_last = sorted(rules, key=lambda rule: rule.verdict == BLOCK)
        self._verdicts = {(rule.host, rule.path): rule.verdict for rule in blocks_last}
        lengths = defaultdict(set)
        for host, path in self._verdicts:
            lengths[host].add(len(path))
        self._lengths = {
            host: tuple(path_lengths) for host, path_lengths in lengths.items()
        }
        self._most_labels = max((host.count(".") + 1 for host in lengths), default=0)

    def longest(self, host: str, path: str) -> tuple[str | None, str | None]:
        """Return the name and verdict of the longest matching rule."""
        labels = host.rsplit(".", self._most_labels)
        matches = (
            (len(domain) + length, verdict == BLOCK, domain + path[:length], verdict)
            for domain in (".".join(labels[start:]) for start in range(len(labels)))
            for length in self._lengths.get(domain, ())
            if length <= len(path)
            and (verdict := self._verdicts.get((domain, path[:length])))
        )
        return max(matches, default=(None, None))[-2:]


def _apply_by_join(parsed_df: DataFrame, rules: DataFrame) -> DataFrame:
    """Match each distinct URL once and join the results back, broadcasting those for hot URLs."""
    digest = unhex(sha2(concat("host", "path"), 256))
    with temporary_folder(parsed_df.sparkSession) as temp_dir:
        urls = parsed_df.groupBy("host", "path").count().withColumn("digest", digest)
        urls = checkpoint_rows(urls, f"{temp_dir}/urls")
        is_hot = col("count") * _MAX_HOT_URLS > (
            urls.agg(F.sum("count")).first()[0] or 0
        )
        outcomes = checkpoint_rows(_resolve_url_rules(urls, rules, temp_dir))
    hot_urls, cold_urls = (
        outcomes.where(condition).drop("count") for condition in (is_hot, ~is_hot)
    )
    joined_df = wrap_rows(parsed_df, digest=digest).join(
        broadcast(hot_urls), "digest", "left"
    )
    is_resolved = col("outcome").isNotNull()
    cold_df = (
        joined_df.where(~is_resolved).drop("outcome").join(cold_urls, "digest", "left")
    )
    result = col("row")
    for name in _OUTCOME_TYPE.names:
        result = result.withField(name, col("outcome")[name])
    return (
        joined_df.where(is_resolved)
        .union(cold_df)
        .select(result.alias("row"))
        .select("row.*")
    )


def _resolve_url_rules(urls: DataFrame, rules: DataFrame, temp_dir: str) -> DataFrame:
    """Return each URL's ``digest``, ``count`` and ``outcome``, salting hot hosts and rules."""
    rules = rules.select(
        col("host").alias("domain"), col("path").alias("prefix"), "verdict"
    )
    max_labels = rules.agg(F.max(size(split("domain", r"\.")))).first()[0]
    lengths = rules.groupBy("domain").agg(
        collect_set(F.length("prefix")).alias("lengths")
    )

    def get_domain_suffixes(labels: Column) -> Column:
        counts = sequence(lit(1), least(size(labels), lit(max_labels)))
        return transform(
            counts, lambda count: concat_ws(".", F.slice(labels, -count, count))
        )

    domains = explode(let(split("host", r"\."), get_domain_suffixes)).alias("domain")
    prefixes = (
        join_salted(
            urls.select("digest", "path", domains), lengths, ["domain"], col("digest")
        )
        .withColumn("length", explode("lengths"))
        .where(col("length") <= F.length("path"))
        .select("digest", "domain", left("path", "length").alias("prefix"))
    )
    prefixes = checkpoint_rows(prefixes, f"{temp_dir}/prefixes")
    rule_name = concat("domain", "prefix")
    priority = struct(
        F.length(rule_name), col("verdict") == BLOCK, rule_name.alias("rule"), "verdict"
    )
    best_matches = (
        join_salted(prefixes, rules.distinct(), ["domain", "prefix"], col("digest"))
        .groupBy("digest")
        .agg(F.max(priority).alias("best"))
    )
    outcome = struct("best.rule", "best.verdict").alias("outcome")
    return urls.join(best_matches, "digest", "left").select("digest", "count", outcome)
