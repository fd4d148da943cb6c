"""CLI jobs that apply a corpus operator to a Parquet table and write a new table.

Outputs are written atomically, and an existing output is never overwritten.
"""

from pyspark.sql import SparkSession

from clickloom import filesystem
from clickloom.cli import Program
from clickloom.cli.commands import Command
from clickloom.llm import (
    byte_bpe,
    chat,
    exact_dedup,
    packing,
    quality_classifier,
    quality_rules,
    simhash,
    substring_dedup,
    token_counts,
    url_filters,
    url_lists,
)
from clickloom.llm.packing import Packer
from clickloom.llm.quality_classifier import QualityModel, Training
from clickloom.llm.quality_rules import QualityRules
from clickloom.llm.storage import write_atomically
from clickloom.llm.substring_dedup import RepeatSearchConfig
from clickloom.llm.url_filters import MiningConfig


def count_tokens(
    spark: SparkSession, source: str, output: str, tokenizer: str, limit: int = 2048
) -> None:
    """Count tokens per document and flag documents that exceed --limit."""
    write_atomically(
        token_counts.count_tokens(spark.read.parquet(source), tokenizer, limit), output
    )


def encode(spark: SparkSession, source: str, output: str, tokenizer: str) -> None:
    """Add each text's byte-level token ids and their offsets."""
    definition = byte_bpe.load_byte_level_definition(tokenizer)
    write_atomically(
        byte_bpe.encode_texts(spark.read.parquet(source), definition), output
    )


def decode(spark: SparkSession, source: str, output: str, tokenizer: str) -> None:
    """Decode each row's byte-level token ids, adding the decoded bytes and text."""
    definition = byte_bpe.load_byte_level_definition(tokenizer)
    write_atomically(
        byte_bpe.decode_ids(spark.read.parquet(source), definition), output
    )


def pack(
    spark: SparkSession,
    source: str,
    output: str,
    tokenizer: str,
    end_id: int,
    pad_id: int = 0,
    max_tokens: int = Packer.max_tokens,
    open_windows: int = Packer.open_windows,
) -> None:
    """Tokenize documents and pack them into padded sequences, one row per sequence."""
    packer = Packer(max_tokens, open_windows)
    segments = packing.pack_documents(
        spark.read.parquet(source), tokenizer, end_id, packer
    )
    write_atomically(packing.assemble_sequences(segments, max_tokens, pad_id), output)


def format_chats(spark: SparkSession, source: str, output: str, tokenizer: str) -> None:
    """Render turns as conversations, with token ids and a loss mask on the assistant's texts."""
    definition = byte_bpe.load_byte_level_definition(tokenizer)
    write_atomically(
        chat.format_conversations(spark.read.parquet(source), definition), output
    )


def drop_exact_copies(spark: SparkSession, source: str, output: str) -> None:
    """Deduplicate documents by whitespace-normalized text, keeping the smallest id."""
    write_atomically(
        exact_dedup.drop_exact_duplicates(spark.read.parquet(source)), output
    )


def drop_near_copies(
    spark: SparkSession,
    source: str,
    output: str,
    shingle_words: int = 3,
    max_distance: int = 3,
) -> None:
    """Drop near-duplicates by SimHash distance, keeping the smallest id in each cluster."""
    docs = spark.read.parquet(source)
    write_atomically(
        simhash.drop_near_duplicates(docs, shingle_words, max_distance), output
    )


def cut_repeats(
    spark: SparkSession,
    source: str,
    output: str,
    window: int = RepeatSearchConfig.window,
    anchor_words: int = RepeatSearchConfig.anchor_words,
    length_column: str = "n_chars",
) -> None:
    """Remove spans of --window words also found in a lower-id document; drop emptied documents."""
    docs = spark.read.parquet(source)
    config = RepeatSearchConfig(window, anchor_words)
    write_atomically(substring_dedup.drop_repeats(docs, config, length_column), output)


def train_quality_model(
    spark: SparkSession,
    source: str,
    labels: str,
    output: str,
    label: str = "quality",
    max_examples: int = Training.max_examples,
) -> None:
    """Fit a quality classifier to a bounded sample of labelled documents, and save its weights."""
    docs = spark.read.parquet(source)
    labels_df = spark.read.parquet(labels)
    model = quality_classifier.fit_quality_model(
        docs, labels_df, label, Training(max_examples)
    )
    write_atomically(model.as_table(spark), output)


def filter_by_quality(
    spark: SparkSession, source: str, model: str, output: str, threshold: float = 0.5
) -> None:
    """Keep documents that a saved classifier scores at or above --threshold."""
    docs = spark.read.parquet(source)
    classifier = QualityModel.from_table(spark.read.parquet(model))
    write_atomically(
        quality_classifier.keep_good_documents(docs, classifier, threshold), output
    )


def apply_quality_rules(
    spark: SparkSession,
    source: str,
    output: str,
    host: str = "source",
    min_words: int = QualityRules.min_words,
    max_host_failure_rate: float = QualityRules.max_host_failure_rate,
) -> None:
    """Write each document's rule counts, with pass/fail results for it and its --host value."""
    rules = QualityRules(min_words, max_host_failure_rate=max_host_failure_rate)
    write_atomically(
        quality_rules.apply_quality_rules(spark.read.parquet(source), host, rules),
        output,
    )


def mine_url_rules(
    spark: SparkSession,
    source: str,
    output: str,
    min_support: float = MiningConfig.min_support,
    min_confidence: float = MiningConfig.min_confidence,
) -> None:
    """Mine block rules from a table with url and blocked columns, and save them as a table."""
    config = MiningConfig(min_support, min_confidence=min_confidence)
    rules = url_filters.mine_rules(spark.read.parquet(source), config)
    write_atomically(url_filters.rules_to_table(spark, rules), output)


def judge_urls(
    spark: SparkSession,
    source: str,
    output: str,
    listed: str | None = None,
    mined: str | None = None,
) -> None:
    """Allow or block each URL using the --listed rules, falling back to the --mined rules.

    The rule list is a text file or directory of any size, with lines like "block example.org/ads/".
    """
    listed_rules = url_lists.read_listed_rules(spark, listed) if listed else []
    mined_rules = (
        url_filters.rules_from_table(spark.read.parquet(mined)) if mined else []
    )
    write_atomically(
        url_filters.judge_urls(spark.read.parquet(source), listed_rules, mined_rules),
        output,
    )


class _TableJob(Command):
    """A command that fails fast if its output path already exists."""

    def __call__(self, spark: SparkSession, **options: object) -> None:
        if filesystem.exists(spark, options["output"]):
            raise FileExistsError(options["output"])
        super().__call__(spark, **options)


PROGRAM = Program(
    "clickloom.llm",
    "Filter, deduplicate, tokenize and pack a text corpus.",
    {
        "train-quality-model": _TableJob(train_quality_model),
        "filter-by-quality": _TableJob(filter_by_quality),
        "apply-quality-rules": _TableJob(apply_quality_rules),
        "mine-url-rules": _TableJob(mine_url_rules),
        "judge-urls": _TableJob(judge_urls),
        "drop-exact-copies": _TableJob(drop_exact_copies),
        "drop-near-copies": _TableJob(drop_near_copies),
        "cut-repeats": _TableJob(cut_repeats),
        "count-tokens": _TableJob(count_tokens),
        "encode": _TableJob(encode),
        "decode": _TableJob(decode),
        "format-chats": _TableJob(format_chats),
        "pack": _TableJob(pack),
    },
)
