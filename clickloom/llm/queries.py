"""The corpus operators with production settings, as functions of ``(spark, data_dir)``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lower,
    lpad,
    regexp_extract,
    sha2,
    trim,
)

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
)
from clickloom.llm.columns import collapse_whitespace
from clickloom.llm.storage import read_corpus_table
from clickloom.llm.url_lists import (
    ALLOW,
    BLOCK,
    ListedRule,
    apply_listed_rules,
    url_path,
)
from clickloom.llm.vocabulary import id_count, resolve_tokenizer_path
from clickloom.operators.joins import join_salted

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_50k.tiktoken"
CHAT_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT = 2

URL_RULES = (
    ListedRule(ALLOW, "org"),
    ListedRule(BLOCK, "example.org", "/es/"),
    ListedRule(BLOCK, "example.org", "/en/1"),
    ListedRule(ALLOW, "com", "/fr/"),
    ListedRule(BLOCK, "com", "/de/"),
)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents with over 2,048 tokens."""
    return token_counts.count_tokens(
        _read_documents(spark, data_dir), resolve_tokenizer_path(WORD_TOKENIZER)
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's checksum and position in the 4,096-token sequences."""
    return pack_for_training(_read_documents(spark, data_dir)).drop("ids")


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its near-duplicate component."""
    components = simhash.find_near_duplicates(_read_documents(spark, data_dir))
    return components.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retained id and the size of each document's exact-duplicate group."""
    return exact_dedup.find_exact_duplicates(_read_documents(spark, data_dir))


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's byte-level token ids and of the decoded bytes."""
    definition = byte_bpe.load_byte_level_definition(resolve_tokenizer_path(BYTE_RANKS))
    return byte_bpe.encode_and_decode(
        _read_documents(spark, data_dir), definition
    ).select(
        "doc_id",
        id_count("ids").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded_bytes", 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a quality model trained without the held-out third."""
    docs = _read_documents(spark, data_dir)
    scored = quality_classifier.score_documents(
        docs, fit_on_training_split(docs, data_dir)
    )
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the listed rules, falling back to rules mined from labels.

    A page's label comes from the matching listed rule. If none matches, it comes from the document
    whose id ends the URL path: the page is labelled blocked if that one is toxic or low quality.
    """
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    labels = read_corpus_table(spark, data_dir, "labels")
    path_doc_id = regexp_extract(url_path(), r"(\d+)\D*$", 1).try_cast("bigint")
    pages_with_doc_id = pages.withColumn("doc_id", path_doc_id)
    labelled = join_salted(
        pages_with_doc_id, labels, ["doc_id"], col("page_id"), "left"
    )
    is_bad = (col("quality") == 0) | (col("toxic") == 1)
    is_blocked = coalesce(col("verdict") == BLOCK, is_bad).alias("blocked")
    mined_rules = url_filters.mine_rules(
        apply_listed_rules(labelled, URL_RULES).select("url", is_blocked)
    )
    verdicts = url_filters.judge_urls(pages, URL_RULES, mined_rules)
    return verdicts.select("page_id", "host", "path", "rule", "verdict", "mined_rule")


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and whether it and its source pass the quality rules."""
    verdicts = quality_rules.apply_quality_rules(_read_documents(spark, data_dir))
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return verdicts.select(
        "doc_id", *metric_cols, "base_failed", "kept", "host_failure_rate"
    )


def repeated_substring_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words removed per document by 13-gram deduplication, and hash the rest."""
    kept_digest = sha2(trim(collapse_whitespace()), 256).alias("kept_sha256")
    deduped = substring_dedup.remove_repeats(
        _read_documents(spark, data_dir).select("doc_id", "text")
    )
    return deduped.select("doc_id", "n_words", "n_removed", kept_digest)


def audited_chat_format(turns: DataFrame) -> DataFrame:
    """Format conversations for training, then decode their turns and loss text for auditing."""
    definition = byte_bpe.load_byte_level_definition(
        resolve_tokenizer_path(CHAT_TOKENIZER)
    )
    return chat.audit_conversations(
        chat.format_conversations(turns, definition), definition
    )


def pack_for_training(docs: DataFrame) -> DataFrame:
    """Pack ``docs`` into 4,096-token sequences, returning pieces with token ids and a checksum."""
    pieces = packing.pack_documents(
        docs, resolve_tokenizer_path(WORD_TOKENIZER), END_OF_DOCUMENT
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def fit_on_training_split(
    docs: DataFrame, data_dir: str
) -> quality_classifier.QualityModel:
    """Fit a quality model on ``docs``, excluding the labels in the held-out third."""
    labels = read_corpus_table(docs.sparkSession, data_dir, "labels")
    return quality_classifier.fit_quality_model(docs, labels.filter(~_is_held_out()))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % 3 == 1
