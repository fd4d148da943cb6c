"""Test skew handling when one text, id, host or conversation makes up a third of the rows."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, format_string, lit, when

from clickloom.llm import (
    chat,
    exact_dedup,
    quality_rules,
    queries,
    simhash,
    substring_dedup,
)
from clickloom.llm.byte_bpe import load_byte_level_definition
from clickloom.llm.substring_dedup import RepeatSearchConfig
from clickloom.llm.url_lists import apply_listed_rules
from clickloom.llm.vocabulary import resolve_tokenizer_path
from clickloom.settings import sql_settings
from tests.llm.corpus import physical_plan
from tests.test_scale import largest_shuffle_read

ROWS_PER_THIRD = 6000
LARGE_SCALE_CONF = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def format_as_chat(docs):
    turns = docs.selectExpr(
        "hash(source) AS conv_id", "doc_id AS turn", "'user' AS role", "text"
    )
    definition = load_byte_level_definition(
        resolve_tokenizer_path(queries.CHAT_TOKENIZER)
    )
    return chat.format_conversations(turns, definition)


def format_as_chat_with_tied_turns(docs):
    return format_as_chat(docs.withColumn("doc_id", lit(0)))


def remove_repeats(docs):
    return substring_dedup.remove_repeats(docs, RepeatSearchConfig(crowd=200))


def join_listed_rules(docs):
    """Apply listed rules via a join, with a third of the URLs null and one rule matching the rest."""
    url = when(col("source") != "0", format_string("http://example.org/%d", "doc_id"))
    return apply_listed_rules(
        docs.withColumn("url", url), queries.URL_RULES, broadcast_bytes=0
    )


@pytest.fixture
def skewed(spark):
    """Return synthetic 13-word documents, a third of which share the same text and source."""
    group_id = when(col("id") % 3 == 0, 0).otherwise(col("id") % 300)
    return spark.range(3 * ROWS_PER_THIRD, numPartitions=4).select(
        col("id").alias("doc_id"),
        concat_ws(
            " ", *[F.hash(group_id, lit(position)) for position in range(13)]
        ).alias("text"),
        group_id.cast("string").alias("source"),
    )


@pytest.mark.parametrize(
    "operator",
    [
        exact_dedup.find_exact_duplicates,
        exact_dedup.drop_exact_duplicates,
        simhash.find_near_duplicates,
        simhash.drop_near_duplicates,
        quality_rules.apply_quality_rules,
        remove_repeats,
        format_as_chat,
        format_as_chat_with_tied_turns,
        join_listed_rules,
    ],
)
def test_hot_key_does_not_skew_shuffle(spark, event_log_dir, skewed, operator):
    with sql_settings(spark, LARGE_SCALE_CONF):
        assert (
            0
            < largest_shuffle_read(spark, event_log_dir, lambda: operator(skewed))
            < ROWS_PER_THIRD / 2
        )


@pytest.mark.parametrize(
    "operator",
    [
        exact_dedup.find_exact_duplicates,
        exact_dedup.drop_exact_duplicates,
        simhash.find_near_duplicates,
        simhash.drop_near_duplicates,
        quality_rules.apply_quality_rules,
        remove_repeats,
    ],
)
@pytest.mark.parametrize("remainder", [0, 1], ids=["one text", "many texts"])
def test_null_doc_ids_do_not_skew_shuffle(
    spark, event_log_dir, skewed, operator, remainder
):
    docs = skewed.withColumn(
        "doc_id", when(skewed.doc_id % 3 != remainder, skewed.doc_id)
    )
    with sql_settings(spark, LARGE_SCALE_CONF):
        assert (
            0
            < largest_shuffle_read(spark, event_log_dir, lambda: operator(docs))
            < ROWS_PER_THIRD / 2
        )


@pytest.mark.parametrize(
    "query",
    [
        queries.document_token_counts,
        queries.byte_bpe_round_trip,
        queries.quality_scores,
    ],
)
def test_scoring_and_tokenization_prune_columns_and_do_not_shuffle(
    spark, sample_dir, query
):
    plan = physical_plan(query(spark, sample_dir))
    assert (
        "Exchange" not in plan
        and "ReadSchema: struct<doc_id:bigint,text:string>" in plan
    )
    assert plan.count("ArrowEvalPython") + plan.count("MapInArrow") == 1
