"""Test the corpus queries on the sample tables."""

import duckdb
import pytest

from clickloom.llm import queries, queries_sql
from clickloom.llm.storage import read_corpus_table
from tests.llm.corpus import in_order, collect_sorted_rows


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.exact_duplicate_groups, queries_sql.EXACT_DUPLICATE_GROUPS),
        (queries.repeated_substring_removals, queries_sql.REPEATED_SUBSTRING_REMOVALS),
    ],
    ids=["exact", "substring"],
)
def test_query_matches_reference_sql(spark, sample_dir, query, statement):
    connection = duckdb.connect()
    connection.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
    expected = connection.sql(statement)
    result_df = query(spark, sample_dir)
    assert result_df.columns == expected.columns
    assert collect_sorted_rows(result_df) == in_order(expected.fetchall())


@pytest.mark.parametrize(
    ("query", "table"),
    [
        (queries.document_token_counts, "documents"),
        (queries.near_duplicate_components, "documents"),
        (queries.byte_bpe_round_trip, "documents"),
        (queries.quality_rule_verdicts, "documents"),
        (queries.url_verdicts, "pages"),
    ],
)
def test_query_returns_one_row_per_input_row(spark, sample_dir, query, table):
    input_df = read_corpus_table(spark, sample_dir, table)
    result_keys = in_order(row[:1] for row in query(spark, sample_dir).collect())
    assert result_keys == collect_sorted_rows(input_df.select(input_df.columns[0]))
