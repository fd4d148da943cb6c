"""Tests for the corpus pipeline, using a corpus with one synthetic case per stage."""

import random

import pytest

import corpus_pipeline
from clickloom import filesystem
from clickloom.llm.storage import TABLES
from clickloom.workspace import checkpoint_root
from tests.llm.corpus import documents, make_edge_case_rows, generate_text, split_words

JUNK, EXACT_COPY, NEAR_COPY, QUOTING, QUOTE = range(1000, 1005)


def write_tables(spark, data_dir, texts):
    rows = [(doc_id, text, "en", "site", len(text)) for doc_id, text in texts.items()]
    labels = [
        (doc_id, int("$$$" not in text), 0)
        for doc_id, text in texts.items()
        if doc_id < JUNK
    ]
    spark.createDataFrame(rows, TABLES["documents"]).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    spark.createDataFrame(labels, TABLES["labels"]).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(13)
    texts = {
        n: generate_text(rng, 80).replace(" ", " " if n < 40 else "$$$ ")
        for n in range(60)
    }
    texts[1] = generate_text(rng, 3000)
    quote = " ".join(texts[2].split()[10:70])
    return texts | {
        JUNK: generate_text(rng, 80).replace(" ", "$$$ "),
        EXACT_COPY: texts[0].replace(" ", "\n "),
        NEAR_COPY: texts[1] + " more",
        QUOTING: f"{generate_text(rng, 30)} {quote} {generate_text(rng, 40)}",
        QUOTE: " ".join(texts[3].split()[:20]),
    }


@pytest.fixture(scope="module")
def tables(spark, texts, tmp_path_factory):
    return write_tables(spark, tmp_path_factory.mktemp("corpus"), texts)


def test_stages_drop_expected_documents_and_rerun_resumes(
    spark, texts, tables, tmp_path
):
    checkpoints_before = filesystem.glob(spark, f"{checkpoint_root(spark)}/*/*")
    pieces = corpus_pipeline.run(spark, tables, str(tmp_path)).collect()
    remaining_ids = set(texts)
    dropped_by_stage = [{JUNK, *range(40, 60)}, {EXACT_COPY}, {NEAR_COPY}, {QUOTE}]
    for (name, _), dropped_ids in zip(corpus_pipeline.STAGES, dropped_by_stage):
        stage_df = spark.read.parquet(f"{tmp_path}/{name}")
        rows = {row.doc_id: row for row in stage_df.collect()}
        remaining_ids -= dropped_ids
        assert set(rows) == remaining_ids
        assert ", ".join(map(" ".join, stage_df.dtypes)) == TABLES["documents"]
    assert all(row.n_chars == len(row.text) for row in rows.values())
    assert len(split_words(rows.pop(QUOTING).text)) == 70
    assert all(row.text == texts[doc_id] for doc_id, row in rows.items())
    assert {piece.doc_id for piece in pieces} == remaining_ids

    rerun_pieces = corpus_pipeline.run(spark, tables, str(tmp_path)).collect()
    assert sorted(rerun_pieces) == sorted(pieces)
    assert {path.name for path in tmp_path.iterdir()} == dict(
        corpus_pipeline.STAGES
    ).keys()
    assert filesystem.glob(spark, f"{checkpoint_root(spark)}/*/*") == checkpoints_before


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_conflicting_columns(spark, tables, name, stage):
    docs_df = documents(
        spark,
        make_edge_case_rows(),
        "score",
        "digest",
        "fingerprint",
        "n_words",
        "row",
        "ids",
    )
    result_df = stage(spark, docs_df, tables)
    assert None in {row.doc_id for row in result_df.collect()}
    assert name == "packing" or result_df.dtypes == docs_df.dtypes


def test_empty_corpus_returns_no_pieces(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, {})).collect() == []
