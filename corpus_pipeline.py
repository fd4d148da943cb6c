"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output. Results are materialized as Parquet, so a failure
requires rerunning at most one stage.

    spark-submit --conf spark.checkpoint.dir=hdfs:///scratch corpus_pipeline.py TABLES OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from clickloom import filesystem
from clickloom.llm import (
    exact_dedup,
    quality_classifier,
    queries,
    simhash,
    substring_dedup,
)
from clickloom.llm.storage import read_corpus_table, write_atomically
from clickloom.settings import build_session
from clickloom.workspace import freeing_intermediates, new_temp_path


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on the ``labels`` table.

    Null text is scored as empty, and duplicate rows are kept or dropped together. If no document
    is labelled, all are kept. Retained rows are unchanged, with all columns preserved.
    """
    return quality_classifier.keep_good_documents(
        docs, queries.fit_on_training_split(docs, sf_dir)
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents on whitespace-normalized text, keeping the smallest ID.

    Null text is treated as empty and null IDs sort last. Duplicate rows are reduced to one, with
    all columns preserved.
    """
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ID in each cluster linked by a SimHash Hamming distance of at most 3.

    Null and empty texts form one cluster and null IDs sort last. Duplicate rows are reduced to
    one, with all columns preserved.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 13-word spans that also occur in a document with a smaller ID.

    Documents that lose every word are dropped, and ``n_chars`` is updated for modified texts. Null
    and empty texts, duplicate rows and all other columns pass through.
    """
    return substring_dedup.drop_repeats(docs, length_column="n_chars")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences, returning one row per segment with its IDs.

    Null or empty text yields only the end token. Every row is packed; other columns are ignored.
    """
    return queries.pack_for_training(docs)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the packed segments.

    Each stage writes a subdirectory of ``output_dir``, which defaults to a new directory under
    ``spark.checkpoint.dir``. Rerunning with the same ``output_dir`` resumes after the last
    completed stage. A stage's intermediate tables are deleted when it ends. Empty input produces
    empty output at every stage.
    """
    output_dir = output_dir or new_temp_path(spark, "pipeline")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_dir = f"{output_dir}/{name}"
        if not filesystem.exists(spark, stage_dir):
            with freeing_intermediates(spark):
                write_atomically(stage(spark, docs, sf_dir), stage_dir)
        docs = spark.read.parquet(stage_dir)
    return docs


def main() -> None:
    """Run the pipeline from the command line and print each stage's output row count."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="folder for the result of each stage")
    args = parser.parse_args()
    spark = build_session("corpus-pipeline")
    run(spark, args.tables, args.output)
    for name, _ in STAGES:
        print(f"{name}: {spark.read.parquet(f'{args.output}/{name}').count():,} rows")


if __name__ == "__main__":
    main()
