"""Batch session report for click files."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from clickloom.operators.anchored import LENGTH_S, sessionize_clicks_anchored
from clickloom.operators.runs import shortest_viewed_products
from clickloom.operators.session_stats import category_report
from clickloom.operators.sessions import GAP_S, assign_sessions, summarize_sessions
from clickloom.sinks.folders import read_folder
from clickloom.sources.click_csv import read_click_csv
from clickloom.workspace import materialize, run_concurrently, temporary_folder

_REPORT = "category_report"


def run_session_report(
    spark: SparkSession,
    input_path: str,
    output_folder: str,
    gap_s: int = GAP_S,
    length_s: int = LENGTH_S,
) -> DataFrame:
    """Sessionize click CSV files three ways, then write, print and return the statistics.

    Writes ``gap_sessions``, ``anchored_sessions``, ``product_ranking`` and ``category_report``
    under ``output_folder``. Existing output is never overwritten, so use a new folder for each run.
    """
    with temporary_folder(spark) as temp_dir:
        clicks = materialize(read_click_csv(spark, input_path), f"{temp_dir}/clicks")
        outputs = {
            "gap_sessions": assign_sessions(clicks, gap_s=gap_s),
            "anchored_sessions": sessionize_clicks_anchored(
                clicks, length_s=length_s
            ).drop("row_no"),
            "product_ranking": shortest_viewed_products(clicks),
            _REPORT: category_report(summarize_sessions(clicks, gap_s=gap_s)),
        }
        writes = [
            partial(df.write.parquet, f"{output_folder}/{name}")
            for name, df in outputs.items()
        ]
        run_concurrently(spark, writes)
    report = read_folder(spark, f"{output_folder}/{_REPORT}", outputs[_REPORT].schema)
    _print_rows(report.orderBy(desc("sessions"), "category"))
    return report


def _print_rows(df: DataFrame) -> None:
    """Print every row, tab-separated, fetching one partition at a time."""
    print(*df.columns, sep="\t")
    for row in df.toLocalIterator():
        print(*("NULL" if value is None else value for value in row), sep="\t")
