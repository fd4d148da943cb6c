"""Tests for the lifecycle of materialized intermediate tables."""

import pytest

from clickloom import filesystem
from clickloom.workspace import freeing_intermediates, materialize


def is_materialized(df) -> bool:
    return all(filesystem.exists(df.sparkSession, path) for path in df.inputFiles())


def test_context_cleans_up_only_its_own_intermediates(spark):
    before_df = materialize(spark.range(3))
    with freeing_intermediates(spark):
        with freeing_intermediates(spark):
            inner_df = materialize(before_df)
        outer_df = materialize(before_df)
        assert is_materialized(outer_df) and not is_materialized(inner_df)
    after_df = materialize(before_df)
    assert (
        is_materialized(before_df)
        and is_materialized(after_df)
        and not is_materialized(outer_df)
    )


def test_context_cleans_up_intermediates_but_keeps_output_on_error(spark, tmp_path):
    with pytest.raises(RuntimeError, match="midway"), freeing_intermediates(spark):
        intermediate_df = materialize(spark.range(3))
        output_df = materialize(intermediate_df, f"{tmp_path}/output")
        raise RuntimeError("stopped midway")
    assert is_materialized(output_df) and not is_materialized(intermediate_df)
