"""Column expressions shared by all corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, regexp_replace, struct, xxhash64

from clickloom.functions.columns import ColumnOrName, as_column

WORD = r"[^\x20\x09-\x0D]+"
# Match only whitespace that needs normalizing, skipping the far more common single spaces.
_IRREGULAR_WHITESPACE = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"
_MAX_ID = 2**63 - 1


def text_or_empty(text: ColumnOrName = "text") -> Column:
    """Replace null text with the empty string."""
    return coalesce(as_column(text), lit(""))


def collapse_whitespace(text: ColumnOrName = "text") -> Column:
    """Replace each run of ASCII whitespace with a single space; null becomes ``""``."""
    return regexp_replace(text_or_empty(text), _IRREGULAR_WHITESPACE, " ")


def seniority(doc_id: ColumnOrName = "doc_id") -> Column:
    """Return the sort key for ranking duplicates: the document id, with nulls last."""
    return coalesce(as_column(doc_id).cast("bigint"), lit(_MAX_ID))


def row_identity() -> Column:
    """Return a row key that sorts by id, with a text hash to distinguish null or duplicate ids."""
    return struct(seniority().alias("seniority"), xxhash64("text").alias("text_hash"))


def wrap_rows(df: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct alongside ``columns`` to avoid name collisions."""
    return df.select(
        struct("*").alias("row"), *(c.alias(name) for name, c in columns.items())
    )
