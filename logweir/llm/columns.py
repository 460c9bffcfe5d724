"""Column helpers for operators that pass the caller's columns through unchanged."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unused_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with the lowercased column names of `df`."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def document_key() -> Column:
    """Return a composite key of `doc_id` and a `text` hash, identifying documents even with duplicate or null ids.

    Keys are never null and sort by id, null ids last.
    """
    return F.struct(
        F.isnull("doc_id").alias("unnamed"),
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
    )
