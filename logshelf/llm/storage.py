"""Cutting a table's lineage in the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from logshelf.context import checkpoint_dir


def settled(table: DataFrame) -> DataFrame:
    """``table`` computed once and stored where all executors can read it again."""
    checkpoint_dir(table.sparkSession)
    return table.checkpoint()
