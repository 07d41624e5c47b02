"""Word statistics job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlens.operators.text import word_count
from eventlens.sources import read_raw_table


def word_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each space-separated word across all text lines (word, n)."""
    return word_count(read_raw_table(spark, tables_dir, "text_lines"))
