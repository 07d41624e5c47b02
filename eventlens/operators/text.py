"""Word statistics over text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from eventlens.functions.text import space_tokens


def word_count(lines: DataFrame, line: str = "line") -> DataFrame:
    """Occurrences of each space-separated word: (word, n).

    Words compare exactly (case, punctuation, Unicode form).  The count is a
    partial aggregate, so frequent words combine map-side before shuffling.
    """
    words = lines.select(F.explode(space_tokens(F.col(line))).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
