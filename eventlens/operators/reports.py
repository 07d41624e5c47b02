"""Human-readable result blocks and line printing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from eventlens.functions.time import utc_text



def window_reports(ranked: DataFrame, line: Column, window_col: str = "window_end",
                   title: str = "window end") -> DataFrame:
    """One text block per window: a header naming the window end, then the ranked lines.

    ``ranked`` holds at most a top-n per window, so each block gathers a
    bounded number of lines.
    """
    header = F.format_string(f"==== {title}: %s ====", utc_text(F.col(window_col)))
    lines = F.sort_array(F.collect_list(F.struct(F.col("rank"), line.alias("text"))))
    return (ranked.groupBy(window_col)
            .agg(lines.alias("_lines"))
            .select(window_col,
                    F.concat_ws("\n", header, F.array_join(F.transform("_lines", lambda x: x["text"]), "\n"))
                    .alias("report")))


def ranked_line(key: str, count: str = "views", key_label: str | None = None) -> Column:
    """'No.<rank>: <key>=<value> views=<count>' for one ranked row."""
    label = key_label or key
    return F.format_string(f"No.%d: {label}=%s views=%d", F.col("rank"), F.col(key).cast("string"),
                           F.col(count))


def visitor_line(window_col: str = "window_end", count: str = "visitors") -> Column:
    """'window end <time>: <n> unique visitors' for one count."""
    return F.format_string("window end %s: %d unique visitors",
                           utc_text(F.col(window_col)), F.col(count))


def print_rows(df: DataFrame, path: str | None = None, label: str | None = None,
               as_json: bool = True) -> None:
    """Write each row as one text record, optionally prefixed with ``label``.

    With ``path`` the records go to text files there; without, each task
    prints its own partition to its standard output, as a print sink does,
    so nothing is gathered on the driver.
    """
    text = F.to_json(F.struct(*df.columns)) if as_json else F.concat_ws(" ", *[F.col(c).cast("string") for c in df.columns])
    if label:
        text = F.concat(F.lit(f"{label}> "), text)
    out = df.select(text.alias("value"))
    if path:
        out.write.mode("overwrite").text(path)
    else:
        out.foreachPartition(_print_partition)


def _print_partition(rows) -> None:
    for row in rows:
        print(row["value"], flush=False)
