"""Writers for ranking reports and prediction files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import text


def ranking_lines(ranked: DataFrame, key: str, layout: str = "tab", count: str = "popularity") -> DataFrame:
    """rank and one report line per ranked row, in the ``tab`` or ``tuple`` layout."""
    return ranked.select("rank", text.format_ranking("rank", key, count, layout).alias("line"))


def write_ranking_text(
    ranked: DataFrame,
    path: str,
    key: str,
    layout: str = "tab",
    count: str = "popularity",
    mode: str = "errorifexists",
) -> None:
    """Write a ranking (k rows) as one text file whose lines are in rank order.

    The ranking is already cut to k rows, so gathering it into one task is
    bounded by k, not by the data.
    """
    lines = ranking_lines(ranked, key, layout, count)
    (
        lines.repartition(1)
        .sortWithinPartitions("rank")
        .select("line")
        .write.mode(mode)
        .text(path)
    )


def write_predictions_csv(df: DataFrame, path: str, single_file: bool = False, mode: str = "errorifexists") -> None:
    """Write rows as CSV with a header; refuses an existing path unless ``mode`` says otherwise.

    By default every task writes its own part file (each with the header), so
    the write scales with the cluster. ``single_file`` gathers all rows into
    one file for consumers that need exactly one; that file is written by a
    single task, so keep it for outputs of modest size.
    """
    out = df.repartition(1) if single_file else df
    out.write.mode(mode).option("header", True).csv(path)


def read_text_lines(spark, path: str) -> DataFrame:
    """Lines of the text files under ``path`` as a ``value`` column."""
    return spark.read.text(path).select(F.col("value"))
