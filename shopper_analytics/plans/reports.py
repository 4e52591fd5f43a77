"""Report text: ranking lines in both layouts and labelled buyer shares."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import codes
from ..functions import text as T
from .demographics import BUYER_AGE_BAND_SHARE_SQL, BUYER_GENDER_SHARE_SQL
from .popularity import TOP_ITEMS_SQL


def ranking_report_lines(ranked: DataFrame, key: str = "item_id", count: str = "popularity") -> DataFrame:
    """rank, tab_line, tuple_line for each ranked row.

    ``tab_line`` reads '1: 5021, <TAB>88' and ``tuple_line`` '(1,5021: 88)'.
    """
    return ranked.select(
        "rank",
        T.format_ranking("rank", key, count, "tab").alias("tab_line"),
        T.format_ranking("rank", key, count, "tuple").alias("tuple_line"),
    )


def format_shares(shares: DataFrame, group: str) -> DataFrame:
    """Label each share row in words and add its proportion as four-decimal text.

    ``group`` is 'gender' (labels 'female' and 'male') or 'age_band' (the
    band label itself).
    """
    label = codes.gender_label(group) if group == "gender" else F.col(group)
    return shares.select(
        label.alias("label"), "buyers", "proportion", T.share_text("proportion").alias("share_text")
    )


def buyer_share_report_lines(gender_share: DataFrame, band_share: DataFrame) -> DataFrame:
    """report, label, buyers, proportion, share_text for gender and age-band shares.

    Gender codes read 'female' and 'male'; bands keep their label text.
    """
    gender = gender_share.select(
        F.lit("gender").alias("report"),
        codes.gender_label("gender").alias("label"),
        "buyers",
        "proportion",
    )
    bands = band_share.select(
        F.lit("age_band").alias("report"),
        F.col("age_band").alias("label"),
        "buyers",
        "proportion",
    )
    return gender.unionByName(bands).withColumn("share_text", T.share_text("proportion"))


RANKING_REPORT_LINES_SQL = """
SELECT rank,
       CAST(rank AS VARCHAR) || ': ' || CAST(item_id AS VARCHAR) || ', ' || chr(9) || CAST(popularity AS VARCHAR)
         AS tab_line,
       '(' || CAST(rank AS VARCHAR) || ',' || CAST(item_id AS VARCHAR) || ': ' || CAST(popularity AS VARCHAR) || ')'
         AS tuple_line
FROM ({ranking}) r
""".format(ranking=TOP_ITEMS_SQL)

BUYER_SHARE_REPORT_LINES_SQL = f"""
SELECT 'gender' AS report, CASE gender WHEN 0 THEN 'female' WHEN 1 THEN 'male' END AS label,
       buyers, proportion, printf('%.4f', proportion) AS share_text
FROM ({BUYER_GENDER_SHARE_SQL}) g
UNION ALL
SELECT 'age_band', age_band, buyers, proportion, printf('%.4f', proportion)
FROM ({BUYER_AGE_BAND_SHARE_SQL}) b
"""
