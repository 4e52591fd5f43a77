"""Data quality of the action log: repeated rows and null or out-of-domain values per column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import schemas
from ..functions import codes
from .activity import DAY_SQL

ID_COLUMNS = ["user_id", "item_id", "cat_id", "seller_id", "brand_id"]


def repeated_log_rows(log: DataFrame) -> DataFrame:
    """Each distinct log row that occurs two or more times, with its number of copies.

    Grouping on all seven columns treats nulls as equal and compares text exactly.
    """
    return (
        log.groupBy(*schemas.LOG_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def _invalid(column: str):
    c = F.col(column)
    if column in ID_COLUMNS:
        return c < 0
    if column == "time_stamp":
        return c.isNotNull() & codes.day_of(c).isNull()
    return ~c.isin(*codes.ACTION_CODES)


def log_field_quality(log: DataFrame) -> DataFrame:
    """column_name, nulls, invalid for each of the seven log columns, in one scan.

    Ids are invalid when negative, time_stamp when it names no calendar day
    (an empty text included) and action_type outside 0 to 3.
    """
    aggs = []
    for name in schemas.LOG_COLUMNS:
        aggs.append(F.count_if(F.col(name).isNull()).alias(f"{name}__nulls"))
        aggs.append(F.count_if(F.coalesce(_invalid(name), F.lit(False))).alias(f"{name}__invalid"))
    wide = log.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(name).alias("column_name"),
                F.col(f"{name}__nulls").alias("nulls"),
                F.col(f"{name}__invalid").alias("invalid"),
            )
            for name in schemas.LOG_COLUMNS
        ]
    )
    return wide.select(F.inline(rows))


REPEATED_LOG_ROWS_SQL = """
SELECT user_id, item_id, cat_id, seller_id, brand_id, time_stamp, action_type, CAST(count(*) AS BIGINT) AS copies
FROM user_log GROUP BY ALL HAVING count(*) >= 2
"""

LOG_FIELD_QUALITY_SQL = f"""
SELECT 'user_id' AS column_name, CAST(count(*) FILTER (WHERE user_id IS NULL) AS BIGINT) AS nulls,
       CAST(count(*) FILTER (WHERE user_id < 0) AS BIGINT) AS invalid FROM user_log
UNION ALL SELECT 'item_id', CAST(count(*) FILTER (WHERE item_id IS NULL) AS BIGINT),
       CAST(count(*) FILTER (WHERE item_id < 0) AS BIGINT) FROM user_log
UNION ALL SELECT 'cat_id', CAST(count(*) FILTER (WHERE cat_id IS NULL) AS BIGINT),
       CAST(count(*) FILTER (WHERE cat_id < 0) AS BIGINT) FROM user_log
UNION ALL SELECT 'seller_id', CAST(count(*) FILTER (WHERE seller_id IS NULL) AS BIGINT),
       CAST(count(*) FILTER (WHERE seller_id < 0) AS BIGINT) FROM user_log
UNION ALL SELECT 'brand_id', CAST(count(*) FILTER (WHERE brand_id IS NULL) AS BIGINT),
       CAST(count(*) FILTER (WHERE brand_id < 0) AS BIGINT) FROM user_log
UNION ALL SELECT 'time_stamp', CAST(count(*) FILTER (WHERE time_stamp IS NULL) AS BIGINT),
       CAST(count(*) FILTER (WHERE time_stamp IS NOT NULL AND {DAY_SQL} IS NULL) AS BIGINT) FROM user_log
UNION ALL SELECT 'action_type', CAST(count(*) FILTER (WHERE action_type IS NULL) AS BIGINT),
       CAST(count(*) FILTER (WHERE action_type NOT IN (0, 1, 2, 3)) AS BIGINT) FROM user_log
"""
