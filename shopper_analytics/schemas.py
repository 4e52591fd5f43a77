"""Explicit schemas of the input tables and of parsed text deliveries.

Every column is nullable: the files promise little, and each job states
which nulls it drops.
"""

from pyspark.sql import types as T

USER_LOG = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("cat_id", T.LongType()),
        T.StructField("seller_id", T.LongType()),
        T.StructField("brand_id", T.LongType()),
        T.StructField("time_stamp", T.StringType()),
        T.StructField("action_type", T.IntegerType()),
    ]
)

USER_INFO = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("age_range", T.IntegerType()),
        T.StructField("gender", T.IntegerType()),
    ]
)

TRAIN_PAIRS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("merchant_id", T.LongType()),
        T.StructField("label", T.IntegerType()),
    ]
)

TEST_PAIRS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("merchant_id", T.LongType()),
        T.StructField("prob", T.DoubleType()),
    ]
)

RAW_LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("value", T.StringType()),
    ]
)

TABLES = {
    "user_log": USER_LOG,
    "user_info": USER_INFO,
    "train_pairs": TRAIN_PAIRS,
    "test_pairs": TEST_PAIRS,
    "raw_lines": RAW_LINES,
}

LOG_COLUMNS = [f.name for f in USER_LOG.fields]
PROFILE_COLUMNS = [f.name for f in USER_INFO.fields]

# Parsed delivery rows carry their origin in front of the log columns.
PARSED_LOG = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType())]
    + USER_LOG.fields
)
PARSED_PROFILE = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType())]
    + USER_INFO.fields
)
QUARANTINE = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("value", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)

# The six model features, in the order the models expect them.
FEATURE_COLUMNS = ["age_range", "gender", "log_count", "cart_count", "buy_count", "collect_count"]
COUNT_COLUMNS = ["log_count", "cart_count", "buy_count", "collect_count"]
