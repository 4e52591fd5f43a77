"""Streaming jobs over the action log (and raw delivery lines).

Each ``start_*`` function starts a query that keeps a result current; the
``run_*`` helpers run one to the end of the data available now and read the
published result back. Paths: ``checkpoint`` holds Spark's offsets and
state, ``output`` the published rows; reuse both to restart a query.

No watermark is set: late rows must still count, so aggregation state is
kept for every key. The keys are items, (shopper, merchant) pairs, sellers
or (day, seller); state is partitioned across executors by key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from .. import schemas
from ..functions import codes
from ..operators import aggregates, ranking
from ..plans import ingest
from . import io

#: Join keys that one shopper's log rows are spread over.
SALTS = 16

ITEM_COUNTS = T.StructType([T.StructField("item_id", T.LongType()), T.StructField("popularity", T.LongType())])
RANKED_ITEMS = T.StructType(
    [
        T.StructField("rank", T.LongType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("popularity", T.LongType()),
    ]
)
RANKED_SELLERS = T.StructType(
    [
        T.StructField("rank", T.LongType()),
        T.StructField("seller_id", T.LongType()),
        T.StructField("popularity", T.LongType()),
    ]
)
GENDER_SHARES = T.StructType(
    [
        T.StructField("gender", T.IntegerType()),
        T.StructField("buyers", T.LongType()),
        T.StructField("proportion", T.DoubleType()),
    ]
)
DAILY_SELLER = T.StructType(
    [
        T.StructField("day", T.StringType()),
        T.StructField("seller_id", T.LongType()),
        T.StructField("engagements", T.LongType()),
        T.StructField("purchases", T.LongType()),
    ]
)
PAIR_COUNTS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("merchant_id", T.LongType()),
        T.StructField("log_count", T.LongType()),
        T.StructField("cart_count", T.LongType()),
        T.StructField("buy_count", T.LongType()),
        T.StructField("collect_count", T.LongType()),
    ]
)
SELLER_CONVERSION = T.StructType(
    [
        T.StructField("seller_id", T.LongType()),
        T.StructField("visitors", T.LongType()),
        T.StructField("buyers", T.LongType()),
        T.StructField("conversion", T.DoubleType()),
    ]
)


def _start(df: DataFrame, mode: str, checkpoint: str, sink, name: str | None, trigger: dict | None) -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(sink)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def _upserts(output: str, keys: list[str]):
    def sink(batch: DataFrame, batch_id: int) -> None:
        io.write_batch(batch, output, batch_id, keys)

    return sink


def _snapshot(output: str, shape, keys: list[str]):
    def sink(batch: DataFrame, batch_id: int) -> None:
        io.write_batch(shape(batch), output, batch_id, keys)

    return sink


def start_item_popularity(log: DataFrame, checkpoint: str, output: str, trigger=None) -> StreamingQuery:
    """Engagements per item; every batch publishes the items whose count changed."""
    counts = aggregates.popularity(log, "item_id")
    return _start(counts, "update", checkpoint, _upserts(output, ["item_id"]), None, trigger)


def start_top_items(log: DataFrame, checkpoint: str, output: str, k: int = 100, trigger=None) -> StreamingQuery:
    """The top-k item ranking, republished after every batch from the full counts in state."""
    counts = aggregates.popularity(log, "item_id")
    def shape(batch: DataFrame) -> DataFrame:
        return ranking.rank_top_k(batch, "item_id", "popularity", k)

    return _start(counts, "complete", checkpoint, _snapshot(output, shape, ["rank"]), None, trigger)


def start_top_sellers_young(
    log: DataFrame,
    info: DataFrame,
    checkpoint: str,
    output: str,
    k: int = 100,
    ages=codes.YOUNG_AGE_CODES,
    trigger=None,
) -> StreamingQuery:
    """Young-shopper seller ranking; the profile table is joined to each batch of log rows.

    Each shopper's rows are spread over ``SALTS`` join keys, so that a very busy
    shopper doesn't end up in one task.
    """
    copies = (
        info.where(F.col("age_range").isin(*ages) & F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("copies"))
        .withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    )
    engaged = log.where(codes.is_engagement_or_unknown() & F.col("seller_id").isNotNull())
    salted = engaged.withColumn("salt", F.pmod(F.xxhash64("item_id", "seller_id", "time_stamp", "action_type"), F.lit(SALTS)).cast("int"))
    counts = (
        salted.join(copies, ["user_id", "salt"], "inner")
        .groupBy("seller_id")
        .agg(F.sum("copies").cast("long").alias("popularity"))
    )
    def shape(batch: DataFrame) -> DataFrame:
        return ranking.rank_top_k(batch, "seller_id", "popularity", k)

    return _start(counts, "complete", checkpoint, _snapshot(output, shape, ["rank"]), None, trigger)


def start_buyer_gender_share(
    log: DataFrame, info: DataFrame, checkpoint: str, output: str, trigger=None
) -> StreamingQuery:
    """Gender split of buyers; each buyer is remembered in state and counted once."""
    buyers = (
        log.where((F.col("action_type") == codes.PURCHASE) & F.col("user_id").isNotNull())
        .select("user_id")
        .dropDuplicates(["user_id"])
    )
    genders = info.where(codes.is_known_gender()).select("user_id", "gender").distinct()
    counts = buyers.join(genders, "user_id", "inner").groupBy("gender").agg(F.count(F.lit(1)).alias("buyers"))

    def shape(batch: DataFrame) -> DataFrame:
        return aggregates.share_of_total(batch, "buyers").select("gender", "buyers", "proportion")

    return _start(counts, "complete", checkpoint, _snapshot(output, shape, ["gender"]), None, trigger)


def start_daily_seller_engagements(log: DataFrame, checkpoint: str, output: str, trigger=None) -> StreamingQuery:
    """Engagements and purchases per (day, seller); late rows revise their day's counts."""
    counts = (
        log.where(codes.is_engagement() & F.col("seller_id").isNotNull())
        .withColumn("day", codes.day_of())
        .where(F.col("day").isNotNull())
        .groupBy("day", "seller_id")
        .agg(
            F.count(F.lit(1)).alias("engagements"),
            F.count_if(F.col("action_type") == codes.PURCHASE).alias("purchases"),
        )
    )
    return _start(counts, "update", checkpoint, _upserts(output, ["day", "seller_id"]), None, trigger)


def start_pair_action_counts(log: DataFrame, checkpoint: str, output: str, trigger=None) -> StreamingQuery:
    """Per (shopper, merchant) engagement counts by type; changed pairs are published per batch."""
    counts = aggregates.pair_action_counts(log)
    return _start(counts, "update", checkpoint, _upserts(output, ["user_id", "merchant_id"]), None, trigger)


def start_seller_conversion(log: DataFrame, checkpoint: str, output: str, trigger=None) -> StreamingQuery:
    """Visitors, buyers and conversion per seller; every batch publishes the sellers whose counts changed.

    Each (seller, shopper) is remembered once as a visit and once as a purchase,
    so one who buys in a later batch raises the buyers, but not the visitors again.
    """
    bought = F.col("action_type").eqNullSafe(codes.PURCHASE)
    kinds = F.when(bought, F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False)))
    known = log.where(F.col("seller_id").isNotNull() & F.col("user_id").isNotNull())
    firsts = known.select("seller_id", "user_id", F.explode(kinds).alias("bought")).dropDuplicates(["seller_id", "user_id", "bought"])
    counts = firsts.groupBy("seller_id").agg(F.count_if(~F.col("bought")).alias("visitors"), F.count_if("bought").alias("buyers"))
    rates = counts.withColumn("conversion", F.col("buyers") / F.col("visitors"))
    return _start(rates, "update", checkpoint, _upserts(output, ["seller_id"]), None, trigger)


def start_ingest_log_lines(
    raw: DataFrame, checkpoint: str, table: str, quarantine: str, trigger=None
) -> StreamingQuery:
    """Load delivered log lines as they arrive; each (file_name, line_no) is loaded once.

    The tables themselves tell which lines are loaded, as for a batch load, so
    the stream keeps no state. A line delivered again, in the same or a later
    batch, adds nothing, nor does a replayed batch.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        ingest.append_log_lines(batch.dropDuplicates(["file_name", "line_no"]), table, quarantine)

    return _start(raw, "append", checkpoint, sink, None, trigger)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def read_item_popularity(spark: SparkSession, output: str) -> DataFrame:
    return io.read_latest_rows(spark, output, ITEM_COUNTS, ["item_id"])


def read_top_items(spark: SparkSession, output: str) -> DataFrame:
    return io.read_latest_snapshot(spark, output, RANKED_ITEMS)


def read_top_sellers(spark: SparkSession, output: str) -> DataFrame:
    return io.read_latest_snapshot(spark, output, RANKED_SELLERS)


def read_gender_shares(spark: SparkSession, output: str) -> DataFrame:
    return io.read_latest_snapshot(spark, output, GENDER_SHARES)


def read_daily_seller_engagements(spark: SparkSession, output: str) -> DataFrame:
    return io.read_latest_rows(spark, output, DAILY_SELLER, ["day", "seller_id"])


def read_pair_action_counts(spark: SparkSession, output: str) -> DataFrame:
    return io.read_latest_rows(spark, output, PAIR_COUNTS, ["user_id", "merchant_id"])


def read_seller_conversion(spark: SparkSession, output: str) -> DataFrame:
    return io.read_latest_rows(spark, output, SELLER_CONVERSION, ["seller_id"])


def read_ingested(spark: SparkSession, table: str) -> DataFrame:
    if not io.exists(spark, table):
        return spark.createDataFrame([], schemas.PARSED_LOG)
    return ingest.read_action_table(spark, table)


def read_quarantined(spark: SparkSession, quarantine: str) -> DataFrame:
    if not io.exists(spark, quarantine):
        return spark.createDataFrame([], schemas.QUARANTINE)
    return ingest.read_quarantine(spark, quarantine)
