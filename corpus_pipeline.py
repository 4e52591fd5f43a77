"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame, which is
written as Parquet and read again as the next stage's ``docs``. All but the last
return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from shopper_analytics.llm.jobs import held_out, tokenizer_path
from shopper_analytics.llm.language import identify_language, language_dictionaries
from shopper_analytics.llm.line_dedup import drop_repeated_lines
from shopper_analytics.llm.mixing import mix_sources
from shopper_analytics.llm.packing import pack_documents
from shopper_analytics.llm.similarity_join import near_duplicate_classes
from shopper_analytics.llm.storage import join_narrow, read_table, written


def whole_row() -> Column:
    """All columns as one, so that those that a stage adds can't clash with them."""
    return F.struct("*")


def keep_identified(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in a language that can be told; ``lang`` becomes what was found."""
    dictionaries = language_dictionaries(docs.where(~held_out()))
    found = identify_language(docs.select("text", whole_row().alias("doc")), dictionaries).where("not rejected")
    return found.select(F.col("doc").withField("lang", F.col("lang_pred")).alias("doc")).select("doc.*")


def drop_known_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the lines that an earlier one holds; those left without text go."""
    rest = F.struct(*(name for name in docs.columns if name != "text"))
    cleaned = drop_repeated_lines(docs, carried=rest).where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    doc = F.col("carried").withField("text", F.col("text")).withField("n_chars", F.char_length("text").cast("long"))
    return cleaned.select(doc.alias("doc")).select("doc.*").select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each class of near copies."""
    first = near_duplicate_classes(docs).where("doc_id = component_id").select("doc_id")
    return join_narrow(docs, first, "doc_id", "left_semi")


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it."""
    copies = mix_sources(docs).where("copies > 0").select("doc_id", "copies")
    taken = join_narrow(docs.select("doc_id", whole_row().alias("doc")), copies, "doc_id")
    return taken.select("doc", F.explode(F.sequence(F.lit(1), "copies"))).select("doc.*")


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The place of every document's tokens in the training sequences."""
    return pack_documents(docs, tokenizer_path())


STAGES = [
    ("language", keep_identified),
    ("lines", drop_known_lines),
    ("near_copies", keep_one_of_near_copies),
    ("mix", mix),
    ("pack", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), f"stage-{name}")
    return docs
