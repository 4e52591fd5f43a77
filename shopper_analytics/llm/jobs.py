"""The operators applied to the tables of a data folder.

Each function takes ``(spark, data_dir)``, reads a whole table of ``documents``,
``pages`` or ``embeddings`` and returns one operator's result with digests in
place of texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from .exact_dedup import exact_duplicates
from .language import identify_language, language_dictionaries
from .line_dedup import drop_repeated_lines
from .main_text import extract_main_text
from .mixing import mix_sources
from .packing import pack_documents
from .similarity_join import near_duplicate_classes
from .storage import read_table
from .token_counts import count_tokens
from .toxicity import fit_toxicity, score_toxicity
from .url_filter import judge_urls, page_links
from .vector_search import search_top_k

#: Blocked and allowed parts of the web: host, path, verdict.
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out() -> Column:
    """True for the quarter of documents that no model learns from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic, by a model fitted on the documents that aren't held out."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").select("doc_id", "toxic")
    model = fit_toxicity(docs.select("doc_id", "text").where(~held_out()).join(labels, "doc_id"))
    scores = score_toxicity(docs, model)
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's language, by dictionaries from the documents that aren't held out."""
    docs = read_table(spark, data_dir, "documents")
    dictionaries = language_dictionaries(docs.where(~held_out()))
    return identify_language(docs.select("doc_id", "text"), dictionaries).select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected")


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are copies of another and which copy stays."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's address may be used."""
    pages = read_table(spark, data_dir, "pages")
    return judge_urls(pages, URL_RULES, page_links(pages))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the training mix takes from each document."""
    return mix_sources(read_table(spark, data_dir, "documents"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines each document loses to earlier ones, and a digest of the rest."""
    kept = drop_repeated_lines(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text"), 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document's tokens lie in the training sequences."""
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer_path())


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many tokens each document has, and whether it exceeds a context of 512."""
    counts = count_tokens(read_table(spark, data_dir, "documents"), tokenizer_path("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 512)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near copies that each document belongs to."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article on each page."""
    return extract_main_text(read_table(spark, data_dir, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return search_top_k(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)
