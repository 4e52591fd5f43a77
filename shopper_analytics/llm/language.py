"""Language identification by compression with per-language dictionaries."""

from __future__ import annotations

import functools
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window, functions as F

from .storage import in_slices

#: Bytes that are compressed at a time; a dictionary helps each block anew, so that long texts stay comparable.
BLOCK = 4096
#: Documents per language and code points from the middle of each that make up a dictionary.
SAMPLED_DOCUMENTS, SAMPLED_LENGTH = 110, 1000
#: Parts of a language's texts that are ranked apart before the best of all are, so that no task ranks a whole language.
PARTS = 64
#: ASCII letters in lower case; other ASCII characters become spaces.
LETTERS = bytes(ord(chr(i).lower()) if i > 127 or chr(i).isalpha() else 32 for i in range(128)) + bytes(range(128, 256))


def plain(text: str) -> bytes:
    return b" ".join(text.encode("utf-8", "replace").translate(LETTERS).split())


def language_dictionaries(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> dict[str, bytes]:
    """Sample text of every language in ``lang_col``, to be used as raw compression dictionaries.

    A dictionary joins passages of ``SAMPLED_DOCUMENTS`` different texts, chosen by
    a hash of the text, so that copies of one text can't fill it. Rows without text
    or language don't count.
    """
    text, length = F.col(text_col), F.length(text_col)
    passages = labelled.where(text.isNotNull() & F.col(lang_col).isNotNull() & (length > 0)).select(
        F.col(lang_col).alias("lang"), F.xxhash64(text).alias("chosen"),
        text.substr(F.greatest(F.lit(1), ((length - SAMPLED_LENGTH) / 2).cast("int")), F.lit(SAMPLED_LENGTH)).alias("passage"),
    )
    picked = passages.select("lang", "chosen", F.pmod("chosen", F.lit(PARTS)).alias("part")).distinct()
    for group in (["lang", "part"], ["lang"]):
        rank = F.row_number().over(Window.partitionBy(*group).orderBy("chosen"))
        picked = picked.withColumn("rank", rank).where(F.col("rank") <= SAMPLED_DOCUMENTS)
    picked = picked.select("lang", "chosen", "rank")
    found_once = passages.join(F.broadcast(picked), ["lang", "chosen"]).groupBy("lang", "rank").agg(F.min("passage").alias("passage"))
    rows = found_once.orderBy("lang", "rank").collect()
    found: dict[str, list[bytes]] = {}
    for row in rows:
        found.setdefault(row["lang"], []).append(plain(row["passage"]))
    return {lang: b" ".join(parts) for lang, parts in found.items()}


class CompressionClassifier:
    """Names the language whose dictionary compresses a text best."""

    def __init__(self, dictionaries: dict[str, bytes]):
        self.compressors = {}
        for lang, content in sorted(dictionaries.items()):
            parameters = zstandard.ZstdCompressionParameters.from_level(
                3, source_size=BLOCK, dict_size=len(content), min_match=4, strategy=zstandard.STRATEGY_GREEDY, search_log=4, write_content_size=0, write_dict_id=0
            )
            known = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            known.precompute_compress(compression_params=parameters)
            self.compressors[lang] = zstandard.ZstdCompressor(dict_data=known, compression_params=parameters)

    def classify(self, text: str | None) -> tuple[str, float]:
        """The language, and by how much its size is below the next one's (0 to 1)."""
        if not text or not self.compressors or not any(map(str.isalpha, text)):
            return "und", 0.0
        content = plain(text)
        blocks = [content[i : i + BLOCK] for i in range(0, len(content), BLOCK)]
        sizes = sorted((sum(len(c.compress(block)) for block in blocks), lang) for lang, c in self.compressors.items())
        margin = 1 - sizes[0][0] / sizes[1][0] if len(sizes) > 1 and sizes[1][0] else 1.0
        return sizes[0][1], margin


def _identify(batches: Iterator[pa.RecordBatch], dictionaries: dict[str, bytes], text_col: str, least_margin: float) -> Iterator[pa.RecordBatch]:
    classifier = CompressionClassifier(dictionaries)
    for batch in in_slices(batches):
        found = [classifier.classify(text) for text in batch[text_col].to_pylist()]
        rejected = [lang == "und" or margin < least_margin for lang, margin in found]
        own = [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64()), pa.array(rejected, pa.bool_())]
        yield pa.RecordBatch.from_arrays([*batch.columns, *own], [*batch.schema.names, "lang_pred", "score", "rejected"])


def identify_language(docs: DataFrame, dictionaries: dict[str, bytes], text_col: str = "text", least_margin: float = 0.002) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``rejected`` to every document, from its whole text.

    The text is compressed in blocks with each language's dictionary
    (``language_dictionaries``); the smallest sum wins, ties go to the first
    language by name. ``score`` is the share by which the runner-up is larger.
    A text is rejected if that is under ``least_margin``, as in texts half in one
    language and half in another, or too short for any dictionary to help. Null
    texts and texts without a letter are ``und``, score 0 and rejected. Repeated
    rows are judged alike; an empty table gives no rows, and without dictionaries
    every text is ``und``. Columns of ``docs`` with the added names are replaced.
    """
    kept = docs.drop("lang_pred", "score", "rejected")
    schema = kept.selectExpr("*", "'' AS lang_pred", "0D AS score", "false AS rejected").schema
    identify = functools.partial(_identify, dictionaries=dictionaries, text_col=text_col, least_margin=least_margin)
    return kept.mapInArrow(identify, schema)
