"""Token counts of whole texts; huge ones are encoded in overlapping pieces."""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from tokenizers import Tokenizer

from .storage import in_slices, written

#: A word with the white space before it. No token reaches from a word into the white space behind it.
WORDS = re.compile(r"\s*\S+|\s+")
#: White space that regular expressions of different libraries don't agree on.
ODD_SPACE = re.compile(r"[^\S \t\n\r]")
#: Words whose token counts a task remembers; it starts afresh beyond that.
REMEMBERED_WORDS = 500_000
#: Code points at the end of a piece where its tokens depend on what was cut off, unless a whole word lies behind them.
UNSURE = 4

MARKS = "array<struct<at: long, rank: long>>"


def _tokenizer(tokenizer_file: str) -> Tokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    return Tokenizer.from_file(tokenizer_file)


class WordCounts(dict):
    """The number of tokens of each word met so far."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = count = len(self.tokenizer.encode(word, add_special_tokens=False))
        return count

    def of(self, text: str) -> int:
        return sum(map(self.__getitem__, WORDS.findall(text) if text.isascii() or not ODD_SPACE.search(text) else [text]))


def _count(batches: Iterator[pa.RecordBatch], tokenizer_file: str) -> Iterator[pa.RecordBatch]:
    counts = WordCounts(_tokenizer(tokenizer_file))
    for batch in in_slices(batches):
        found = [counts.of(text) for text in batch["text"].to_pylist()]
        yield pa.record_batch({"doc_id": batch["doc_id"], "n_bytes": batch["n_bytes"], "n_tokens": pa.array(found, pa.int64())})


def _encode_pieces(batches: Iterator[pa.RecordBatch], tokenizer_file: str, size: int, overlap: int) -> Iterator[pa.RecordBatch]:
    """Each piece's number of tokens and, where it overlaps its neighbours, the starts of its words with the tokens before them."""
    tokenizer = _tokenizer(tokenizer_file)
    for batch in in_slices(batches, 20):
        totals, marks = [], []
        for piece, text in zip(batch["piece"].to_pylist(), batch["text"].to_pylist(), strict=True):
            encoded = tokenizer.encode(text, add_special_tokens=False)
            ranks = np.flatnonzero(np.diff(encoded.word_ids, prepend=-1))
            at = np.array(encoded.offsets)[ranks, 0]
            shared = ((at < overlap) & (piece > 0) | (at >= size)) & (at <= len(text) - UNSURE)
            totals.append(len(encoded))
            marks.append([{"at": a, "rank": r} for a, r in zip((at[shared] + piece * size).tolist(), ranks[shared].tolist(), strict=True)])
        kind = pa.list_(pa.struct([("at", pa.int64()), ("rank", pa.int64())]))
        yield pa.record_batch({"key": batch["key"], "piece": batch["piece"], "tokens": pa.array(totals, pa.int64()), "marks": pa.array(marks, kind)})


def _spliced(huge: DataFrame, tokenizer_file: str, size: int, overlap: int) -> DataFrame:
    """``key, n_tokens`` of texts encoded in pieces; null where two pieces share no start of a word.

    Words are matched from left to right by what follows, so two pieces that
    both start a word at one place agree from there on.
    """
    pieces = huge.withColumn("piece", F.explode(F.sequence(F.lit(0), F.greatest(F.lit(0), F.ceil((F.char_length("text") - overlap) / size) - 1).cast("int"))))
    pieces = pieces.select("key", "piece", F.substring("text", F.col("piece") * size + 1, F.lit(size + overlap)).alias("text"))
    encode = functools.partial(_encode_pieces, tokenizer_file=tokenizer_file, size=size, overlap=overlap)
    encoded = pieces.repartition("key", "piece").mapInArrow(encode, f"key string, piece int, tokens long, marks {MARKS}")
    encoded = written(encoded.dropDuplicates(["key", "piece"]), "encoded-pieces")
    following = encoded.select("key", (F.col("piece") - 1).alias("piece"), F.col("marks").alias("next_marks"))
    seams = encoded.join(following, ["key", "piece"], "left")
    place = F.array_min(F.array_intersect("marks.at", "next_marks.at"))
    rank = "try_element_at(filter({0}, m -> m.at = place), 1).rank"
    cut = F.when(F.col("next_marks").isNull(), 0).otherwise(F.expr(f"tokens - {rank.format('marks')} + {rank.format('next_marks')}"))
    seams = seams.withColumn("place", place).select("key", (F.col("tokens") - cut).alias("tokens"))
    return seams.groupBy("key").agg(F.when(F.count("tokens") == F.count("*"), F.sum("tokens")).alias("n_tokens"))


def count_tokens(
    docs: DataFrame, tokenizer_file: str, size: int = 49_152, overlap: int = 512, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id, n_bytes, n_tokens``: how many UTF-8 bytes and tokens every text has.

    ``tokenizer_file`` is a byte-level BPE tokenizer of the ``tokenizers`` library
    without normaliser, on every executor. Counts are those of its ``encode``
    without added special tokens; special tokens written in a text count as one.

    Texts of more than ``size + overlap`` code points are cut into pieces that
    overlap by ``overlap`` and are encoded in different tasks. Neighbours are
    spliced where both start a word. If some have no such place, their text is
    encoded again with pieces and overlaps four times as long, until it is whole.

    Null and empty texts have 0 of both. Repeated rows are counted each. An empty
    table gives no rows.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    bodies = docs.select(F.col(id_col).alias("doc_id"), text.alias("text"), F.octet_length(text).cast("long").alias("n_bytes"))
    is_huge = F.char_length("text") > size + overlap
    counted = bodies.where(~is_huge).mapInArrow(functools.partial(_count, tokenizer_file=tokenizer_file), "doc_id long, n_bytes long, n_tokens long")
    keyed = bodies.where(is_huge).withColumn("key", F.sha2("text", 256))
    rest, whole = keyed.select("key", "text"), []
    while True:
        found = written(_spliced(rest, tokenizer_file, size, overlap), "spliced-counts")
        whole.append(found.where("n_tokens IS NOT NULL"))
        failed = found.where("n_tokens IS NULL").select("key")
        if failed.isEmpty():
            break
        rest, size, overlap = rest.join(failed, "key", "left_semi"), 4 * size, 4 * overlap
    spliced = keyed.select("doc_id", "n_bytes", "key").join(functools.reduce(DataFrame.unionByName, whole), "key")
    return counted.unionByName(spliced.select("doc_id", "n_bytes", "n_tokens"))
