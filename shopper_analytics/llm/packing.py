"""Packing documents into training sequences by bounded-space online best fit."""

from __future__ import annotations

import functools
import os
import struct
import zlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from .storage import in_slices, written

#: Words after which those not met since the last such turn are forgotten.
REMEMBERED_WORDS = 300_000
#: Pieces that one packer places; more are dealt to several packers.
PACKED_TOGETHER = 20_000


class WordEncoder(dict):
    """Token ids of a text, looked up word by word, as little-endian unsigned 32-bit numbers.

    For tokenizers that ignore case, drop white space and part letters from
    punctuation: words repeat, so most are looked up instead of encoded.
    """

    def __init__(self, tokenizer_file: str):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.tokenizer, self.older = Tokenizer.from_file(tokenizer_file), {}
        in_bytes = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.in_bytes = {code: in_bytes(chr(code))[0][0] for code in range(128, 256)}

    def encode(self, text: bytes) -> bytes:
        words = (text if b"<|" in text else text.lower()).split()  # special tokens keep their case
        return b"".join(map(self.__getitem__, words))

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            self.older = dict(self)
            self.clear()
        ids = self.older.get(word)
        if ids is None:
            stem, mark = _parts(word)
            ids = self[stem] + self[mark] if mark else self._ids(word)
        self[word] = ids
        return ids

    def _ids(self, word: bytes) -> bytes:
        """The word's ids; one of Latin letters alone needs no normalising and splitting."""
        if word.isalpha():  # ASCII letters only
            ids = [token.id for token in self.tokenizer.model.tokenize(word.lower().decode())]
        elif (text := word.decode("utf-8", "replace")).isalpha() and max(text) < "\u0100":
            ids = [token.id for token in self.tokenizer.model.tokenize(text.lower().translate(self.in_bytes))]
        else:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)


@functools.lru_cache(maxsize=1)
def word_encoder(tokenizer_file: str) -> WordEncoder:
    """The encoder that a worker's tasks share, with the words that they have met."""
    return WordEncoder(tokenizer_file)


def _parts(word: bytes) -> tuple[bytes, bytes]:
    """The word and the punctuation behind its last letter or digit, if that is a Latin one."""
    stem = word.rstrip(b".,;:!?*$%&#")
    latin = stem[-1:].isalnum() or (stem[-2:-1] == b"\xc3" and stem[-1:] not in b"\x97\xb7")
    return (stem, word[len(stem) :]) if latin else (word, b"")


def _pieces(batches: Iterator[pa.RecordBatch], tokenizer_file: str, room: int, end: int) -> Iterator[pa.RecordBatch]:
    encoder = word_encoder(tokenizer_file)
    for batch in in_slices(batches):
        out = {name: [] for name in ("doc_id", "piece", "start", "length", "ids_crc32")}
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True):
            ids = encoder.encode(text or b"") + end.to_bytes(4, "little")
            for piece, at in enumerate(range(0, len(ids), 4 * room)):
                part = ids[at : at + 4 * room]
                for name, value in zip(out, (doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)), strict=True):
                    out[name].append(value)
        kinds = {"piece": pa.int32()}
        yield pa.record_batch({name: pa.array(values, kinds.get(name, pa.int64())) for name, values in out.items()})


def best_fit(lengths: list[int], room: int, open_bins: int) -> tuple[list[int], list[int]]:
    """The bin and the offset in it for each length, taken in order.

    At most ``open_bins`` bins are open. Bit f of ``free`` is set while an open
    bin has exactly f places free, so the tightest bin that fits is the lowest
    set bit from the piece's length on. When a bin too many is open, the fullest
    closes.
    """
    bins, offsets, by_free, free, count, opened = [], [], {}, 0, 0, 0
    for length in lengths:
        if fitting := free >> length:
            left = length + (fitting & -fitting).bit_length() - 1
            number = by_free[left].pop()
            if not by_free[left]:
                free ^= 1 << left
            opened -= 1
        else:
            number, left, count = count, room, count + 1
        bins.append(number)
        offsets.append(room - left)
        if left := left - length:
            by_free.setdefault(left, []).append(number)
            free |= 1 << left
            opened += 1
            if opened > open_bins:
                fullest = (free & -free).bit_length() - 1
                by_free[fullest].pop()
                if not by_free[fullest]:
                    free ^= 1 << fullest
                opened -= 1
    return bins, offsets


def _pack(rows: pd.DataFrame, room: int, open_bins: int) -> pd.DataFrame:
    rows = rows.sort_values(["length", "order", "doc_id", "piece"], ascending=[False, True, True, True])
    bins, offsets = best_fit(rows["length"].tolist(), room, open_bins)
    return rows.drop(columns="order").assign(bin=bins, offset=offsets)


def pack_documents(
    docs: DataFrame, tokenizer_file: str, room: int = 2048, end: int = 0, open_bins: int = 4096, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Place every document's tokens in sequences of at most ``room`` tokens.

    A document is its token ids followed by ``end``. Only documents longer than
    a sequence are cut, into full pieces and a rest. Full pieces are sequences of
    their own; the others are dealt evenly to packers by a hash of the document.
    A packer fits them into its open bins (``best_fit``), longest first, so that
    the short ones fill what the long ones leave.

    Returns a row per piece: ``doc_id, piece, start, length, ids_crc32,
    sequence_id, offset``; offsets within a sequence leave no gap. Null and empty
    texts are the single id ``end``. Repeated rows are packed each. An empty
    table gives no rows. ``tokenizer_file`` must exist on every executor.
    """
    bodies = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    split = functools.partial(_pieces, tokenizer_file=tokenizer_file, room=room, end=end)
    pieces = written(bodies.mapInArrow(split, "doc_id long, piece int, start long, length long, ids_crc32 long"), "pieces")
    short = pieces.where(F.col("length") < room)
    packers = -(-short.count() // PACKED_TOGETHER) or 1
    short = short.withColumn("order", F.xxhash64("doc_id", "piece", "ids_crc32")).withColumn("packer", F.pmod("order", F.lit(packers)))
    packed = short.groupBy("packer").applyInPandas(
        functools.partial(_pack, room=room, open_bins=open_bins),
        "doc_id long, piece int, start long, length long, ids_crc32 long, packer long, bin long, offset long",
    )
    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    packed = packed.select(*columns, (F.col("bin") * packers + F.col("packer")).alias("sequence_id"), "offset")
    full = pieces.where(F.col("length") == room)
    return packed.unionByName(full.select(*columns, (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset")))
