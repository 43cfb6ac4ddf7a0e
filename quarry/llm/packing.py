"""Best-fit packing of tokenised documents into sequences of fixed length.

Where a document goes depends on its length only.  So the plan is made for
the histogram of lengths, which is small however many documents there are:
from long to short, all documents of one length fill the open sequences with
the least room that still fits them.  Documents then take the planned slots
by their rank among those of their length.

Defined cases: a null text is empty and holds the end token only; repeated
rows are packed once each; other columns than the id are left out; empty
tables give no rows.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.numbering import numbered_within
from quarry.sources.tables import read_table

#: where byte-level BPE splits a text into the words that it merges within
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: white space after or before a blank, which WORDS may split elsewhere
BLANKS = (" ", "\n", "\t", "\r")
BLANK_PAIRS = tuple({a + b for c in BLANKS for a, b in ((c, " "), (" ", c))})
#: other white space; texts that have any are encoded in one go
OTHER_BLANKS = "\x0b\x0c\x1c\x1d\x1e\x1f\x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000" + "".join(map(chr, range(0x2000, 0x200B)))
KNOWN_CHUNKS = 1 << 18
END = 2


class Encoder(dict):
    """Token ids of texts, as little-endian 32-bit bytes, by a byte-level BPE
    vocabulary (a ``tokenizers`` file whose ids follow the order of merges).

    A single blank always starts a word, so texts are encoded in chunks
    between blanks.  The encoder is a dict of the chunks met so far, which is
    emptied when it has grown to a fixed size.  Where a text holds one of the
    file's added tokens as written, it gets that token's id."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            file = json.load(f)
        vocabulary = file["model"]["vocab"]
        self.added = {t["content"]: t["id"] for t in file.get("added_tokens") or ()}
        self.between = re.compile("(%s)" % "|".join(map(re.escape, sorted(self.added, key=len, reverse=True))))
        # the file writes bytes as characters: printable ones as themselves,
        # the others in order from character 256 on
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        rest = [b for b in range(256) if b not in printable]
        byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}
        ranks = {}
        for token, rank in vocabulary.items():
            if all(c in byte_of for c in token) and not token.startswith("<|"):
                ranks[bytes(byte_of[c] for c in token)] = rank
        self.encoding = tiktoken.Encoding("vocabulary", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        self.largest = max([*ranks.values(), *self.added.values()])

    def _encode(self, text: str) -> bytes:
        return array("I", self.encoding.encode_ordinary(text)).tobytes()

    def __missing__(self, chunk: str) -> bytes:
        if len(self) >= KNOWN_CHUNKS:
            self.clear()
        ids = self._encode(" " + chunk)
        if len(chunk) < 64:
            self[chunk] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if any(map(text.__contains__, self.added)):
            parts = self.between.split(text)  # every second one is an added token
            return b"".join(array("I", [self.added[p]]).tobytes() if i % 2 else self._plain(p) for i, p in enumerate(parts))
        return self._plain(text)

    def _plain(self, text: str) -> bytes:
        odd = BLANK_PAIRS if text.isascii() and text.isprintable() else BLANK_PAIRS + tuple(OTHER_BLANKS)
        if text[:1] == " " or text[-1:] == " " or any(map(text.__contains__, odd)):
            return self._encode(text)
        first, *chunks = text.split(" ")
        return self._encode(first) + b"".join(map(self.__getitem__, chunks))


@lru_cache(maxsize=None)
def encoder(path: str) -> Encoder:
    """One encoder for each file and Python worker."""
    return Encoder(path)


def token_pieces(
    documents: DataFrame,
    vocabulary: str,
    length: int = 1024,
    id_column: str = "doc_id",
    text_column: str = "text",
    id_bytes: int = 4,
) -> DataFrame:
    """The token ids of every text and its end token, in pieces of at most
    ``length``: all but a document's first one are full.  Columns: the id,
    ``piece`` (from 0), ``start`` (ids before it), ``length`` and ``ids``
    (little-endian numbers of ``id_bytes`` bytes each: 4, or 2 for a vocabulary
    of at most 65,536 tokens)."""

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, largest = encoder(vocabulary).encode, encoder(vocabulary).largest
        if largest >= 1 << 8 * id_bytes:
            raise ValueError(f"token id {largest} does not fit into {id_bytes} bytes")
        end = array("I", [END]).tobytes()
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                row, piece, start, size, ids = [], [], [], [], []
                for i, text in enumerate(part.column(1)):
                    data = encode(text.as_py() or "") + end
                    total = len(data) // 4
                    if id_bytes != 4:
                        data = np.frombuffer(data, "<u4").astype(f"<u{id_bytes}").tobytes()
                    cut = [0, *range(total % length or length, total + 1, length)]
                    for k, (a, b) in enumerate(zip(cut, cut[1:])):
                        row.append(i)
                        piece.append(k)
                        start.append(a)
                        size.append(b - a)
                        ids.append(data[id_bytes * a : id_bytes * b])
                columns = [part.column(0).take(pa.array(row, pa.int64())), pa.array(piece, pa.int32()), pa.array(start, pa.int64())]
                columns += [pa.array(size, pa.int64()), pa.array(ids, pa.binary())]
                yield pa.record_batch(columns, [id_column, "piece", "start", "length", "ids"])

    kind = documents.schema[id_column].dataType.simpleString()
    schema = f"`{id_column}` {kind}, piece int, start long, length long, ids binary"
    return documents.select(id_column, text_column).mapInArrow(tokenize, schema)


class Slots(NamedTuple):
    """Places for ``count`` pieces of one length: ``each`` of them, one after
    the other from ``offset`` on, in every sequence from ``sequence`` on."""

    length: int
    first_rank: int
    count: int
    each: int
    sequence: int
    offset: int


def plan_slots(histogram: dict[int, int], size: int) -> list[Slots]:
    """Best-fit decreasing over counts.  Sequences with equal room are one
    entry of the open list, so the plan grows with the number of different
    lengths and not with that of documents."""
    plan, used = [], 0
    open_: list[tuple[int, int, int]] = []  # room, first sequence, sequences
    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        while left:
            at = bisect_left(open_, (length, -1, 0))
            if at < len(open_):
                room, first, many = open_.pop(at)
            else:
                room, first, many = size, used, -(-left // (size // length))
                used += many
            each = min(room // length, left)
            full = min(many, left // each)
            plan.append(Slots(length, rank, full * each, each, first, size - room))
            rank += full * each
            left -= full * each
            if room - each * length:
                insort(open_, (room - each * length, first, full))
            if many > full:
                insort(open_, (room, first + full, many - full))
    return plan


def pack(pieces: DataFrame, size: int = 1024) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: their places in as few
    sequences of ``size`` as best fit needs.  ``length`` is from 1 to ``size``."""
    spark = pieces.sparkSession
    ranked = numbered_within(pieces, "length", "_rank")
    histogram = {r["length"]: r["count"] for r in ranked.groupBy("length").count().collect()}
    plan = spark.createDataFrame(
        plan_slots(histogram, size), "length long, first_rank long, count long, each long, sequence long, at long"
    )
    # the plan has a few rows for each of at most ``size`` lengths
    ranked = ranked.join(
        F.broadcast(plan.withColumnRenamed("length", "_length")),
        (F.col("length") == F.col("_length")) & (F.col("_rank") >= F.col("first_rank")) & (F.col("_rank") < F.col("first_rank") + F.col("count")),
    )
    place = F.col("_rank") - F.col("first_rank")
    return ranked.select(
        *pieces.columns,
        (F.col("sequence") + F.floor(place / F.col("each"))).alias("sequence_id"),
        (F.col("at") + place % F.col("each") * F.col("length")).alias("offset"),
    )


def vocabulary_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces and their places in sequences of 1024 tokens,
    with a check sum of the ids."""
    pieces = token_pieces(read_table(spark, data_dir, "documents", "doc_id", "text"), vocabulary_path())
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
