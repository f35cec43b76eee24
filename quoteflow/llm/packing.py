"""Best-fit packing of tokenised documents, planned on the histogram of lengths.

Documents become pieces of at most ``size`` tokens.  The plan packs counts of
equal lengths, not pieces, so its work and memory depend on ``size`` alone.
Each piece then takes the planned slot that its rank among the pieces of its
length points to.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from bisect import bisect_left, insort
from collections.abc import Callable
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType
from pyspark.sql.window import Window

from quoteflow.llm.frames import kept, map_column, without

#: Split of the byte-level vocabulary: contractions, letters, digits, signs, spaces.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: White space in one run from which a text goes to the slower tokenizers library: the other one fails at some length.
LONG_SPACE = 100_000
#: Pieces of one length that are ranked in one group.
BLOCK_ROWS = 500_000

PIECES = StructField(
    "pieces",
    ArrayType(
        StructType(
            [
                StructField("piece", IntegerType()),
                StructField("start", LongType()),
                StructField("length", LongType()),
                StructField("ids_crc32", LongType()),
            ]
        )
    ),
)
PLACED = ["piece", "start", "length", "ids_crc32", "sequence_id", "offset"]


@lru_cache(maxsize=2)
def slow_encoder(tokenizer_file: str):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(tokenizer_file)


@lru_cache(maxsize=2)
def byte_encoder(tokenizer_file: str) -> Callable[[str], list[int]]:
    """The byte-level BPE of a tokenizer file; its added tokens have ids of their own wherever they stand."""
    import tiktoken

    with open(tokenizer_file, encoding="utf-8") as f:
        spec = json.load(f)
    added = {t["content"]: t["id"] for t in spec["added_tokens"]}
    if any(t[rule] for t in spec["added_tokens"] for rule in ("single_word", "lstrip", "rstrip")):
        raise ValueError(f"{tokenizer_file}: added tokens that depend on the text around them are not supported")
    # Printable bytes stand for themselves, the rest for code points from 256 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}
    ranks = {
        bytes(byte_of[c] for c in token): rank
        for token, rank in spec["model"]["vocab"].items()
        if token not in added
    }
    short_spaced = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    def ordinary(text: str) -> list[int]:
        if len(text) >= LONG_SPACE and max(map(len, re.findall(r"\s+", text)), default=0) >= LONG_SPACE:
            return slow_encoder(tokenizer_file).encode(text, add_special_tokens=False).ids
        return short_spaced(text)

    if not added:
        return ordinary
    # Of tokens that start at the same place the longest counts.
    around = re.compile("(" + "|".join(map(re.escape, sorted(added, key=len, reverse=True))) + ")")

    def encode(text: str) -> list[int]:
        first, *rest = around.split(text)
        ids = ordinary(first)
        for token, plain in zip(rest[::2], rest[1::2]):
            ids.append(added[token])
            ids += ordinary(plain)
        return ids

    return encode


def cut(ids: np.ndarray, size: int) -> list[tuple[int, int, int, int]]:
    """(piece, start, length, crc32) of one document; only the first piece may be short."""
    ends = range((len(ids) - 1) % size + 1, len(ids) + 1, size)
    rows = []
    start = 0
    for piece, end in enumerate(ends):
        rows.append((piece, start, end - start, zlib.crc32(ids[start:end].tobytes())))
        start = end
    return rows


def tokenised(
    docs: DataFrame, size: int, tokenizer_file: str | None = None, end_id: int = 0, text: str = "text"
) -> DataFrame:
    """Replace the text column by ``pieces``: the cuts of its ids and ``end_id``."""
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

    def setup():
        encode = byte_encoder(path)

        def compute(texts):
            made = []
            for t in texts:
                ids = encode(t or "")
                ids.append(end_id)
                made.append(cut(np.array(ids, dtype="<u4"), size))
            return [[[dict(zip(names, p)) for p in pieces] for pieces in made]]

        return compute

    names = [f.name for f in PIECES.dataType.elementType]
    return map_column(docs, text, [PIECES], setup)


def plan(counts: dict[int, int], size: int) -> list[tuple[int, int, int, int, int]]:
    """Best-fit decreasing over a histogram of lengths.

    Returns slots (length, first rank, last rank + 1, first sequence, offset):
    the pieces of that length with ranks in the range go to consecutive
    sequences, at that offset.
    """
    slots = []
    free: dict[int, list[tuple[int, int]]] = {}  # space left -> runs (first sequence, count)
    spaces: list[int] = []

    def add(space: int, run: tuple[int, int]) -> None:
        if space:
            if space not in free:
                insort(spaces, space)
                free[space] = []
            free[space].append(run)

    sequences = 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(spaces, length)
            if at == len(spaces):
                opened = -(-left // (size // length))
                add(size, (sequences, opened))
                sequences += opened
                at = len(spaces) - 1
            space = spaces[at]
            first, count = free[space].pop()
            if not free[space]:
                del free[space], spaces[at]
            taken = min(count, left)
            if taken < count:
                add(space, (first + taken, count - taken))
            slots.append((length, rank, rank + taken, first, size - space))
            add(space - length, (first, taken))
            rank, left = rank + taken, left - taken
    return slots


def pack(
    docs: DataFrame, size: int = 2048, tokenizer_file: str | None = None, text: str = "text"
) -> DataFrame:
    """One row for each piece, with its ``sequence_id`` and ``offset`` there.

    A document is its ids followed by id 0; a null text counts as empty.  A
    longer one than ``size`` is cut so that all but its first piece are full.
    Sequences are gapless from offset 0.  Repeated rows are packed each on its
    own.  Other columns pass through, columns named as the added ones are
    replaced.
    """
    spark = docs.sparkSession
    cuts = tokenised(without(docs, PLACED), size, tokenizer_file, text=text)
    others = [c for c in cuts.columns if c != "pieces"]
    pieces = kept(cuts.select(*others, F.inline("pieces")), "pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    slots = spark.createDataFrame(
        plan(counts, size) or [(0, 0, 0, 0, 0)],
        "length long, first_rank long, end_rank long, first_sequence long, offset long",
    )
    # At most a few slots for each of `size` lengths, however many documents there are.
    return (
        ranked(pieces, others, max(counts.values(), default=0))
        .join(F.broadcast(slots), "length")
        .where("rank >= first_rank AND rank < end_rank")
        .withColumn("sequence_id", F.col("first_sequence") + F.col("rank") - F.col("first_rank"))
        .select(*others, *PLACED)
    )


def ranked(pieces: DataFrame, others: list[str], most: int) -> DataFrame:
    """Number the pieces of each length from 0, in blocks so that no length is one task's."""
    order = [*others, "piece", "ids_crc32"]
    blocks = most // BLOCK_ROWS + 1
    dealt = pieces.withColumn("block", F.pmod(F.xxhash64(*order), F.lit(blocks)))
    if blocks == 1:
        before = None
    else:
        earlier = Window.partitionBy("length").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
        before = (
            dealt.groupBy("length", "block")
            .count()
            .select("length", "block", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
        )
    within = F.row_number().over(Window.partitionBy("length", "block").orderBy(*order)) - 1
    numbered = dealt.withColumn("rank", within.cast("long"))
    if before is None:
        return numbered
    return numbered.join(before, ["length", "block"]).withColumn("rank", F.col("rank") + F.col("before"))
