"""SentencePiece encoding and decoding through a table of distinct chunks.

In a model whose pieces never cross from a word into the next whitespace mark,
a text's segmentation is the concatenation of the segmentations of its marked
words.  Each task segments a distinct marked word once, keeps its ids in a
table, and joins the ids back in the order of the text.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, LongType, StringType, StructField

from quoteflow.llm.frames import map_column

#: Distinct chunks that a Python worker remembers before it starts afresh.
TABLE_ROWS = 600_000
MARK = "▁"

FIELDS = [
    StructField("n_tokens", LongType()),
    StructField("ids", BinaryType()),
    StructField("decoded", StringType()),
]


class ChunkTable(dict):
    """Ids (as little-endian unsigned 32-bit integers) of marked words.

    A key is a marked word without its first mark: the word itself, with more
    spaces in front where the text has several.  ``respelt`` holds the few keys
    that do not decode to themselves.
    """

    def __init__(self, model_file: str) -> None:
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        pieces = map(self.model.id_to_piece, range(self.model.get_piece_size()))
        if any(re.search(f"[^{MARK}]{MARK}", p) for p in pieces):
            raise ValueError("pieces of this model cross whitespace marks")
        self.bos, self.eos = (
            array("I", [i]).tobytes() for i in (self.model.bos_id(), self.model.eos_id())
        )
        self.respelt: dict[str, str] = {}

    def learn(self, new: set[str]) -> None:
        """Segment each of the chunks, once."""
        if len(self) > TABLE_ROWS:
            new |= self.used
            self.clear()
            self.respelt.clear()
        words = list(new)
        found = self.model.encode(words, num_threads=1)
        if "" in new:  # a mark alone
            found[words.index("")] = [self.model.piece_to_id(MARK)]
        self.update((w, array("I", ids).tobytes()) for w, ids in zip(words, found))
        decoded = self.model.decode(found, num_threads=1)
        self.respelt.update((w, d) for w, d in zip(words, decoded) if w != d)

    def encode(self, texts: list[str]) -> list[tuple[int, bytes, str]]:
        """Number of ids, ids, and decoded text of each text."""
        split = [chunks(t) for t in texts]
        self.used = set().union(*split)
        if new := self.used - self.keys():
            self.learn(new)
        respelt = self.respelt if not self.used.isdisjoint(self.respelt) else None
        rows = []
        for words in split:
            ids = b"".join([self.bos, *map(self.__getitem__, words), self.eos])
            if respelt:
                words = [respelt.get(w, w) for w in words]
            rows.append((len(ids) // 4, ids, " ".join(words)))
        return rows


def chunks(text: str) -> list[str]:
    """The marked words of ``text``, each without its first mark."""
    if not text:
        return []
    text = text.replace(MARK, " ")
    if "  " not in text and text[0] != " " and text[-1] != " ":
        return text.split(" ")
    return [c[1:] for c in re.findall(" +[^ ]*", " " + text)]


@lru_cache(maxsize=2)
def chunk_table(model_file: str) -> ChunkTable:
    return ChunkTable(model_file)


def encode(docs: DataFrame, model_file: str | None = None, text: str = "text") -> DataFrame:
    """Replace the text column by its ids and by what the ids decode to.

    Adds ``n_tokens``, ``ids`` (begin id, pieces, end id as little-endian
    unsigned 32-bit integers) and ``decoded``.  A null text counts as empty:
    two ids, decoded to an empty string.  Other columns pass through; columns
    named as the added ones are replaced.  The model file must exist on every
    node.
    """
    path = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

    def setup():
        table = chunk_table(path)
        return lambda texts: list(zip(*table.encode([t or "" for t in texts])))

    return map_column(docs, text, FIELDS, setup)
