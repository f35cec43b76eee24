"""From raw documents to packed training sequences.

Each stage reads what the one before it kept: toxic documents go, then poor
ones, then all but one of each group of near duplicates; what remains is packed
into sequences.  Stages are written to the shared checkpoint folder, so a lost
executor never costs more than the stage it was working on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.llm import packing, quality, toxicity
from quoteflow.llm.frames import kept, read, training_rows
from quoteflow.llm.jobs import GOOD, TOXIC
from quoteflow.llm.near_duplicates import near_duplicates


def _filtered(docs: DataFrame, score, keep) -> DataFrame:
    """The rows of ``docs`` whose score passes, with their own columns."""
    # Packed into one column, the document's own columns cannot clash with the score's.
    packed = docs.select(F.struct("*").alias("document"), F.col("text").alias("scored_text"))
    return score(packed).where(keep(F.col("score"))).select("document.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity lexicon does not reject."""
    labels = read(spark, folder, "labels")
    known = training_rows(docs, labels, F.lit(True), "toxic", toxicity.TRAINING_DOCS)
    lexicon = toxicity.learn(known)
    return _filtered(docs, lambda d: toxicity.score(d, lexicon, "scored_text"), lambda s: s < TOXIC)


def drop_poor(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality network accepts."""
    labels = read(spark, folder, "labels")
    known = training_rows(docs, labels, F.lit(True), "quality", quality.TRAINING_DOCS)
    network = quality.learn(known)
    return _filtered(docs, lambda d: quality.score(d, network, "scored_text"), lambda s: s >= GOOD)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id.

    Rows that repeat both id and text count once; rows without an id stay.
    """
    groups = near_duplicates(docs)
    others = groups.where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of every document's pieces in sequences of 2048 tokens."""
    return packing.pack(docs.select("doc_id", "text"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("near_duplicates", drop_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the stages to the documents of ``folder``."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = kept(stage(spark, docs, folder), name)
    return docs
