"""Corpus jobs over a folder of tables: each takes (spark, folder), returns rows.

They apply the operators of this package with production settings to whole
tables (``documents``, ``labels``, ``pages``, ``embeddings``) and reduce texts
and ids to digests where a reader only needs to compare them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.llm import (
    hosts,
    html_text,
    near_duplicates,
    neighbours,
    packing,
    phrases,
    pieces,
    quality,
    repeats,
    sharding,
    top_k,
    toxicity,
)
from quoteflow.llm.frames import kept, read, training_rows

#: Scores from which a document counts as good, and as toxic.
GOOD, TOXIC = 0.5, 0.3

#: Which hosts and paths are allowed and blocked before links are asked.
URL_RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]
SHARDS = 24


def fold_is(folds: int, fold: int) -> Column:
    """Whether a document belongs to a fold, by its id alone."""
    number = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    return F.coalesce(F.pmod(number, F.lit(folds)) == fold, F.lit(False))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return html_text.extract(read(spark, folder, "pages").select("page_id", "url", "html"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned without the held-out third."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    held_out = fold_is(3, 1)
    known = training_rows(docs, read(spark, folder, "labels"), ~held_out, "quality", quality.TRAINING_DOCS)
    return quality.score(docs, quality.learn(known)).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted")
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed, by rule or by the links of its host."""
    pages = read(spark, folder, "pages").select("page_id", "url", "html")
    return hosts.judge(pages, URL_RULES).drop("url")


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that near-duplicate links connect."""
    return near_duplicates.near_duplicates(read(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned without the held-out quarter."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    held_out = fold_is(4, 2)
    known = training_rows(docs, read(spark, folder, "labels"), ~held_out, "toxic", toxicity.TRAINING_DOCS)
    return toxicity.score(docs, toxicity.learn(known)).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted")
    )


def piece_digests(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of every document and what they decode to, as digests."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    return pieces.encode(docs).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"),
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in training sequences of 2048 tokens."""
    return packing.pack(read(spark, folder, "documents").select("doc_id", "text"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Documents in shards that keep source, language and length together."""
    text = F.encode("text", "UTF-8")
    docs = read(spark, folder, "documents").select(
        "doc_id",
        "source",
        "lang",
        "n_chars",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit(b""))).alias("text_crc32"),
    )
    # The texts are read once, for their sizes and digests.
    docs = kept(docs, "sizes")
    placed = sharding.shard(docs, ["source", "lang", "n_chars"], SHARDS, ties=["doc_id", "text_crc32", "size"])
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors found for every hundredth one."""
    return neighbours.search(read(spark, folder, "embeddings"), F.col("id") % 100 == 0)


def highest_products(spark: SparkSession, folder: str) -> DataFrame:
    """The ten highest inner products of every hundredth vector."""
    return top_k.search(read(spark, folder, "embeddings"), F.col("id") % 100 == 0)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of every document without passages that occur elsewhere."""
    return repeats.remove_repeats(read(spark, folder, "documents"))


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest phrases of each language."""
    return phrases.collocations(read(spark, folder, "documents"))
