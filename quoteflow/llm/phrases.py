"""Collocations: phrases whose words occur together more often than apart.

Every word position starts a suffix.  Suffixes are routed by their leading words
to buckets of bounded size, where pointers to them are sorted word by word to
the longest phrase; the sizes of equal partitions are the counts of phrases,
and partitions that are too small are abandoned before the next word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quoteflow.llm.frames import kept, quoted
from quoteflow.llm.multikey import split
from quoteflow.session import ship_package

#: Occurrences that a phrase needs.
LEAST = 10
#: Phrases reported for each language.
BEST = 2000
#: A phrase goes if a longer one accounts for this percentage of it.
COVERED = 50
#: Words read before their suffixes are counted and sent off.
BATCH_WORDS = 1_000_000
#: Suffixes of one bucket, about.
BUCKET_SUFFIXES = 1_000_000
#: A word with at least one in so many of all words is common.
COMMON = 1000
#: Parts in which a language's phrases are ranked before they are ranked together.
PARTS = 64
#: Words that are held as text, not only as hashes, until they are counted.
SPELLED_WORDS = 250_000
#: Distinct words of all languages whose hashes a Python worker remembers.
TABLE_ROWS = 200_000

BREAK = b"\xff"  # never part of UTF-8 text
LOWER = bytes(c + 32 if 65 <= c <= 90 else 32 if c == 9 else 255 if c in b".,;:!?\n\x0b\x0c\r" else c for c in range(256))


class Words(dict):
    """Hashes of words by language; a break has hash 0."""

    def __init__(self, lang: str, seed: int) -> None:
        import xxhash

        self.prefix, self.seed, self.hashed = lang.encode("utf-8") + b"\0", seed, xxhash.xxh64_intdigest
        self[BREAK] = 0

    def __missing__(self, word: bytes) -> int:
        value = self[word] = self.hashed(self.prefix + word, self.seed) or 1
        return value


def tokens(text: bytes) -> list[bytes]:
    """Lower-case words, with breaks where phrases end."""
    return text.translate(LOWER).replace(BREAK, b" \xff ").split()


def hashed_texts(
    batches: Iterator[pa.RecordBatch], seed: int, spelled: bool
) -> Iterator[tuple[list, np.ndarray, list]]:
    """Hashes of words, with the words themselves if ``spelled``, for many texts at a time, separated by breaks."""
    most = SPELLED_WORDS if spelled else BATCH_WORDS
    tables: dict[str, Words] = {}
    words, hashes, langs, size = [], [], [], 0
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            found = tokens(text.as_py() or b"")
            found.append(BREAK)
            if sum(map(len, tables.values())) > TABLE_ROWS:
                tables.clear()
            table = tables.get(lang)
            if table is None:
                table = tables[lang] = Words(lang, seed)
            if spelled:
                words += found
            hashes.append(np.fromiter(map(table.__getitem__, found), "u8", len(found)))
            langs.append((lang, len(found)))
            size += len(found)
            if size >= most:
                yield words, np.concatenate(hashes), langs
                words, hashes, langs, size = [], [], [], 0
    if size:
        yield words, np.concatenate(hashes), langs


def count_words(docs: DataFrame, seed: int) -> DataFrame:
    """``lang``, ``hash``, ``word`` and its count ``f``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, hashes, langs in hashed_texts(batches, seed, True):
            found, at, counts = np.unique(hashes, return_index=True, return_counts=True)
            ends = np.cumsum([n for _, n in langs])
            spoken = np.searchsorted(ends, at, side="right")
            rows = slice(1, None) if found[0] == 0 else slice(None)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([langs[i][0] for i in spoken[rows]], pa.string()),
                    pa.array(found[rows].view("i8")),
                    pa.array([words[i].decode("utf-8", "replace") for i in at[rows]], pa.string()),
                    pa.array(counts[rows]),
                ],
                ["lang", "hash", "word", "f"],
            )

    counted = docs.mapInArrow(run, "lang string, hash long, word string, f long")
    return counted.groupBy("lang", "hash", "word").agg(F.sum("f").alias("f"))


def small(values: np.ndarray) -> bytes:
    """The values in as few bytes each as the largest one needs."""
    return values.astype(np.min_scalar_type(int(values.max(initial=0)))).tobytes()


def large(data: bytes, n: int) -> np.ndarray:
    return np.frombuffer(data, f"u{len(data) // n}").astype("i8")


def by_word(words: list[np.ndarray]) -> list:
    return [column.__getitem__ for column in words]


SUFFIXES = "bucket long, n int, words binary, places binary, counts binary"


def suffixes(docs: DataFrame, seed: int, buckets: int, common: np.ndarray) -> DataFrame:
    """Distinct suffixes of three words with their counts, packed by bucket.

    The first two words choose the bucket.  Where both are common, the third
    helps to choose, so that no pair of words can fill a bucket alone.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, h, _ in hashed_texts(batches, seed, False):
            ends = np.zeros(2, "u8")
            first, second, third = h, np.append(h[1:], ends[:1]), np.append(h[2:], ends)[: len(h)]
            pair = np.flatnonzero((first != 0) & (second != 0))
            first, second, third = first[pair], second[pair], third[pair]
            if not len(pair):
                continue
            *_, (pointers, partitions, sizes) = split(
                np.arange(len(pair)), np.zeros(len(pair), "i8"), by_word([first, second, third]), 1
            )
            one = pointers[np.flatnonzero(np.diff(partitions, prepend=-1))]
            first, second, third = first[one], second[one], third[one]
            both = np.isin(first, common) & np.isin(second, common)
            route = first * np.uint64(0x9E3779B97F4A7C15) + second + np.where(both, third, np.uint64(0))
            route = (route ^ (route >> np.uint64(32))) * np.uint64(0xFF51AFD7ED558CCD) >> np.uint64(20)
            bucket = (route % np.uint64(buckets)).astype("i8")
            order = np.argsort(bucket, kind="stable")
            cuts = np.flatnonzero(np.diff(bucket[order], prepend=-1))
            rows = []
            for part in np.split(order, cuts[1:]):
                words, places = np.unique(np.concatenate([first[part], second[part], third[part]]), return_inverse=True)
                rows.append((bucket[part[0]], len(part), words.tobytes(), small(places), small(sizes[part])))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64(), pa.int32(), *[pa.binary()] * 3])],
                ["bucket", "n", "words", "places", "counts"],
            )

    return docs.mapInArrow(run, SUFFIXES)


def count_phrases(packed: DataFrame, common: np.ndarray, least: int) -> DataFrame:
    """Counts ``a`` of phrases ``w1 w2`` (``w3`` is 0) and ``w1 w2 w3``, at least ``least``."""

    def count(table: pa.Table) -> pa.Table:
        words, counts = [], []
        for _, n, vocabulary, places, sizes in zip(*(c.to_pylist() for c in table.columns)):
            words.append(np.frombuffer(vocabulary, "u8")[large(places, 3 * n)].reshape(3, n))
            counts.append(large(sizes, n))
        first, second, third = np.concatenate(words, axis=1)
        counts = np.concatenate(counts)
        both = np.isin(first, common) & np.isin(second, common)
        made = []
        # Suffixes of a common pair lie in several buckets: all its parts are kept until they are summed.
        for chosen, enough in ((np.flatnonzero(~both), (least, least, least)), (np.flatnonzero(both), (1, 1, least))):
            pointers, partitions = chosen, np.zeros(len(chosen), "i8")
            for depth, (key, few) in enumerate(zip(by_word([first, second, third]), enough)):
                for pointers, partitions, sizes in split(pointers, partitions, [key], few, counts):
                    one = pointers[np.flatnonzero(np.diff(partitions, prepend=-1))]
                    w3 = third[one] if depth == 2 else np.zeros(len(one), "u8")
                    real = np.full(len(one), depth == 1) | (w3 != 0)
                    made.append([x[real] for x in (first[one], second[one], w3, sizes)])
        columns = [np.concatenate(c).astype("u8").view("i8") for c in zip(*made)]
        return pa.table(columns, ["w1", "w2", "w3", "a"])

    counted = packed.groupBy("bucket").applyInArrow(count, "w1 long, w2 long, w3 long, a long")
    return counted.groupBy("w1", "w2", "w3").agg(F.sum("a").alias("a")).where(F.col("a") >= least)


def score(left: str, right: str) -> Column:
    """floor(1000000 * a * a / (l * r)), exact: counts up to a trillion stay within 38 digits."""
    a, l, r = (F.col(c).cast("decimal(19,0)") for c in ("a", left, right))
    wide = F.lit(1_000_000).cast("decimal(7,0)")
    return F.call_function("div", *[x.cast("decimal(38,0)") for x in (a * a * wide, l * r)])


def collocations(
    docs: DataFrame, least: int = LEAST, best: int = BEST, lang: str = "lang", text: str = "text"
) -> DataFrame:
    """The ``best`` phrases of two or three words of each language.

    Words are what spaces and tabs separate, A-Z in lower case; phrases do not
    cross ``.,;:!?`` or line ends.  A phrase with count ``a`` is cut into two
    parts with counts ``l`` and ``r`` where ``score``, a*a/(l*r) in millionths, is
    lowest.  Phrases that a longer one mostly accounts for are left out.
    ``n`` counts the language's words.  A null language is ``und``, a null text
    empty; an empty table gives no rows.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.coalesce(quoted(lang), F.lit("und")).alias("lang"), quoted(text).cast("binary").alias("text"))
    seed = 0
    while True:
        words = kept(count_words(texts, seed), "words")
        # Two words with one hash would be counted as one: then all are hashed anew.
        if words.groupBy("hash").count().where("count > 1").isEmpty():
            break
        seed += 1
    spoken = words.groupBy("lang").agg(F.sum("f").alias("n"))
    total = words.agg(F.coalesce(F.sum("f"), F.lit(0))).first()[0]
    # At most COMMON words can be that common.
    common = np.array(
        [r["hash"] for r in words.where(F.col("f") * COMMON >= total).select("hash").collect()], "i8"
    ).view("u8")
    packed = suffixes(texts, seed, total // BUCKET_SUFFIXES + 1, common)
    counts = kept(count_phrases(packed, common, least), "phrases")

    known = words.where(F.col("f") >= least).select("lang", "hash", "word", "f")
    two, three = counts.where("w3 = 0"), counts.where("w3 != 0")

    def named(frame: DataFrame, hash_column: str, i: int) -> DataFrame:
        name = known.select(
            F.col("hash").alias(hash_column), F.col("word").alias(f"t{i}"), F.col("f").alias(f"f{i}"), F.col("lang").alias(f"lang{i}")
        )
        return frame.join(name, hash_column)

    pairs = two.select("w1", "w2", "a")
    longer = F.max("a").alias("longest")
    inside = three.select(F.explode(F.array(F.struct("w1", "w2"), F.struct(F.col("w2").alias("w1"), F.col("w3").alias("w2")))).alias("p"), "a")
    covering = inside.groupBy("p.w1", "p.w2").agg(longer)
    open_pairs = pairs.join(covering, ["w1", "w2"], "left").where(
        F.coalesce(F.col("longest") * 100 < F.col("a") * COVERED, F.lit(True))
    )
    short = named(named(open_pairs, "w1", 1), "w2", 2).select(
        F.col("lang1").alias("lang"), F.concat_ws(" ", "t1", "t2").alias("phrase"), "a",
        F.struct(score("f1", "f2").alias("score"), F.lit(1).alias("k"), F.col("f1").alias("l"), F.col("f2").alias("r")).alias("cut"),
    )
    halves = three.join(pairs.select("w1", "w2", F.col("a").alias("f12")), ["w1", "w2"]).join(
        pairs.select(F.col("w1").alias("w2"), F.col("w2").alias("w3"), F.col("a").alias("f23")), ["w2", "w3"]
    )
    cuts = [
        F.struct(score(l, r).alias("score"), F.lit(k).alias("k"), F.col(l).alias("l"), F.col(r).alias("r"))
        for k, l, r in ((1, "f1", "f23"), (2, "f12", "f3"))
    ]
    long = named(named(named(halves, "w1", 1), "w2", 2), "w3", 3).select(
        F.col("lang1").alias("lang"), F.concat_ws(" ", "t1", "t2", "t3").alias("phrase"), "a", F.least(*cuts).alias("cut")
    )
    order = [F.desc("cut.score"), F.desc("a"), "phrase"]
    part = F.pmod(F.xxhash64("phrase"), F.lit(PARTS))
    return (
        short.unionByName(long)
        .withColumn("rank", F.row_number().over(Window.partitionBy("lang", part).orderBy(*order)))
        .where(F.col("rank") <= best)
        .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)))
        .where(F.col("rank") <= best)
        .join(spoken, "lang")
        .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    )
