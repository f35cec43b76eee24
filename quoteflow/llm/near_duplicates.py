"""Near-duplicate documents by a join of parity sketches.

A document is its set of word shingles.  Each shingle's hash is XORed into one
word of a sketch, so a shingle that only one of two documents has changes one
word at most, and two similar sets keep equal words.  Documents of a size band
meet on equal words.  A second sketch flips one bit for each shingle; its
Hamming distance never exceeds the symmetric difference, so pairs beyond the
allowed difference go before any set is read.  The rest is verified exactly.

Where very many unlike documents share a sketch word, as with a common line or
heavily edited copies of one text, they meet on their rarest shingles and on
size, and only where what follows those shingles leaves room for a link.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField

from quoteflow.llm.components import components
from quoteflow.llm.frames import kept, map_column, quoted

SHINGLE = 5
#: Similarity from which two documents link, in hundredths.
PERCENT = 75
#: Probability that a pair just at the threshold shares no sketch word.
MISSED = 1e-9
#: Shingles of a document in one sketch word, at least.
LEAST_IN_WORD = 2
#: Longs of the bit sketch.
LONGS = 16
#: Documents to verify up to which their ids are sent to every executor (16 MB).
BROADCAST_IDS = 1_000_000
#: Documents on one sketch word from which they meet on rare shingles instead.
CROWD = 500
#: Shingles, the most frequent ones, whose order every executor holds (16 MB).
ORDERED_SHINGLES = 1_000_000
#: Distinct words whose hashes a Python worker remembers, also while it works for later steps.
TABLE_ROWS = 200_000

MIX = [np.uint64(x) for x in (0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53, 0x9E3779B97F4A7C15)]
POWERS = [np.uint64(pow(int(MIX[2]), i, 1 << 64)) for i in range(SHINGLE)]


class WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        import xxhash

        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


@lru_cache(maxsize=1)
def word_hashes() -> WordHashes:
    return WordHashes()


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(33))) * MIX[0]
    x = (x ^ (x >> np.uint64(29))) * MIX[1]
    return x ^ (x >> np.uint64(32))


def shingles(text: str | None) -> np.ndarray:
    """Sorted hashes of the distinct shingles; a shorter text is one shingle."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return np.empty(0, "uint64")
    table = word_hashes()
    if len(table) > TABLE_ROWS:
        table.clear()
    h = np.fromiter(map(table.__getitem__, words), "uint64", len(words))
    n = max(len(h) - SHINGLE + 1, 1)
    found = np.full(n, min(len(h), SHINGLE), "uint64")
    for i in range(min(len(h), SHINGLE)):
        found += h[i : i + n] * POWERS[i]
    return np.unique(mixed(found))


@lru_cache(maxsize=64)
def layout(band: int) -> tuple[int, int]:
    """Words of a sketch for sets of 2**band to 2**(band+1) - 1, and how many of them to use.

    Each pair of the band's sizes that just links must share one of the used
    words but for MISSED.  More words than a sketch has come from further
    sketches with other hashes.
    """
    low, high = 1 << band, (2 << band) - 1
    pairs = [(a, b) for b in {low, low + 1, low + 2, (low + high) // 2, high} for a in (ceil(b * PERCENT / 100), b)]
    best = None
    for words in range(2, max(4, low // LEAST_IN_WORD) + 1, max(1, low // 64)):
        shared = 1.0
        for a, b in pairs:
            common = ceil(PERCENT * (a + b) / (100 + PERCENT))
            if common <= min(a, b):
                apart = a + b - 2 * common
                empty = 1 - 1 / words
                shared = min(shared, empty**apart * (1 - empty**common))
        if shared == 1:  # only equal sets link in this band
            return 1, 0
        if shared > 1e-3:
            used = ceil(log(MISSED) / log(1 - shared))
            best = min(best or (words, used), (words, used), key=lambda x: x[1])
    return best


def sketch_words(hashes: np.ndarray) -> np.ndarray:
    """The words of a set's sketches, made distinct by band, sketch and position."""
    n = len(hashes)
    if n < 3:  # smaller sets link to equal ones only
        return np.empty(0, "int64")
    band = n.bit_length() - 1
    # The larger set of a pair may lie in the next band.
    bands = [band, band + 1] if n * 100 // PERCENT >= 2 << band else [band]
    made = []
    for b in bands:
        words, used = layout(b)
        for sketch in range(ceil(used / words)):
            x = mixed(hashes + np.uint64(int(MIX[2]) * (sketch + 1) % (1 << 64)))
            at = (x >> np.uint64(32)) % np.uint64(words)
            if used < words:
                x, at = x[at < used], at[at < used]
            order = np.argsort(at, kind="stable")
            at, x = at[order], x[order]
            first = np.flatnonzero(np.diff(at, prepend=np.uint64(words + 1)))
            if len(first):
                place = at[first] + np.uint64((b << 40) + (sketch << 20))
                made.append(mixed(np.bitwise_xor.reduceat(x, first) ^ mixed(place + MIX[2])))
    return np.concatenate(made).view("int64") if made else np.empty(0, "int64")


def bit_sketch(hashes: np.ndarray) -> np.ndarray:
    flips = np.bincount((hashes % np.uint64(64 * LONGS)).astype("int64"), minlength=64 * LONGS) & 1
    return np.packbits(flips.astype("uint8"), bitorder="little").view("int64")


SKETCH = [
    StructField("n_shingles", LongType()),
    StructField("set_id", BinaryType()),
    StructField("words", ArrayType(LongType())),
    StructField("bits", ArrayType(LongType())),
]


def sketch(texts: list) -> list:
    rows = []
    for text in texts:
        h = shingles(text)
        name = hashlib.blake2b(h.tobytes(), digest_size=16).digest() if len(h) else None
        rows.append((len(h), name, sketch_words(h), bit_sketch(h)))
    n, names, words, bits = zip(*rows)
    return [list(n), list(names), pa.array(words, pa.list_(pa.int64())), pa.array(bits, pa.list_(pa.int64()))]


def close(a: str, b: str) -> Column:
    """Whether sizes and bit sketches leave room for a link between two documents."""
    sizes = F.col(f"{a}.n") + F.col(f"{b}.n")
    smaller, larger = F.least(f"{a}.n", f"{b}.n"), F.greatest(f"{a}.n", f"{b}.n")
    distance = sum(
        (F.bit_count(F.col(f"{a}.b{i}").bitwiseXOR(F.col(f"{b}.b{i}"))) for i in range(LONGS)),
        F.lit(0),
    )
    return (smaller * 100 >= larger * PERCENT) & (
        distance * (100 + PERCENT) <= sizes * (100 - PERCENT)
    )


def verified(pairs: DataFrame, docs: DataFrame, key: str, text: str) -> DataFrame:
    """The pairs (a, b) whose shingle sets are similar enough, compared whole."""
    pairs = kept(pairs.select("a", "b").distinct(), "pairs")
    ids = kept(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "pair_ids")
    needed = F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids
    texts = docs.select(quoted(key).alias("id"), quoted(text).alias("text")).join(needed, "id", "left_semi")
    # Rows may repeat an id: the set with the most shingles stands for it.
    sets = kept(
        map_column(
            texts,
            "text",
            [StructField("hashes", ArrayType(LongType()))],
            lambda: lambda values: [pa.array([shingles(t).view("int64") for t in values], pa.list_(pa.int64()))],
        ),
        "sets",
    )
    common = F.size(F.array_intersect("x.hashes", "y.hashes"))
    union = F.size("x.hashes") + F.size("y.hashes") - common
    return kept(
        pairs.join(sets.alias("x"), F.col("a") == F.col("x.id"))
        .join(sets.alias("y"), F.col("b") == F.col("y.id"))
        .where(common * 100 >= union * PERCENT)
        .select("a", "b"),
        "links",
    )


def frequent(texts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent shingles of the texts, sorted, and the power of two of each one's count."""
    each = map_column(
        texts.select("text"),
        "text",
        [StructField("hashes", ArrayType(LongType()))],
        lambda: lambda values: [pa.array([shingles(t).view("int64") for t in values], pa.list_(pa.int64()))],
    )
    counts = each.select(F.explode("hashes").alias("shingle")).groupBy("shingle").count().where("count > 1")
    counts = kept(counts.select("shingle", F.floor(F.log2("count")).cast("int").alias("power")), "shingle_counts")
    least, held = 64, 0
    for power, n in sorted(counts.groupBy("power").count().collect(), reverse=True):
        held += n
        if held > ORDERED_SHINGLES:
            break
        least = power
    chosen = counts.where(F.col("power") >= least).toPandas().sort_values("shingle")
    return chosen["shingle"].to_numpy("int64"), chosen["power"].to_numpy("int8")


def rarest(hashes: np.ndarray, common: np.ndarray, powers: np.ndarray) -> tuple[np.ndarray, int]:
    """Shingles, rare ones first, of which a linked set has one; and how many suffice for the smaller set.

    All sets order their shingles alike.  Sets of sizes a <= b that link share
    at least 2 * PERCENT / (100 + PERCENT) of a and PERCENT / 100 of b, so
    their first shared shingle comes before the last that many of each.
    """
    n = len(hashes)
    order = np.zeros(n, "int8")
    if len(common):
        at = np.minimum(np.searchsorted(common, hashes), len(common) - 1)
        order = np.where(common[at] == hashes, powers[at], 0)
    first = hashes[np.lexsort((hashes, order))]
    return first[: n - -(-PERCENT * n // 100) + 1], n - -(-2 * PERCENT * n // (100 + PERCENT)) + 1


@lru_cache(maxsize=10_000)
def smaller_sizes(n: int) -> list[int]:
    """Least sizes of the size classes in which a set of ``n`` finds linked sets that are no larger.

    A class holds the sizes that agree in their five leading bits; the last one is that of ``n``.
    """
    least = -(-PERCENT * n // 100)
    low = max(least.bit_length() - 5, 0)
    found = [least >> low << low]
    while (following := found[-1] + (1 << max(found[-1].bit_length() - 5, 0))) <= n:
        found.append(following)
    return found


def enough_left(n: str, at: str, other: str) -> Column:
    """Whether a set of ``n`` whose first shared shingle is at ``at`` can link to one of size ``other``."""
    return (F.col(n) - F.col(at)) * (100 + PERCENT) >= (F.col(n) + F.col(other)) * PERCENT


def of_several_roots(rows: DataFrame, *keys: str) -> DataFrame:
    """The rows whose group on ``keys`` spans more than one component."""
    split = rows.groupBy(*keys).agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low != high")
    return rows.join(split.select(*keys), list(keys), "left_semi")


def meeting_on_rare_shingles(crowd: DataFrame, docs: DataFrame) -> DataFrame:
    """Pairs (a, b) of the crowd's documents that may link and lie in different components.

    ``crowd`` has ``id`` and ``root``, ``docs`` ``id`` and ``text``.  No link is
    missed: see ``rarest``.  What very many documents share comes last in
    their order, so they do not meet on it unless they hold little else.
    Documents meet by the size of the smaller one as well: the closer their
    sizes, the earlier their first shared shingle must come.  Copies with too
    many edits of their own therefore do not meet the other copies.
    """
    texts = docs.join(crowd, "id", "left_semi")
    common, powers = frequent(texts)

    def keys(values: list) -> list:
        sets = [shingles(t).view("int64") for t in values]
        firsts = [rarest(h, common, powers) if len(h) else (h, 0) for h in sets]
        return [
            [len(h) for h in sets],
            [few for _, few in firsts],
            pa.array([smaller_sizes(len(h)) for h in sets], pa.list_(pa.int64())),
            pa.array([first for first, _ in firsts], pa.list_(pa.int64())),
        ]

    fields = [
        StructField("n", LongType()),
        StructField("few", LongType()),
        StructField("sizes", ArrayType(LongType())),
        StructField("first", ArrayType(LongType())),
    ]
    placed = kept(
        map_column(texts, "text", fields, lambda: keys)
        .join(crowd, "id")
        .select("id", "root", "n", "few", "sizes", F.posexplode("first").alias("at", "shingle")),
        "rare_shingles",
    )
    sized = kept(
        of_several_roots(placed, "shingle")
        .select("id", "root", "n", "few", "at", "shingle", F.array_max("sizes").alias("own"), F.explode("sizes").alias("size"))
        .where(enough_left("n", "at", "size")),
        "sized_shingles",
    )
    groups = of_several_roots(sized, "shingle", "size")
    smaller, larger = groups.where("size = own AND at < few").alias("x"), groups.alias("y")
    return (
        smaller.join(
            larger,
            (F.col("x.shingle") == F.col("y.shingle"))
            & (F.col("x.size") == F.col("y.size"))
            & F.expr("x.root != y.root AND (x.n < y.n OR x.n = y.n AND x.id < y.id)")
            & (F.col("x.n") * 100 >= F.col("y.n") * PERCENT)
            & enough_left("x.n", "x.at", "y.n")
            & enough_left("y.n", "y.at", "x.n"),
        )
        .select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b"))
        .distinct()
    )


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row.

    Words are runs of other characters than space, tab and line ends, A-Z in
    lower case.  Two documents link when their sets of five-word shingles have
    a Jaccard similarity of at least 0.75; a shorter text is one shingle.  The
    component is the smallest id that links reach.  Equal texts share a
    component at once, without pairs between them.  A document without words
    is its own component.  Rows that repeat an id come back as often.
    """
    slim = docs.select(quoted(key).cast("long").alias("id"), quoted(text).alias("text"))
    made = kept(map_column(slim, "text", SKETCH, lambda: sketch), "sketches")

    # Documents with equal sets are one class, named by its smallest id.
    classes = kept(
        made.where("set_id IS NOT NULL").groupBy("set_id").agg(F.min("id").alias("class")), "classes"
    )
    heads = made.join(
        classes.where("class IS NOT NULL"), (made.set_id == classes.set_id) & (made.id == classes["class"]), "left_semi"
    )
    words = heads.select("id", F.explode("words").alias("word"))
    shared = words.groupBy("word").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first != last")
    meeting = kept(words.join(shared.select("word"), "word"), "meeting").where("id IS NOT NULL")
    bits = kept(
        heads.select(
            "id", F.col("n_shingles").alias("n"), *[F.get("bits", F.lit(i)).alias(f"b{i}") for i in range(LONGS)]
        ).join(meeting.select("id").distinct(), "id", "left_semi"),
        "bits",
    )

    # First every document against one on each of its words: that which shares most words with others,
    # since among edited copies the least edited one links to most.
    sharing = meeting.groupBy("id").agg(F.count("*").alias("n"))
    leaders = (
        meeting.join(sharing, "id")
        .groupBy("word")
        .agg(F.max(F.struct("n", (-F.col("id")).alias("id"))).alias("most"))
        .select("word", (-F.col("most.id")).alias("leader"))
    )
    led = (
        meeting.join(leaders, "word").where("id != leader").select("leader", F.col("id").alias("follower")).distinct()
        .join(bits.alias("x"), F.col("leader") == F.col("x.id"))
        .join(bits.alias("y"), F.col("follower") == F.col("y.id"))
        .where(close("x", "y"))
        .select(F.col("x.id").alias("a"), F.col("y.id").alias("b"))
    )
    links = verified(led, slim, "id", "text")
    roots = components(links)

    # Then those that still meet on a word but lie in different components.
    placed = meeting.select("word", "id").join(roots, "id", "left").withColumn("root", F.coalesce("root", "id"))
    split = (
        placed.groupBy("word")
        .agg(F.min("root").alias("low"), F.max("root").alias("high"), F.count("*").alias("members"))
        .where("low != high")
    )
    open_words = kept(placed.join(split.select("word", "members"), "word"), "open_words")
    few = open_words.where(F.col("members") <= CROWD).join(bits, "id")
    apart = (
        few.alias("x")
        .join(few.alias("y"), (F.col("x.word") == F.col("y.word")) & (F.col("x.id") < F.col("y.id"))
              & (F.col("x.root") != F.col("y.root")) & close("x", "y"))
        .select(F.col("x.id").alias("a"), F.col("y.id").alias("b"))
    )
    crowd = kept(open_words.where(F.col("members") > CROWD).select("id", "root").distinct(), "crowd")
    if not crowd.isEmpty():
        apart = apart.unionByName(
            meeting_on_rare_shingles(crowd, slim)
            .join(bits.alias("x"), F.col("a") == F.col("x.id"))
            .join(bits.alias("y"), F.col("b") == F.col("y.id"))
            .where(close("x", "y"))
            .select("a", "b")
        )
    roots = components(links.unionByName(verified(apart, slim, "id", "text")))

    named = classes.join(roots, F.col("class") == F.col("id"), "left").select(
        "set_id", F.coalesce("root", "class").alias("component_id")
    )
    return made.select("id", "n_shingles", "set_id").join(named, "set_id", "left").select(
        F.col("id").alias(key), "n_shingles", F.coalesce("component_id", "id").alias("component_id")
    )
