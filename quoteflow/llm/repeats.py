"""Removal of long passages that occur more than once, by sorting suffixes.

Two equal strings of SPAN bytes contain the same LEAD bytes at the same place:
those with the smallest hash.  So only suffixes that start with such a lead are looked at,
about one in eighty, and of them only those whose lead occurs again.  They are
dealt to buckets by ranges of their leads with sampled bounds; each bucket
sorts the strings around its leads and finds the equal ones.  A lead never
straddles a bound.  One that is too frequent for a bucket is compared string by
string across buckets instead.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteflow.llm.frames import kept, quoted
from quoteflow.llm.multikey import split
from quoteflow.session import ship_package

#: Bytes of a string that must not occur twice, and of a lead.
SPAN, LEAD = 200, 40
#: Places in a string where a lead can start.
PLACES = SPAN - LEAD + 1
#: String starts of a text that are hashed at a time.
SLAB = 1 << 20
#: Leads with more occurrences are compared across buckets.
FREQUENT = 20_000
#: Suffixes that a bucket sorts at a time, besides those of the last lead.
SORTED_ROWS = 10_000

BASE = 0x9E3779B97F4A7C15
MIX = np.uint64(0xFF51AFD7ED558CCD)
PLACE_BITS = np.uint64((1 << 21) - 1)


@lru_cache(maxsize=1)
def powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of BASE and of its inverse, for texts of a slab."""
    made = []
    for base in (BASE, pow(BASE, -1, 1 << 64)):
        p = np.full(SLAB + SPAN, base, "u8")
        p[0] = 1
        made.append(np.multiply.accumulate(p))
    return made[0], made[1]


def lead_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the LEAD bytes from each place on."""
    up, down = powers()
    sums = np.zeros(len(data) + 1, "u8")
    np.cumsum((data.astype("u8") + np.uint64(1)) * up[: len(data)], out=sums[1:])
    h = (sums[LEAD:] - sums[:-LEAD]) * down[: len(data) - LEAD + 1]
    h = (h ^ (h >> np.uint64(32))) * MIX
    return h ^ (h >> np.uint64(29))


def lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest value of each ``width`` neighbours."""
    n = len(values)
    padded = np.full(-(-n // width) * width, np.iinfo("u8").max, "u8")
    padded[:n] = values
    rows = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[: n - width + 1], ahead[width - 1 : n])


def leads(text: bytes) -> Iterator[tuple[np.ndarray, ...]]:
    """(hash, place, first, last) of every lead: strings that start from ``first`` to ``last`` choose it."""
    data = np.frombuffer(text, "u1")
    for start in range(0, len(data) - SPAN + 1, SLAB):
        part = data[start : start + SLAB + SPAN - 1]
        h = lead_hashes(part)
        # Of equal leads in a string the first one counts.
        low = lowest((h & ~PLACE_BITS) | np.arange(len(h), dtype="u8"), PLACES)
        first = np.flatnonzero(np.diff(low, prepend=~low[:1]))
        last = np.append(first[1:], len(low)) - 1
        place = (low[first] & PLACE_BITS).astype("i8")
        yield h[place].view("i8"), place + start, first + start, last + start


def found_leads(texts: DataFrame) -> DataFrame:
    """The leads of every text with the times it has them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, text in enumerate(batch.column(2)):
                parts = [h for h, *_ in leads(text.as_py())]
                if parts:
                    hashes, times = np.unique(np.concatenate(parts), return_counts=True)
                    own = [pa.repeat(batch.column(c)[i], len(hashes)) for c in (0, 1)]
                    yield pa.RecordBatch.from_arrays([*own, pa.array(hashes), pa.array(times)], ["id", "name", "lead", "times"])

    return texts.mapInArrow(run, "id long, name long, lead long, times long")


SUFFIXES = "id long, name long, frequent boolean, place int, around binary, starts array<long>"


def suffixes(texts: DataFrame) -> DataFrame:
    """The bytes around each wanted lead, once for each text, and where they start."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = None
        for batch in batches:
            for i, text in enumerate(batch.column(2)):
                text = text.as_py()
                wanted, frequent = (np.array(batch.column(c)[i].as_py(), "i8") for c in (3, 4))
                around: dict[tuple, list[int]] = defaultdict(list)
                for h, place, first, last in leads(text):
                    chosen = np.flatnonzero(np.isin(h, wanted))
                    often = np.isin(h[chosen], frequent).tolist()
                    for f, p, a, b in zip(often, place[chosen].tolist(), first[chosen].tolist(), last[chosen].tolist()):
                        around[f, p - a, text[a : b + SPAN]].append(a)
                if around:
                    f, p, t = zip(*around)
                    own = [pa.repeat(batch.column(c)[i], len(around)) for c in (0, 1)]
                    arrays = [*own, pa.array(f), pa.array(p, pa.int32()), pa.array(t), pa.array(around.values(), pa.list_(pa.int64()))]
                    schema = schema or [s.split()[0] for s in SUFFIXES.split(", ")]
                    yield pa.RecordBatch.from_arrays(arrays, schema)

    return texts.mapInArrow(run, SUFFIXES)


def equal_strings(texts: list[bytes], leads: list[bytes], places: list[int], times: list[int]) -> Iterator[tuple[int, int, int]]:
    """(text, first, last) of runs of string starts whose strings occur again."""
    data = np.frombuffer(b"".join(texts) + bytes(8), "u1")
    ends = np.cumsum([len(t) for t in texts])
    begins = ends - [len(t) for t in texts]
    sizes = ends - begins - SPAN + 1
    owner = np.repeat(np.arange(len(texts)), sizes)
    first = np.cumsum(sizes) - sizes
    offset = np.arange(len(owner)) - first[owner]
    at = begins[owner] + offset
    # Equal strings have equal leads at equal places.
    number = np.cumsum([0] + [a != b for a, b in zip(leads[1:], leads)])
    partitions = number[owner] * PLACES + np.array(places)[owner] - offset
    eight = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    keys = [lambda p, d=d: eight[at[p] + d] for d in range(0, SPAN, 8)]
    again = np.array(times)[owner] > 1
    *_, (pointers, _, _) = split(np.arange(len(owner)), partitions, keys, 2)
    again[pointers] = True
    runs = np.flatnonzero(again)
    new = (np.diff(runs, prepend=-2) != 1) | (np.diff(owner[runs], prepend=-1) != 0)
    starts = np.flatnonzero(new)
    stops = np.append(starts[1:], len(runs)) - 1
    yield from zip(*(x.tolist() for x in (owner[runs[starts]], offset[runs[starts]], offset[runs[stops]])) if len(runs) else ())


REMOVED = "id long, name long, start long, stop long"


def repeats_in_buckets(around: DataFrame) -> DataFrame:
    """Sort the suffixes of each range of leads and return the bytes to remove."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []

        def sorted_rows() -> pa.RecordBatch:
            ids, names, places, texts, starts, leads = zip(*rows)
            removed = [
                (ids[i], names[i], start + a, start + b + SPAN)
                for i, a, b in equal_strings(texts, leads, places, [len(s) for s in starts])
                for start in starts[i]
            ]
            columns = zip(*removed) if removed else [[]] * 4
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["id", "name", "start", "stop"])

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if len(rows) >= SORTED_ROWS and row[-1] != rows[-1][-1]:
                    yield sorted_rows()
                    rows.clear()
                rows.append(row)
        if rows:
            yield sorted_rows()

    lead = F.substring("around", F.col("place") + 1, F.lit(LEAD)).alias("lead")
    dealt = around.select("id", "name", "place", "around", "starts", lead)
    return dealt.repartitionByRange("lead").sortWithinPartitions("lead").mapInArrow(run, REMOVED)


def repeats_across_buckets(around: DataFrame) -> DataFrame:
    """The same for frequent leads: their strings are counted one by one."""
    strings = around.select("id", "name", "starts", "around", F.explode(F.sequence(F.lit(0), F.length("around") - SPAN)).alias("at"))
    strings = strings.select("id", "name", "starts", "at", F.md5(F.substring("around", F.col("at") + 1, F.lit(SPAN))).alias("string"))
    again = strings.groupBy("string").agg(F.sum(F.size("starts")).alias("times")).where("times > 1")
    start = F.col("start") + F.col("at")
    return (
        strings.join(again, "string")
        .select("id", "name", "at", F.explode("starts").alias("start"))
        .select("id", "name", start.alias("start"), (start + SPAN).alias("stop"))
    )


RESULT = "digest string, n_removed long, n_spans long, kept_sha256 string"


def without_spans(texts: DataFrame) -> DataFrame:
    """Cut the removed bytes out of each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = []
            for i, text in enumerate(batch.column(2)):
                text, kept_bytes, end, spans, removed = text.as_py(), hashlib.sha256(), 0, 0, 0
                whole = hashlib.sha256(text).hexdigest()
                text = memoryview(text)
                for span in sorted((s["start"], s["stop"]) for s in batch.column(3)[i].as_py()):
                    if span[0] > end or not spans:
                        kept_bytes.update(text[end : span[0]])
                        spans, removed, end = spans + 1, removed + span[1] - span[0], span[1]
                    elif span[1] > end:
                        removed, end = removed + span[1] - end, span[1]
                kept_bytes.update(text[end:])
                made.append((whole, removed, spans, kept_bytes.hexdigest()))
            if made:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*made)], [s.split()[0] for s in RESULT.split(", ")])

    return texts.mapInArrow(run, RESULT)


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``n_bytes``, ``n_removed``, ``n_spans`` and ``kept_sha256`` for every row.

    Texts are UTF-8 bytes, a null text is empty.  Each byte goes that lies in a string of
    SPAN bytes which also starts elsewhere, in any text or in its own; ``n_spans``
    counts the runs removed.  Of texts that occur more than once nothing stays,
    unless they are shorter than SPAN.  Rows may repeat or have a null key; an
    empty table gives no rows.
    """
    ship_package(docs.sparkSession)
    data = F.coalesce(quoted(text).cast("binary"), F.lit(b""))
    slim = docs.select(quoted(key).alias("key"), F.sha2(data, 256).alias("digest"), F.length(data).cast("long").alias("n_bytes"))
    texts = docs.select(
        F.coalesce(quoted(key).cast("long"), F.lit(-1)).alias("id"), F.xxhash64(data).alias("name"), data.alias("text")
    ).where(F.length("text") >= SPAN)

    own = kept(found_leads(texts), "leads")
    # A text that differs, or a second place in the same one.
    repeated = (
        own.groupBy("lead")
        .agg(F.min("name").alias("lo"), F.max("name").alias("hi"), F.max("times").alias("most"), F.sum("times").alias("n"))
        .where("lo != hi OR most > 1")
        .select("lead", (F.col("n") > FREQUENT).alias("frequent"))
    )
    # Copies of a text stand for each other: the one with the smallest id is searched.
    wanted = own.join(repeated, "lead").groupBy("name").agg(
        F.min("id").alias("id"), F.collect_set("lead").alias("leads"), F.collect_set(F.when(F.col("frequent"), F.col("lead"))).alias("often")
    )
    around = kept(suffixes(texts.join(wanted, ["id", "name"]).select("id", "name", "text", "leads", "often")), "suffixes")
    removed = repeats_in_buckets(around.where("NOT frequent")).unionByName(repeats_across_buckets(around.where("frequent")))
    spans = removed.groupBy("id", "name").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    cut = without_spans(texts.join(spans, ["id", "name"]).select("id", "name", "text", "spans"))

    copied = slim.groupBy("digest").agg(F.count("*").alias("copies")).where("copies > 1")
    gone = F.col("copies").isNotNull() & (F.col("n_bytes") >= SPAN)
    return (
        slim.join(copied, "digest", "left")
        .join(cut.dropDuplicates(["digest"]), "digest", "left")
        .select(
            F.col("key").alias(key),
            "n_bytes",
            F.when(gone, F.col("n_bytes")).otherwise(F.coalesce("n_removed", F.lit(0))).alias("n_removed"),
            F.when(gone, F.lit(1)).otherwise(F.coalesce("n_spans", F.lit(0))).cast("long").alias("n_spans"),
            F.when(gone, F.sha2(F.lit(b""), 256)).otherwise(F.coalesce("kept_sha256", "digest")).alias("kept_sha256"),
        )
    )
