"""Removal of repeated passages against a table of all strings; the texts are made up for the test."""

import hashlib
import random
from collections import Counter

import pytest

from quoteflow.llm import repeats

SPAN = repeats.SPAN


def plain(texts):
    data = [(t or "").encode() for t in texts]
    counts = Counter(d[i : i + SPAN] for d in data for i in range(len(d) - SPAN + 1))
    rows = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - SPAN + 1):
            if counts[d[i : i + SPAN]] > 1:
                gone[i : i + SPAN] = b"\1" * SPAN
        left = bytes(b for b, g in zip(d, gone) if not g)
        spans = len([s for s in bytes(gone).split(b"\0") if s])
        rows.append((len(d), sum(gone), spans, hashlib.sha256(left).hexdigest()))
    return rows


def made_up_texts():
    rng = random.Random(4)

    def words(n):
        return " ".join("".join(rng.choice("abcdéß") for _ in range(rng.randint(1, 7))) for _ in range(n))

    shared = [words(60) for _ in range(3)]
    texts = [words(20) + rng.choice(shared)[rng.randint(0, 60) :] + words(20) for _ in range(60)]
    long = words(300)
    texts += [long[:i] + "X" + long[i + 1 :] for i in range(0, 900, 180)]  # near copies
    texts += ["a" * 5000, "ab" * 400, " " * 199, " " * 200, "z" * 200, "z" * 201, None, "", "short", "short"]
    texts += [words(100)] * 3
    one = words(40)
    return texts + [one + words(30) + one, one[:199] + "#", "é" * 100]


@pytest.mark.parametrize("frequent", [repeats.FREQUENT, 5])
def test_removed_bytes_equal_a_plain_search(spark, monkeypatch, frequent):
    monkeypatch.setattr(repeats, "FREQUENT", frequent)
    texts = made_up_texts()
    frame = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, name string")
    got = {r["doc_id"]: tuple(r)[1:] for r in repeats.remove_repeats(frame).collect()}
    assert got == dict(enumerate(plain(texts)))


def test_repeated_ids_null_ids_and_no_rows(spark):
    text = "".join(map(str, range(200)))
    rows = [(1, text), (1, text), (1, "other " * 50), (None, text[5:]), (2, None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    got = [tuple(r) for r in repeats.remove_repeats(frame).collect()]
    want = [(i, *r) for (i, _), r in zip(rows, plain([t for _, t in rows]))]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert repeats.remove_repeats(frame.limit(0)).count() == 0


def test_slabs_share_no_gap():
    text = "".join(map(str, range(250_000))).encode()
    assert len(text) > repeats.SLAB
    whole = [tuple(x.tolist() for x in part) for part in repeats.leads(text)]
    starts = [s for _, _, first, last in whole for a, b in zip(first, last) for s in range(a, b + 1)]
    assert starts == list(range(len(text) - SPAN + 1))
