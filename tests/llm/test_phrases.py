"""Collocations against a plain count; the texts are made up for the test."""

import random
import re
from collections import Counter

import numpy as np

from quoteflow.llm import phrases


def plain(rows, least, best):
    f, n = {}, Counter()
    for lang, text in rows:
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        counts = f.setdefault(lang or "und", Counter())
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = re.findall("[^ \t]+", piece)
            n[lang or "und"] += len(words)
            for size in (1, 2, 3):
                counts.update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    result = []
    for lang, counts in f.items():
        found = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        rows = []
        for p, a in found.items():
            longer = [b for q, b in found.items() if len(q) > len(p) and p in (q[:2], q[1:])]
            if all(100 * b < 50 * a for b in longer):
                s, _, l, r = min((10**6 * a * a // (counts[p[:k]] * counts[p[k:]]), k, counts[p[:k]], counts[p[k:]]) for k in range(1, len(p)))
                rows.append((-s, -a, " ".join(p).encode(), l, r))
        for i, (s, a, p, l, r) in enumerate(sorted(rows)[:best], 1):
            result.append((lang, i, p.decode(), -a, l, r, n[lang], -s))
    return sorted(result)


def test_phrases_equal_a_plain_count(spark, monkeypatch):
    monkeypatch.setattr(phrases, "BUCKET_SUFFIXES", 3000)
    rng = random.Random(3)
    common, rare = ["The", "of", "new", "York", "é", "\x00", "città"], [f"w{i}" for i in range(60)]
    rows = []
    for _ in range(400):
        words = [rng.choice(common if rng.random() < 0.7 else rare) + rng.choice(["", "", "", "", ",", ".\n", " "]) for _ in range(40)]
        rows.append((rng.choice(["en", "fr", None]), rng.choice([" ", "  ", "\t"]).join(words)))
    rows += [("en", None), ("de", ""), ("en", " \t"), (None, "x"), ("es", "Hot pair " * 5000)]
    frame = spark.createDataFrame([(*r, 0) for r in rows], "lang string, text string, a int")
    want = plain(rows, 10, 50)
    assert sorted(map(tuple, phrases.collocations(frame, best=50).collect())) == want and len(want) > 100
    # Common words spread over buckets give the same counts.
    monkeypatch.setattr(phrases, "COMMON", 10)
    assert sorted(map(tuple, phrases.collocations(frame, best=50).collect())) == want
    assert phrases.collocations(frame.limit(0)).count() == 0


def test_large_counts_are_exact(spark):
    a, l, r = 999_999_999_937, 1_000_000_000_039, 999_999_999_989
    row = spark.createDataFrame([(a, l, r)], "a long, l long, r long").select(phrases.score("l", "r")).first()
    assert row[0] == 10**6 * a * a // (l * r)


def test_equal_keys_fall_into_one_partition():
    keys = np.array([[1, 1, 1, 2, 2, 1], [5, 5, 6, 5, 5, 5]])
    *_, (pointers, partitions, sizes) = phrases.split(np.arange(6), np.zeros(6, int), phrases.by_word(list(keys)), 2)
    assert [sorted(pointers[partitions == p].tolist()) for p in range(2)] == [[0, 1, 5], [3, 4]] and sizes.tolist() == [3, 2]
