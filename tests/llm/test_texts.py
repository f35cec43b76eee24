"""Text operators on small tables that hold odd rows.  All texts are made up."""

import os
import random
import re
import zlib
from array import array

import numpy as np
import pytest
from pyspark.sql import functions as F

from quoteflow.llm import html_text, near_duplicates, packing, pieces, quality, toxicity
from quoteflow.llm.frames import training_rows

DOCS = "doc_id long, text string, score string, Pieces string"
TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
needs_tokenizers = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR is not set")


def prose(rng, words):
    return " ".join(rng.choice("alpha beta gamma delta omega sigma river stone cloud".split()) + str(rng.randrange(400)) for _ in range(words))


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], DOCS)


ODD = [None, "", " ", "\n\t ", "a", "a" * 40_000, "é 日本 😀  ▁x", "<s> </s>", "same text", "same text"]


@needs_tokenizers
def test_pieces_equal_the_library(spark):
    import sentencepiece

    rng = random.Random(3)
    texts = ODD + ["".join(rng.choices(" ▁ab\n\té<s>😀.1", k=rng.randrange(40))) for _ in range(500)]
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(TOKENIZERS, "piece_bpe_32k.model"))
    for r in pieces.encode(frame(spark, texts)).collect():
        ids = model.encode(texts[r["doc_id"]] or "", add_bos=True, add_eos=True)
        assert array("I", bytes(r["ids"])).tolist() == ids and r["n_tokens"] == len(ids)
        assert r["decoded"] == model.decode(ids)
    assert pieces.encode(frame(spark, []).limit(0)).count() == 0


@needs_tokenizers
def test_packing_is_whole_and_tight(spark):
    import tokenizers

    tokenizer = tokenizers.Tokenizer.from_file(os.path.join(TOKENIZERS, "byte_bpe_50k.json"))
    rng = random.Random(5)
    texts = ODD + ["<|endoftext|> x", "a  <|endoftext|><|endoftext|>\n b <|endoftext|"] + [prose(rng, rng.randrange(1, 60)) for _ in range(150)]
    rows = packing.pack(frame(spark, texts), size=64).collect()
    taken = {}
    for r in sorted(rows, key=lambda r: (r["doc_id"], r["piece"])):
        ids = tokenizer.encode(texts[r["doc_id"]] or "", add_special_tokens=False).ids + [0]
        part = ids[r["start"] : r["start"] + r["length"]]
        assert r["ids_crc32"] == zlib.crc32(np.array(part, "<u4").tobytes())
        assert r["length"] == 64 or r["piece"] == 0
        taken.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in taken.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 64
    total = sum(r["length"] for r in rows)
    assert len(taken) <= total / 64 * 1.05 + 2
    assert packing.pack(frame(spark, []).limit(0)).count() == 0


def test_ranks_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(packing, "BLOCK_ROWS", 10)
    rows = spark.range(100).selectExpr("id doc_id", "0 piece", "id % 2 length", "0L start", "1L ids_crc32")
    got = packing.ranked(rows, ["doc_id"], 50).toPandas()
    assert all(sorted(g["rank"]) == list(range(50)) for _, g in got.groupby("length"))


def brute_components(texts):
    sets = []
    for t in texts:
        w = re.findall(rb"[^\x20\x09-\x0d]+", (t or "").encode().lower())
        sets.append({tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1))} if w else set())
    root = list(range(len(texts)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                x, y = find(i), find(j)
                root[max(x, y)] = min(x, y)
    return [(i, len(s), find(i)) for i, s in enumerate(sets)]


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(7)
    texts = list(ODD) + ["One two three", "one TWO three", "a b c d e f g h", "a b c d e f g"]
    shared = prose(rng, 20)
    for _ in range(40):  # chains of edited copies, of many lengths
        words = prose(rng, rng.choice([4, 7, 9, 30, 200, 700])).split() + (shared.split() if rng.random() < 0.3 else [])
        for _ in range(5):
            texts.append(" ".join(words))
            for _ in range(max(1, len(words) // 60)):
                words[rng.randrange(len(words))] = f"new{rng.randrange(9999)}"
    got = near_duplicates.near_duplicates(frame(spark, texts)).collect()
    assert sorted(map(tuple, got)) == brute_components(texts)
    assert near_duplicates.near_duplicates(frame(spark, []).limit(0)).count() == 0


def test_crowds_on_a_common_line_lose_no_link(spark, monkeypatch):
    """Every document holds one line; small groups count as crowds here."""
    monkeypatch.setattr(near_duplicates, "CROWD", 3)
    rng = random.Random(17)
    line, texts = prose(rng, 40), list(ODD)
    for i in range(60):
        words = prose(rng, rng.choice([5, 8, 15, 40, 150])).split()
        for _ in range(3):
            texts.append(" ".join([*words, line]))
            words[rng.randrange(len(words))] = f"new{rng.randrange(9999)}"
    got = near_duplicates.near_duplicates(frame(spark, texts)).collect()
    assert sorted(map(tuple, got)) == brute_components(texts)


def test_heavily_edited_copies_do_not_meet_the_others(spark):
    """Copies with two edits link to one another, those with six to none."""
    rng = random.Random(23)
    words, texts = prose(rng, 150).split(), []
    for i in range(80):
        copy = list(words)
        for at in rng.sample(range(5, 145, 6), 2 if i < 40 else 6):
            copy[at] = f"new{i}x{at}"
        texts.append(" ".join(copy))
    assert [root for _, _, root in brute_components(texts)] == [0] * 40 + list(range(40, 80))
    crowd = spark.createDataFrame([(i, 0 if i < 40 else i) for i in range(80)], "id long, root long")
    docs = frame(spark, texts).selectExpr("doc_id id", "text")
    assert near_duplicates.meeting_on_rare_shingles(crowd, docs).count() == 0


def test_size_classes_reach_every_smaller_linked_set():
    for n in range(1, 3000):
        sizes = near_duplicates.smaller_sizes(n)
        least = -(-75 * n // 100)
        assert sizes[0] <= least and sizes[-1] == near_duplicates.smaller_sizes(sizes[-1])[-1] <= n
        for a in {least, (least + n) // 2, n}:
            assert near_duplicates.smaller_sizes(a)[-1] in sizes


def test_rarest_shingles_of_linked_sets_meet():
    rng = np.random.default_rng(19)
    common = np.arange(0, 300, 3)
    powers = rng.integers(1, 9, len(common)).astype("int8")
    linked = 0
    for _ in range(3000):
        a = np.unique(rng.integers(0, 300, rng.integers(1, 60)))
        b = np.unique(np.concatenate([a[rng.random(len(a)) < 0.95], rng.integers(0, 300, rng.integers(0, 9))]))
        a, b = sorted([a, b], key=len)
        if len(a) and 100 * len(np.intersect1d(a, b)) >= 75 * len(np.union1d(a, b)):
            linked += 1
            first, few = near_duplicates.rarest(a, common, powers)
            assert np.isin(first[:few], near_duplicates.rarest(b, common, powers)[0]).any()
    assert linked > 500


def test_toxicity_learns_disguised_words(spark):
    rng = random.Random(11)
    texts = [prose(rng, 30) + (" you zorbnik fool zorbnaks" if i % 4 == 0 else "") for i in range(200)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)] + [(1, None), (None, 1)], "doc_id long, toxic int")
    known = training_rows(frame(spark, texts), labels, F.lit(True), "toxic", 1000)
    lexicon = toxicity.learn(known)
    new = [prose(rng, 30), prose(rng, 30) + " z0rbn1k", prose(rng, 30) + " Zоrbnik", None, "", "zorbnik", "\x00"]
    got = {r["doc_id"]: r["score"] for r in toxicity.score(frame(spark, new), lexicon).collect()}
    assert [got[i] >= 0.3 for i in range(len(new))] == [False, True, True, False, False, True, False]
    plain = toxicity.learn(known.limit(0))
    assert plain.score("what a zorbnik") == plain.score("") < 0.3


def test_quality_finds_the_passage_that_decides(spark):
    rng = random.Random(13)
    texts = [prose(rng, 120) + (" !!! $$$ BUY NOW !!!" * 12 if i % 2 else "") + prose(rng, 40) for i in range(160)]
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(120)], "doc_id long, quality int")
    docs = frame(spark, texts)
    network = quality.learn(training_rows(docs, labels, F.lit(True), "quality", 1000))
    got = {r["doc_id"]: r["score"] for r in quality.score(docs, network).collect()}
    assert np.mean([(got[i] >= 0.5) == (i % 2 == 0) for i in range(120, 160)]) > 0.9
    odd = quality.score(frame(spark, ODD), network).collect()
    assert len(odd) == len(ODD) and all(0 <= r["score"] <= 1 for r in odd)
    assert quality.learn(spark.createDataFrame([], "text string, label int")) is None


def test_quality_learns_from_every_passage_in_several_steps(spark, monkeypatch):
    """The deciding passage is one of over a hundred and stands anywhere in its text."""
    monkeypatch.setattr(quality, "STEP_PASSAGES", 3000)
    rng = random.Random(5)
    texts = []
    for i in range(120):
        parts = [prose(rng, 100) for _ in range(100)]
        if i % 2:
            parts.insert(rng.randrange(100), " !!! $$$ BUY NOW !!!" * 60)
        texts.append(" ".join(parts))
    rows = spark.createDataFrame([(t, 1 - i % 2) for i, t in enumerate(texts[:90])], "text string, label int")
    network = quality.learn(rows)
    assert np.mean([(p >= 0.5) == (i % 2 == 0) for i, p in enumerate(network.score(texts[90:]))]) > 0.9


PAGE = """<html><head><title>T</title><style>p{{}}</style></head><body><header><h1>Site</h1></header>
<nav><ul><li><a href="/a">Home</a></ul></nav><div class="ad">Buy this</div>{open}<h1>On &amp; on</h1>
<p>First <b>bold</b>face<br>line.<p>Second&nbsp;one.<form>Your name</form><div class="cookie-notice">We use cookies</div>
<p>Third and last paragraph.{close}<section id="comments"><p>I liked it a lot, thanks</p></section>
<footer>&copy; site</footer><script>var x = "<p>no</p>";</script>"""
TEXT = "On & on\n\nFirst boldface line.\n\nSecond one.\n\nThird and last paragraph."


def test_main_text_of_marked_and_unmarked_pages(spark):
    marked = PAGE.format(open="<article>", close="</article>")
    unmarked = PAGE.format(open='<div id="story">', close="</div>")
    rows = [(1, marked), (2, unmarked), (3, None), (4, ""), (5, "<nav>menu"), (6, marked[:500]), (1, marked)]
    pages = spark.createDataFrame([(i, "u", h, "t") for i, h in rows], "page_id long, url string, html string, Text string")
    got = sorted((r["page_id"], r["text"], r["n_chars"]) for r in html_text.extract(pages).collect())
    assert got[0] == got[1] == (1, TEXT, len(TEXT))
    assert got[2] == (2, TEXT, len(TEXT))
    assert [g[1] for g in got[3:6]] == ["", "", ""] and TEXT.startswith(got[6][1][:20])
    assert html_text.extract(pages.limit(0)).count() == 0


STORY = " ".join(f"word{i}" for i in range(60))


@pytest.mark.parametrize(
    "page",
    [
        '<body class="single has-sidebar"><nav>Menu</nav><p>{}</p></body>',
        '<body class="search"><article class="post tag-search comments"><p>{}</p></article></body>',
        '<body><form action="/"><nav>Menu</nav><p>{}</p><div class="site-footer">Imprint</div></form></body>',
        '<body><div class="banner"><div id="sidebar"><p>{}</p></div></div><div class="share-buttons">Share</div></body>',
    ],
)
def test_elements_around_the_story_do_not_hide_it(page):
    assert html_text.main_text(page.format(STORY), {}) == STORY


def test_teasers_in_articles_do_not_hide_the_story():
    teasers = "".join(f'<article class="card"><h3>Teaser {i}</h3><p>Read on here</p></article>' for i in range(30))
    page = f'<body><nav>Menu</nav><div class="story"><p>{STORY}</p></div>{teasers}</body>'
    assert html_text.main_text(page, {}).startswith(STORY)


def test_text_outside_a_long_article_is_left_out():
    page = f'<body><div class="latest"><p>Other news of today</p></div><article><p>{STORY}</p></article><div>More news</div></body>'
    assert html_text.main_text(page, {}) == STORY


def test_unclosed_tags_take_linear_time():
    assert html_text.main_text("<a " * 350_000, {}) == ""
    assert html_text.main_text(f"<p>{STORY}</p>" + "<b x='1' " * 100_000, {}).startswith(STORY)


@needs_tokenizers
def test_long_white_space_is_encoded_like_the_library():
    import tokenizers

    path = os.path.join(TOKENIZERS, "byte_bpe_50k.json")
    text = "a" + " " * 2_000_000 + "b"
    assert packing.byte_encoder(path)(text) == tokenizers.Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
