"""Corpus jobs over a folder of made-up tables: folds, digests and fixed rules."""

import zlib

import pytest

from quoteflow.llm import jobs

WORDS = "river stone cloud alpha beta gamma delta omega".split()


def crc(value) -> int:
    return zlib.crc32(str(value).encode())


def write_documents(spark, folder, flip=lambda i: False):
    """Shouting texts are bad and toxic; labels of documents that ``flip`` names are wrong."""
    texts = [f"note {i} " + " ".join(WORDS[(i * k) % 8] for k in range(1, 40)) + (" YOU PATHETIC WRETCH!!!" * 6 if i % 2 else ".") for i in range(240)]
    rows = [(i, t, f"s{i % 3}", "en", len(t)) for i, t in enumerate(texts)] + [(900, None, None, None, None), (901, "", "s1", "de", 0)]
    spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    bad = [(i + flip(i)) % 2 for i in range(240)]
    spark.createDataFrame([(i, 1 - b, b) for i, b in enumerate(bad)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return {r[0]: r[1] for r in rows}


@pytest.mark.parametrize("job, folds, fold", [(jobs.quality_scores, 3, 1), (jobs.toxicity_scores, 4, 2)])
def test_held_out_labels_never_reach_a_score(spark, tmp_path, job, folds, fold):
    held_out = lambda i: crc(i) % folds == fold
    texts = write_documents(spark, tmp_path / "right")
    write_documents(spark, tmp_path / "flipped", flip=held_out)
    right = {r["doc_id"]: r for r in job(spark, str(tmp_path / "right")).collect()}
    flipped = {r["doc_id"]: r for r in job(spark, str(tmp_path / "flipped")).collect()}
    assert set(right) == set(texts)
    for i, r in right.items():
        assert r["held_out"] == held_out(i) and r["score"] == pytest.approx(flipped[i]["score"], abs=1e-3)
    wanted = 0 if job is jobs.quality_scores else 1
    hits = [r["predicted"] == (wanted if i % 2 else 1 - wanted) for i, r in right.items() if i < 240 and r["held_out"]]
    assert sum(hits) >= 0.95 * len(hits)


def test_shards_carry_sizes_and_digests_of_whole_texts(spark, tmp_path):
    texts = write_documents(spark, tmp_path)
    rows = jobs.document_shards(spark, str(tmp_path)).collect()
    assert {r["doc_id"] for r in rows} == set(texts) and len(rows) == len(texts)
    for r in rows:
        text = (texts[r["doc_id"]] or "").encode()
        assert (r["size"], r["text_crc32"]) == (len(text) + 8, zlib.crc32(text))
    counts = [sum(r["shard"] == s for r in rows) for s in range(jobs.SHARDS)]
    assert max(counts) - min(counts) <= 1


def test_longest_url_rule_wins(spark, tmp_path):
    urls = {
        1: ("https://www.Example.org/es/a", "example.org/es/", "block"),
        2: ("http://example.org/en/12?q", "example.org/en/1", "block"),
        3: ("http://example.org/en/2", "org/", "allow"),
        4: ("ftp://a.com/de/", "com/de/", "block"),
        5: ("ftp://a.com/fr/x", "com/fr/", "allow"),
    }
    rows = [(i, u[0], "") for i, u in urls.items()]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    got = {r["page_id"]: (r["rule"], r["verdict"]) for r in jobs.url_verdicts(spark, str(tmp_path)).collect()}
    assert got == {i: u[1:] for i, u in urls.items()}
