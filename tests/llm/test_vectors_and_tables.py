"""Searches, shards and host verdicts against brute force on made-up rows."""

import itertools

import numpy as np
from pyspark.sql import functions as F

from quoteflow.llm import hosts, neighbours, sharding, top_k
from quoteflow.llm.components import components


def vectors(spark, n=1500, seed=1):
    rng = np.random.default_rng(seed)
    x = rng.standard_normal((n, 16)) + 2 * rng.standard_normal((8, 16))[rng.integers(0, 8, n)]
    x[n // 2 :: 3] = x[7]  # a third of the second half is one vector
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(n, None), (n + 1, [None] * 16), (n + 2, [float("nan")] * 16), (n + 3, [0.0] * 16), (0, rows[0][1]), (None, rows[1][1])]
    return x, spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")


def test_neighbours_reach_recall_and_exact_distances(spark):
    x, rows = vectors(spark)
    x = x.astype("float32").astype("float64")
    got = neighbours.search(rows, F.col("id") % 50 == 0, block_rows=200).toPandas()
    hits = 0
    for q, found in got.groupby("query_id"):
        d = np.sqrt(((x - x[q]) ** 2).sum(axis=1))
        true = [i for i in np.lexsort((np.arange(len(x)), d)) if i != q][:10]
        hits += len(set(true) & set(found["vec_id"]))
        assert np.allclose(found["score"], d[found["vec_id"]], rtol=1e-12)
        assert list(found.sort_values("rank")["vec_id"]) == list(found.sort_values(["score", "vec_id"])["vec_id"])
    assert hits / (10 * got["query_id"].nunique()) >= 0.9
    assert neighbours.search(rows.limit(0), F.col("id") % 50 == 0).count() == 0


def test_top_k_is_exact(spark):
    x, rows = vectors(spark, seed=2)
    whole = np.floor(x.astype("float32").astype("float64") * 1024)
    whole = np.vstack([whole, np.zeros((4, 16))])  # the zero vector takes part
    ids = [*range(1500), 1503]
    got = top_k.search(rows, F.col("id") % 50 == 0, block_rows=200).toPandas()
    for q, found in got.groupby("query_id"):
        order = sorted((i for i in ids if i != q), key=lambda i: (-(whole[i] @ whole[q]), i))[:10]
        assert list(found.sort_values("rank")["vec_id"]) == order
        assert list(found.sort_values("rank")["score"]) == [whole[i] @ whole[q] for i in order]
    assert got["query_id"].nunique() == 30
    assert top_k.search(rows.limit(0), F.col("id") % 50 == 0).count() == 0


def test_curve_visits_neighbouring_cells(spark):
    cells = spark.createDataFrame(list(itertools.product(range(8), repeat=3)), "a int, b int, c int")
    order = cells.withColumn("at", sharding.curve_index(F.array("a", "b", "c"), 3, bits=3)).orderBy("at").collect()
    assert [r["at"] for r in order] == list(range(512))
    assert all(sum(abs(p[i] - q[i]) for i in range(3)) == 1 for p, q in zip(order, order[1:]))


def test_shards_are_even_and_gapless(spark):
    rows = [(i, None if i % 50 == 0 else f"s{i % 7}" if i % 3 else "hot", i % 100, -1) for i in range(1003)]
    docs = spark.createDataFrame(rows + rows[:2], "doc_id long, source string, n_chars long, SHARD int")
    got = sharding.shard(docs, ["source", "n_chars"], 10, ["doc_id"], block_rows=20).toPandas()
    assert len(got) == 1005 and sorted(got.columns) == ["doc_id", "hilbert", "n_chars", "shard", "slot", "source"]
    sizes = got.groupby("shard")["slot"].agg(lambda s: len(s) if sorted(s) == list(range(len(s))) else -1)
    assert len(sizes) == 10 and set(sizes) == {100, 101}
    assert sharding.shard(docs.limit(0), ["source"], 10, ["doc_id"]).count() == 0


def test_levels_follow_whole_strings(spark):
    names = [f"https://example.org/{i:03}" for i in range(64)]
    rows = [(n,) for n in names for _ in range(3)] + [("https://example.org/063",)] * 100 + [(None,)] * 9
    docs = spark.createDataFrame(rows, "name string")
    bounds = sharding.text_bounds(docs, "name", 8)
    placed = docs.withColumn("level", sharding.level(F.col("name"), bounds)).distinct().collect()
    levels = {r["name"]: r["level"] for r in placed}
    expected = {n: i * 3 * 8 // 292 for i, n in enumerate(names)}
    assert levels == expected | {None: 0}
    assert sharding.text_bounds(docs.where("name IS NULL"), "name", 8) == []


def test_trust_and_distrust_follow_links(spark):
    link = '<a class=x href="//{}/p">'.format
    pages = [
        (1, "https://Good.ORG/x?q", link("fine.net")),
        (2, "http://bad.com/de/1", ""),
        (3, "http://fine.net", link("other.net")),
        (4, "http://feeder.net/a#b", link("bad.com") + link("bad.com")),
        (5, "http://lone.net/", None),
        (6, None, link("bad.com")),
        (7, "no scheme", ""),
        (8, "http://a.b.org/en/1", ""),
    ]
    rules = [("allow", "org", "/"), ("block", "b.org", "/en/1"), ("block", "com", "/de/")]
    frame = spark.createDataFrame([(*p, "r") for p in pages], "page_id long, url string, html string, Rule string")
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in hosts.judge(frame, rules).collect()}
    assert got == {
        1: ("good.org", "/x", "org/", "allow"),
        2: ("bad.com", "/de/1", "com/de/", "block"),
        3: ("fine.net", "", None, "allow"),
        4: ("feeder.net", "/a", None, "block"),
        5: ("lone.net", "/", None, "allow"),
        6: ("", "", None, "allow"),
        7: ("", "", None, "allow"),
        8: ("a.b.org", "/en/1", "b.org/en/1", "block"),
    }
    assert hosts.judge(frame.limit(0), rules).count() == 0


def test_distrust_reaches_far_hosts_through_popular_ones(spark):
    chain = ["bad.com", *[f"h{i}.net" for i in range(12)]]
    links = list(zip(chain[1:], chain)) + [(f"fan{i}-{h}", h) for h in chain[1:] for i in range(9)]
    rows = [(i, f"http://{a}/", f'<a href="http://{b}/">x</a>') for i, (a, b) in enumerate([("bad.com", "bad.com"), *links])]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert {r["verdict"] for r in hosts.judge(pages, [("block", "bad.com", "/")]).collect()} == {"block"}


def brute_spread(seeds, weights, kind):
    """Personalised PageRank by repeated passes over a dictionary of link weights."""
    if kind == "distrust":
        weights = {(b, a): w for (a, b), w in weights.items()}
    outgoing = {a: sum(w for (x, _), w in weights.items() if x == a) for a, _ in weights}
    scores = dict(seeds)
    for _ in range(200):
        new = {h: s * (1 - hosts.PASSED_ON) for h, s in seeds.items()}
        for (a, b), w in weights.items():
            new[b] = new.get(b, 0) + hosts.PASSED_ON * scores.get(a, 0) * w / outgoing[a]
        scores = new
    return scores


def test_scores_equal_plain_pagerank(spark, monkeypatch):
    monkeypatch.setattr(hosts, "SETTLED", 1e-6)
    rng = np.random.default_rng(23)
    weights = {(f"h{a}", f"h{b}"): float(w) for a, b, w in rng.integers(1, 13, (40, 3)) if a != b}
    trust, distrust = {"h1": 1.0, "h2": 0.5}, {"h2": 0.5, "h3": 1.0}
    seeds = [(h, trust.get(h, 0.0), distrust.get(h, 0.0)) for h in ("h1", "h2", "h3")]
    got = hosts.spread(
        spark.createDataFrame(seeds, "host string, trust double, distrust double"),
        spark.createDataFrame([(*k, w) for k, w in weights.items()], "source string, target string, weight double"),
    ).collect()
    for kind, start in (("trust", trust), ("distrust", distrust)):
        want = {h: s for h, s in brute_spread(start, weights, kind).items() if s > 0}
        have = {r["host"]: r[kind] for r in got if r[kind] > 0}
        assert have.keys() == want.keys()
        assert all(abs(have[h] - want[h]) < 1e-4 * want[h] for h in want)


def test_verdicts_do_not_depend_on_how_crowded_a_host_is(spark, monkeypatch):
    link = '<a href="http://{}/">x</a>'.format
    urls = [("http://hot.net/{}", link("bad.com"))] * 300 + [("http://calm.net/{}", "")] * 5 + [("http://bad.com/{}", "")] * 5
    rows = [(i, u.format(i), h, {"k": i}) for i, (u, h) in enumerate(urls)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, ruled map<string, int>")
    rules = [("block", "bad.com", "/"), ("allow", "hot.net", "/29")]
    found = []
    for share in (0.0, 0.5, 1.0):  # all hosts are crowded, one is, none is
        monkeypatch.setattr(hosts, "CROWDED", share)
        found.append(sorted((r["page_id"], r["rule"], r["verdict"]) for r in hosts.judge(pages, rules).select("page_id", F.coalesce("rule", F.lit("")).alias("rule"), "verdict").collect()))
    assert found[0] == found[1] == found[2] and len(found[0]) == 310
    verdicts = {i: v for i, _, v in found[0]}
    assert verdicts[29] == "allow" and verdicts[302] == "allow" and verdicts[307] == "block"
    assert hosts.judge(pages, []).where("verdict = 'block'").isEmpty()


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    got = {r["id"]: r["root"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 140)}


def test_small_tables_give_every_neighbour(spark):
    for n in (1, 2, 6, 9):
        x, _ = vectors(spark, n=1500, seed=n)
        rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x[:n])], "vec_id long, embedding array<float>")
        got = neighbours.search(rows, F.col("id") >= 0).toPandas()
        assert len(got) == n * (n - 1)


def test_links_in_unclosed_tags_take_linear_time(spark):
    html = "<a " * 350_000 + '<a href="http://bad.com/">x</a>'
    pages = spark.createDataFrame([(1, "http://x.net/", html, 0), (2, "http://bad.com/", "", 0)], "page_id long, url string, html string, rules int")
    got = {r["page_id"]: r["verdict"] for r in hosts.judge(pages, [("block", "bad.com", "/")]).collect()}
    assert got == {1: "block", 2: "block"}
