"""URL verdicts by rules, and by trust that spreads over links between hosts.

Rules decide where they fit.  Elsewhere the page's host decides: trust flows
from hosts with allowed pages along links (personalised PageRank), distrust
flows from hosts with blocked pages against the links, to those who link there.
A host is blocked when distrust outweighs trust.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteflow.llm.frames import kept, quoted, without

#: Share of a host's score that it passes on.
PASSED_ON = 0.85
#: Scores are passed on until so many rounds change none by more than this share of it.
ROUNDS = 4
SETTLED = 0.01
#: A host is allowed when trust is at least this share of trust and distrust together.
LEAST_TRUST = 0.5
#: A host with more than this share of all pages is crowded; there are fewer than 1,000 of them.
CROWDED = 0.001

ADDED = ["host", "path", "rule", "verdict"]
LINK = r"""(?i)<a\s[^<>]*?\bhref\s*=\s*["']?\s*(?:[a-z][a-z0-9+.-]*:)?//([^/?#"'\s>]+)"""


def lower(text: Column) -> Column:
    """A-Z in lower case, other letters as they are."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host and path of a URL; both are empty when it is null or has no ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    return lower(F.regexp_extract(rest, r"^[^/?#]*", 0)), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def owners(host: Column) -> Column:
    """The host and all domains above it."""
    labels = F.split(host, r"\.")
    return F.transform(
        F.sequence(F.lit(1), F.size(labels)),
        lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."),
    )


def ruling(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The longest rule that fits, with its ``rule`` and ``verdict``; null without one."""
    listed = F.array(
        *[F.struct(*[F.lit(x) for x in (len(h + p), h + p, v, h, p)]) for v, h, p in rules]
    ).cast("array<struct<size: int, rule: string, verdict: string, host: string, path: string>>")
    fits = lambda r: ((host == r["host"]) | host.endswith(F.concat(F.lit("."), r["host"]))) & path.startswith(r["path"])
    return F.array_max(F.filter(listed, fits))


def links(pages: DataFrame, html: str) -> DataFrame:
    """Weighted links between hosts: from pages, and between a host and the domain above it."""
    targets = F.array_distinct(F.regexp_extract_all(quoted(html), F.lit(LINK), F.lit(1)))
    linked = (
        pages.where(F.col("host") != "")
        .select(F.col("host").alias("source"), F.explode(F.transform(targets, lower)).alias("target"))
        .groupBy("source", "target")
        .count()
    )
    above = F.get(owners(F.col("host")), F.lit(1))
    kin = (
        pages.where(F.size(F.split("host", r"\.")) > 2)
        .select("host", above.alias("domain"))
        .distinct()
        .select(F.explode(F.array(F.struct("host", "domain"), F.struct(F.col("domain").alias("host"), F.col("host").alias("domain")))).alias("pair"))
        .select(F.col("pair.host").alias("source"), F.col("pair.domain").alias("target"), F.lit(1).alias("count"))
    )
    return (
        linked.unionByName(kin)
        .where("source != target AND target != ''")
        .groupBy("source", "target")
        .agg(F.log1p(F.sum("count")).alias("weight"))
    )


def spread(seeds: DataFrame, edges: DataFrame) -> DataFrame:
    """``host``, ``trust`` and ``distrust`` after the scores have spread from the seeds.

    ``seeds`` has the same columns.  Distrust takes each link in reverse.  The
    scores reach every host that links connect with a seed, however far away.
    """
    both = edges.select("source", "target", "weight", F.lit("trust").alias("kind")).unionByName(
        edges.select(
            F.col("target").alias("source"), F.col("source").alias("target"), "weight", F.lit("distrust").alias("kind")
        )
    )
    outgoing = both.groupBy("kind", "source").agg(F.sum("weight").alias("all"))
    shares = kept(
        both.join(outgoing, ["kind", "source"]).select(
            "kind", "source", "target", (F.col("weight") / F.col("all")).alias("share")
        ),
        "host_links",
    )
    start = seeds.select(
        "host",
        F.explode(F.create_map(F.lit("trust"), "trust", F.lit("distrust"), "distrust")).alias("kind", "score"),
    ).where("score > 0")
    start = kept(start, "host_seeds")
    own = start.select("kind", "host", (F.col("score") * (1 - PASSED_ON)).alias("score"))
    scores, settled = start, False
    while not settled:
        before = scores
        for _ in range(ROUNDS):
            passed = scores.join(
                shares.withColumnRenamed("source", "host"), ["kind", "host"]
            ).select("kind", F.col("target").alias("host"), (F.col("score") * F.col("share") * PASSED_ON).alias("score"))
            scores = own.unionByName(passed).groupBy("kind", "host").agg(F.sum("score").alias("score"))
        scores = kept(scores, "host_scores")
        change = F.abs(F.col("score") - F.coalesce("before", F.lit(0.0)))
        earlier = before.withColumnRenamed("score", "before")
        settled = scores.join(earlier, ["kind", "host"], "left").where(change > F.col("score") * SETTLED).isEmpty()
    total = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("score"))), F.lit(0.0))
    return scores.groupBy("host").agg(total("trust").alias("trust"), total("distrust").alias("distrust"))


def judge(
    pages: DataFrame, rules: list[tuple[str, str, str]], url: str = "url", html: str = "html"
) -> DataFrame:
    """Replace the html column by ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` are (verdict, host, path): a rule fits its host and all
    subdomains where the path starts with the rule's; the longest that fits
    wins.  Every page is held against every rule, so the list should be short.  Without one, ``rule`` is null and the verdict is the host's by the
    spread of trust; a host that neither trust nor distrust reaches, or none
    at all, is allowed.  A null url has an empty host and path, a null html no
    links.  Other columns pass through, columns named as the added ones are
    replaced.
    """
    host, path = host_and_path(quoted(url))
    named = without(pages, ADDED).withColumns({"host": host, "path": path})
    ruled = ruling(F.col("host"), F.col("path"), rules)
    given = lambda verdict: F.count_if(F.coalesce(ruled["verdict"] == verdict, F.lit(False)))
    hosts = kept(
        named.groupBy("host").agg(F.count("*").alias("n"), given("allow").alias("allowed"), given("block").alias("blocked")),
        "hosts",
    )
    seeds = hosts.select("host", (F.col("allowed") / F.col("n")).alias("trust"), (F.col("blocked") / F.col("n")).alias("distrust"))
    scores = spread(seeds, links(named, html))
    # Far from all seeds both scores are tiny, so only their ratio is rounded.
    trusted = F.round(F.try_divide("trust", F.col("trust") + F.col("distrust")), 9) >= LEAST_TRUST
    distrusted = scores.where(~trusted).select("host", F.lit("block").alias("by_links"))

    # Pages of crowded hosts learn their verdict from a short table, so that no
    # task gets all pages of a host.  They and pages with a rule are dealt out
    # by a key that no host can equal.
    crowded_from = (hosts.agg(F.sum("n")).first()[0] or 0) * CROWDED
    crowded = hosts.where(F.col("n") > crowded_from).select("host").join(distrusted, "host", "left")
    crowded = crowded.select("host", F.coalesce("by_links", F.lit("allow")).alias("of_crowded"))
    others = [quoted(c) for c in named.columns if c not in (html, "host", "path")]
    slim = named.select(F.struct(*others).alias("page"), "host", "path", ruled.alias("ruled"))
    dealt = slim.join(F.broadcast(crowded), "host", "left").withColumn(
        "key",
        F.when(F.col("ruled").isNull() & F.col("of_crowded").isNull(), F.col("host")).otherwise(
            F.concat(F.lit("/"), F.monotonically_increasing_id())
        ),
    )
    return dealt.join(distrusted.withColumnRenamed("host", "key"), "key", "left").select(
        "page.*",
        "host",
        "path",
        F.col("ruled.rule").alias("rule"),
        F.coalesce("ruled.verdict", "of_crowded", "by_links", F.lit("allow")).alias("verdict"),
    )
