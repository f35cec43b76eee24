"""Main text of web pages by the best-scoring contiguous region.

A page is read as a sequence of tags and blocks of words.  Words score by the
section they stand in, more so inside ``article`` or ``main``, tags score below
zero, and one linear scan finds the region with the highest sum.  The weights
come from labelled pages: those where one such element holds most of the words.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html import unescape
from math import log

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField

from quoteflow.llm.frames import map_column

#: About so many pages serve to learn the weights.
SAMPLE_PAGES = 2000
#: Sections that the weights can tell apart, the most frequent ones.
SECTIONS = 1000
#: What a word weighs in a section that the labelled pages do not have, and the bounds of learned weights.
UNKNOWN, LEAST, MOST = 1.0, 0.5, 1.5
#: What a word weighs more inside ``article`` or ``main``.
MARKED = 4.0

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|noscript|template|textarea|iframe|svg|select)\b.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^'"<>])*)>"""
    r"|<[!?/][^>]*(?:>|\Z)"
    r"|</?[a-z][^<>]*>?"  # a tag without its end, up to the next one
    r"|([^<]+|<)",
    re.S | re.I,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

CONTENT = {"article", "main"}
#: Elements that never hold an article.
BESIDE = {"nav", "footer", "aside", "head", "button", "menu"}
#: Elements beside an article, unless they wrap the page.
WIDGETS = {"form", "dialog", "object"}
#: Words that make up the class, id or role of such parts under neutral elements.
BESIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments"
    " complementary consent contentinfo cookie cookies disqus footer login menu modal nav navbar"
    " navigation newsletter notice notices pagination popup promo promoted promotion related replies"
    " respond search share sharing sidebar signup skip social sponsor sponsored subscribe toolbar"
    " widget".split()
)
#: These head a site, but inside an article they head the article.
HEADS = {"header", "masthead"}
HEAD_NAMES = BESIDE_NAMES | HEADS
#: Words that only say which part of its kind a name means, as in "site-footer".
PLACES = set(
    "area bar block bottom box button buttons container form global icons inner item left link links"
    " list lower main outer page posts primary right secondary section site top upper wrap wrapper".split()
)
#: Names on these describe the page or the article, not a part beside it.
WHOLE = {"html", "body", *CONTENT}
INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp"
    " small span strike strong sub sup time tt u var wbr".split()
)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: An opening tag ends an open element of the same kind without a closing tag.
SELF_CLOSING = {"p", "li", "td", "th", "tr", "dt", "dd", "option"}


def outline(html: str) -> tuple[list[tuple[str, str, list[str], int, int]], list[int]]:
    """The page's steps in order, and how many words each element holds, the page itself first.

    A step is (kind, name or text, class names, elements closed, element opened);
    its kind is "text", "open" or "close".
    """
    steps = []
    held = [0]
    stack: list[tuple[str, int]] = []
    open_names: Counter[str] = Counter()
    words = 0

    def close(name: str) -> int:
        closed = 0
        while open_names[name]:
            last, element = stack.pop()
            open_names[last] -= 1
            held[element] = words - held[element]
            closed += 1
            if last == name:
                break
        return closed

    for found in TOKEN.finditer(html):
        if (plain := found[5]) is not None:
            words += len(plain.split())
            steps.append(("text", plain, [], 0, 0))
            continue
        if found[3] is None:
            continue
        name = found[3].lower()
        if found[2]:
            steps.append(("close", name, [], close(name), 0))
            continue
        names = [w for m in NAMES.findall(found[4] or "") for w in "".join(m).lower().split()]
        if name in VOID:
            steps.append(("open", name, names, 0, 0))
            continue
        ends = name in SELF_CLOSING and open_names[name] and stack[-1][0] not in ("ul", "ol", "table")
        closed = close(name) if ends else 0
        steps.append(("open", name, names, closed, len(held)))
        stack.append((name, len(held)))
        open_names[name] += 1
        held.append(words)
    for _, element in stack:
        held[element] = words - held[element]
    held[0] = words
    return steps, held


def items(html: str) -> Iterator[tuple[str, str, int, str]]:
    """The page in order: ("tag", name, article, "") and ("text", section, article, words).

    A section is "beside" (menus, adverts and the like), or the innermost element
    with its first class name.  ``article`` numbers the outermost ``article`` or
    ``main`` around it, 0 if there is none.
    """
    steps, held = outline(html)
    stack = [("page", 0)]
    text: list[str] = []

    def block() -> Iterator[tuple[str, str, int, str]]:
        words = " ".join(unescape("".join(text)).split())
        text.clear()
        if words:
            yield "text", *stack[-1], words

    for kind, name, names, closed, element in steps:
        if kind == "text":
            text.append(name)
            continue
        if name == "br":
            text.append(" ")
            continue
        wraps = element > 0 and 2 * held[element] > held[0]
        outer, article = stack[-1]
        apart = outer == "beside" or kind == "open" and beside(name, names, article > 0, wraps)
        if name not in INLINE or apart and outer != "beside":
            yield from block()
            yield "tag", "beside" if apart else name, article, ""
        elif kind == "close" and closed and apart:
            yield from block()
        if closed:
            del stack[-closed:]
            outer, article = stack[-1]
            apart = outer == "beside" or beside(name, names, article > 0, wraps)
        if element:
            if apart:
                own = "beside"
            elif name in INLINE or name in SELF_CLOSING:
                own = outer
            else:
                own = ".".join([name, *(re.split(r"[\W_]+", names[0])[:1] if names else [])])
            stack.append((own, article or (element if name in CONTENT and not apart else 0)))
    yield from block()


@lru_cache(maxsize=100_000)
def names_part(name: str, parts: frozenset[str]) -> bool:
    """Whether a whole class name means one of the parts: "site-footer" does, "has-footer" does not."""
    words = {w for w in re.split(r"[\W_]+", name) if w and not w.isdigit()}
    return not words.isdisjoint(parts) and words <= parts | PLACES


def beside(name: str, names: list[str], in_article: bool, wraps: bool) -> bool:
    """Whether an element stands beside the page's text: a menu, an advert and the like.

    An element that wraps most of the page's words does not, whatever its name.
    """
    if name in BESIDE:
        return True
    if name in WHOLE or wraps:
        return False
    parts = BESIDE_NAMES if in_article else HEAD_NAMES
    return name in WIDGETS or not in_article and name in HEADS or any(names_part(n, parts) for n in names)


def article_words(page: list[tuple[str, str, int, str]]) -> tuple[int, int]:
    """How many words the largest article holds, and how many stand outside all articles."""
    held: Counter[int] = Counter()
    for kind, name, article, words in page:
        if kind == "text" and name != "beside":
            held[article] += words.count(" ") + 1
    outside = held.pop(0, 0)
    return max(held.values(), default=0), outside


def count_sections(html: str) -> Counter:
    """(kind, name, inside an article) of a labelled page's words and tags."""
    page = list(items(html))
    largest, outside = article_words(page)
    counts: Counter = Counter()
    for kind, name, article, words in page if largest > outside else []:
        counts[kind, name, article > 0] += words.count(" ") + 1 if words else 1
    return counts


def learn(pages: DataFrame, key: str = "page_id", html: str = "html") -> dict[tuple[str, str], float]:
    """Weights of words by section and of tags by name, from a sample of the labelled pages."""
    every = pages.count() // SAMPLE_PAGES + 1
    sample = pages.where(F.pmod(F.xxhash64(key), F.lit(every)) == 0).select(html)

    def run(batches):
        import pyarrow as pa

        counts: Counter = Counter()
        for batch in batches:
            for page in batch.column(0).to_pylist():
                counts.update(count_sections(page or ""))
        rows = [(*k, n) for k, n in counts.items()]
        columns = list(zip(*rows)) or [[], [], [], []]
        types = ["string", "string", "bool", "int64"]
        arrays = [pa.array(c, type=t) for c, t in zip(columns, types)]
        yield pa.RecordBatch.from_arrays(arrays, ["kind", "name", "inside", "n"])

    inside, outside = (F.coalesce(F.sum(F.when(c, F.col("n"))), F.lit(0)) for c in (F.col("inside"), ~F.col("inside")))
    found = (
        sample.mapInArrow(run, "kind string, name string, inside boolean, n long")
        .groupBy("kind", "name")
        .agg(inside.alias("inside"), outside.alias("outside"))
        .orderBy((F.col("inside") + F.col("outside")).desc(), "kind", "name")
        .limit(SECTIONS)
        .collect()
    )
    weights = {}
    for r in found:
        odds = log((r["inside"] + 1) / (r["outside"] + 1))
        low, high, cost = (LEAST, MOST, 0.0) if r["kind"] == "text" else (-2.0, 0.0, 0.1)
        weights[r["kind"], r["name"]] = max(min(odds, high), low) - cost
    return weights


def main_text(html: str, weights: dict[tuple[str, str], float]) -> str:
    """The blocks of the best region, joined by empty lines; empty if no words score.

    Text outside articles loses weight, and at last counts against a region, as
    one article holds more words than all such text.  Short articles, such as
    teasers, take nothing from a story outside them.
    """
    page = list(items(html))
    largest, outside = article_words(page)
    lost = 2 * max(log((largest + 1) / (outside + 1)), 0.0)
    best, best_range = 0.0, (0, 0)
    total, start = 0.0, 0
    for i, (kind, name, article, words) in enumerate(page):
        if name == "beside":
            score = 0.0  # left out whether the region spans it or not
        elif kind == "tag":
            score = 0.0 if article else weights.get((kind, name), -0.1)  # articles stay whole
        else:
            weight = weights.get((kind, name), UNKNOWN) + (MARKED if article else -lost)
            score = weight * (words.count(" ") + 1)
        if total <= 0:
            total, start = 0.0, i
        total += score
        if total > best:
            best, best_range = total, (start, i + 1)
    region = page[slice(*best_range)]
    return "\n\n".join(words for kind, name, _, words in region if kind == "text" and name != "beside")


def extract(pages: DataFrame, key: str = "page_id", html: str = "html") -> DataFrame:
    """Replace the html column by ``text``, the page's main text, and ``n_chars``.

    Character references are decoded, white space inside a block becomes one
    space, and blocks are joined in page order by an empty line.  A page that
    is null, empty or without an article has an empty text.  Unclosed and
    truncated markup is read as far as it goes.  Other columns pass through,
    columns named as the added ones are replaced.
    """
    weights = learn(pages, key, html)

    def setup():
        def compute(values):
            texts = [main_text(v or "", weights) for v in values]
            return [texts, [len(t) for t in texts]]

        return compute

    fields = [StructField("text", StringType()), StructField("n_chars", LongType())]
    return map_column(pages, html, fields, setup)
