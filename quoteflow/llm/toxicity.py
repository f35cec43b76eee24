"""Toxicity by a weighted lexicon, matched with Aho-Corasick in folded text.

Folding undoes disguises: look-alike letters of other scripts, and digits or
signs written for letters, become the letters they stand for.  The lexicon
holds word beginnings that labelled toxic documents contain far more often than
clean ones.  Longer beginnings that clean documents use are exceptions.  The
weights found in a text, for its length, give the score.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from math import exp, log, log1p

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField

from quoteflow.llm.frames import BATCH_ROWS, kept, map_column, quoted

#: Labelled documents that the lexicon is learned from, at most.
TRAINING_DOCS = 10_000
#: Lengths of a word beginning in letters.
SHORTEST, LONGEST = 4, 12
#: Word beginnings that are looked at on the driver, those that tell most.
CANDIDATES = 20_000

#: Look-alike letters (Cyrillic, then Greek) and the Latin letters they pass for.
LETTERS = str.maketrans("аеорсухіјѕһкмтвнгαοερικτυν", "aeopcyxijshkmtbhraoepiktuv")
#: Digits and signs written for letters.
SIGNS = str.maketrans("013457@$!", "oieastasi")

FOREIGN = re.compile("[Ͱ-ӿ]")
MIXED = re.compile(r"[^\W\d_][0-9@$!]+[^\W\d_]|(?<![\w@$])[0-9@$]+[^\W\d_]")
MIXED_WORD = re.compile(r"[\w@$!]*[\w@$]")
WORD = re.compile(r"[^\W\d_]+")


def fold(text: str) -> str:
    """Lower case, disguises undone.  Signs count as letters only in words with letters."""
    text = unicodedata.normalize("NFKC", text).lower()
    if FOREIGN.search(text):
        text = text.translate(LETTERS)
    if MIXED.search(text):
        text = MIXED_WORD.sub(
            lambda m: m[0].translate(SIGNS) if MIXED.search(m[0]) else m[0], text
        )
    return text


class Lexicon:
    """Weighted word beginnings, their exceptions, and the scale of scores."""

    def __init__(self, weights: dict[str, float], exceptions: dict[str, tuple[str, ...]]) -> None:
        self.weights = weights
        self.exceptions = exceptions
        self.slope, self.bias = 4.0, -3.0
        self.automaton = None

    def density(self, text: str) -> float:
        """Weights found in ``text`` for each hundred words, on a log scale."""
        import ahocorasick

        if self.automaton is None:
            self.automaton = ahocorasick.Automaton()
            for term in self.weights:
                self.automaton.add_word(term, term)
            self.automaton.make_automaton()
        if not self.weights:
            return 0.0
        text = fold(text)
        found: dict[int, float] = {}  # the longest term that begins at a place counts
        for end, term in self.automaton.iter(text):
            start = end - len(term) + 1
            if start and text[start - 1].isalpha():
                continue
            if not text.startswith(self.exceptions.get(term, ()), start):
                found[start] = self.weights[term]
            else:
                found.pop(start, None)
        return log1p(100 * sum(found.values()) / (text.count(" ") + text.count("\n") + 10))

    def score(self, text: str) -> float:
        return 1 / (1 + exp(-(self.slope * self.density(text) + self.bias)))

    def __getstate__(self) -> dict:
        return self.__dict__ | {"automaton": None}


def beginnings(text: str) -> set[str]:
    words = set(WORD.findall(fold(text)))
    return {w[:n] for w in words for n in range(SHORTEST, min(len(w), LONGEST) + 1)}


def count_beginnings(batches):
    """Documents with each word beginning, toxic and clean, batch by batch."""
    for batch in batches:
        for start in range(0, batch.num_rows, BATCH_ROWS):
            part = batch.slice(start, BATCH_ROWS)
            seen: dict[int, Counter] = {0: Counter(), 1: Counter()}
            for text, label in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                seen[label].update(beginnings(text or ""))
            terms = list(seen[0] | seen[1])
            columns = [pa.array([seen[k][t] for t in terms], "int64") for k in (1, 0)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(terms, "string"), *columns], ["term", "toxic", "clean"]
            )


def learn(labelled: DataFrame, text: str = "text", label: str = "label") -> Lexicon:
    """A lexicon from documents with a text and a label of 0 or 1.

    A beginning enters when a likelihood-ratio test finds it tied to toxic
    documents beyond what chance gives among all beginnings tested.  Without
    both kinds of labels the lexicon is empty.
    """
    totals = labelled.groupBy(label).count().collect()
    docs = {r[0]: r["count"] for r in totals}
    toxic, clean = docs.get(1, 0), docs.get(0, 0)
    weights: dict[str, float] = {}
    exceptions: dict[str, tuple[str, ...]] = {}
    if toxic and clean:
        share = toxic / (toxic + clean)
        counts = labelled.select(quoted(text), quoted(label)).mapInArrow(
            count_beginnings, "term string, toxic long, clean long"
        )
        terms = kept(
            counts.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")),
            "terms",
        )
        n = F.col("toxic") + F.col("clean")
        seen = F.col("toxic") / n
        gain = 2 * (
            F.col("toxic") * F.log(seen / share)
            + F.when(F.col("clean") > 0, F.col("clean") * F.log((1 - seen) / (1 - share))).otherwise(0.0)
        )
        least = 2 * log(20 * max(terms.count(), 1))
        telling = (
            terms.where((F.col("toxic") > 0) & (seen > 2 * share))
            .withColumn("gain", gain)
            .where(F.col("gain") > least)
            .orderBy(F.col("gain").desc(), F.length("term"), "term")
            .limit(CANDIDATES)
            .collect()
        )
        chosen: dict[str, float] = {}
        for r in sorted(telling, key=lambda r: len(r["term"])):
            term = r["term"]
            weight = log((r["toxic"] + 0.5) / toxic) - log((r["clean"] + 0.5) / clean)
            shorter = [chosen[term[:i]] for i in range(1, len(term)) if term[:i] in chosen]
            if not shorter or weight > shorter[-1] + 1:
                chosen[term] = weight
        weights = chosen
        if chosen:
            # Longer beginnings that clean documents use more than toxic ones do.
            starts = [F.col("term").startswith(t) for t in sorted(chosen, key=chosen.get)[:200]]
            rows = (
                terms.where((F.col("clean") > 1) & (seen <= share))
                .where(F.exists(F.array(*starts), lambda x: x))
                .orderBy(F.col("clean").desc(), "term")
                .limit(CANDIDATES)
                .collect()
            )
            for t in weights:
                exceptions[t] = tuple(r["term"] for r in rows if r["term"].startswith(t) and r["term"] != t)
    lexicon = Lexicon(weights, exceptions)
    if toxic and clean:
        measured = map_column(
            labelled.select(quoted(text), F.col(label).alias("label")),
            text,
            [StructField("density", DoubleType())],
            lambda: lambda texts: [[lexicon.density(t or "") for t in texts]],
        ).toPandas()
        lexicon.slope, lexicon.bias = fit(measured["density"].to_numpy(), measured["label"].to_numpy())
    return lexicon


def fit(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and bias of a logistic curve, by Newton steps with a weak prior."""
    a = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(2)
    prior = np.diag([0.05, 0.05])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(a @ w, -30, 30)))
        slope = a.T @ (p - y) + prior @ w
        w -= np.linalg.solve((a * (p * (1 - p))[:, None]).T @ a + prior, slope)
    return float(max(w[0], 0.0)), float(w[1])


def score(docs: DataFrame, lexicon: Lexicon, text: str = "text") -> DataFrame:
    """Replace the text column by ``score``, from 0 to 1; higher is likelier toxic.

    The whole text counts, whatever its length; a null or empty text scores as
    one without findings.  Other columns pass through, except one named score.
    """
    return map_column(
        docs,
        text,
        [StructField("score", DoubleType())],
        lambda: lambda texts: [[lexicon.score(t or "") for t in texts]],
    )
