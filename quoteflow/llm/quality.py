"""Text quality by attention-based multiple-instance learning.

A document is a bag of passages of which only the whole bag has a label.
Every passage is encoded from its characters and words; a gated attention
network learns which passages decide, and the document's score comes from the
attention-weighted sum of its passages' encodings.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DoubleType, FloatType, StructField

from quoteflow.llm.frames import map_column, quoted

#: Labelled documents that the network is fitted on, at most, with all their passages.
TRAINING_DOCS = 3000
#: Passages of one step of fitting, about; a document is never split between steps.
STEP_PASSAGES = 50_000
#: Bytes of UTF-8 in a passage.
PASSAGE = 600
HIDDEN, GATES, STEPS = 24, 12, 400

#: Kinds of bytes: other signs, lower case, upper case, digits, space, line end, then single signs.
KINDS = 16
KIND = np.zeros(256, "int64")
KIND[[*b"abcdefghijklmnopqrstuvwxyz"]] = 1
KIND[[*b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"]] = 2
KIND[[*b"0123456789"]] = 3
for _kind, _bytes in enumerate([b" \t", b"\r\n", b".", b",;:", b"!", b"?", b"|", b"*#", b"$%&", b"<>/="], 4):
    KIND[[*_bytes]] = _kind
KIND[0x80:0xC0] = 14  # later bytes of a character
KIND[0xC0:] = 15
#: Counts of neighbouring kinds, then four measures of words.
WIDTH = KINDS * KINDS + 4

POWERS = np.cumprod(np.full(64, 0x9E3779B97F4A7C15, "uint64"))


def passages(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Features of all passages, and the number of passages of each text (one at least)."""
    raw = [t.encode("utf-8", "replace") + b"\n" for t in texts]
    lengths = np.array([len(r) for r in raw])
    each = -(-lengths // PASSAGE)
    data = np.frombuffer(b"".join(raw), "uint8")
    begin = np.repeat(np.cumsum(lengths) - lengths, lengths)
    at = (np.arange(len(data)) - begin) // PASSAGE + np.repeat(np.cumsum(each) - each, lengths)
    n = int(each.sum())
    kind = KIND[data]
    pairs = at[:-1] * KINDS**2 + kind[:-1] * KINDS + kind[1:]
    counts = np.bincount(pairs, minlength=n * KINDS**2).reshape(n, -1)
    features = np.zeros((n, WIDTH), "float32")
    features[:, : KINDS**2] = np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))

    inside = data > 32
    starts = np.flatnonzero(inside & ~np.concatenate([[False], inside[:-1]]))
    if len(starts):
        place = np.arange(len(data)) - np.repeat(
            np.concatenate([[0], starts]), np.diff(np.concatenate([[0], starts, [len(data)]]))
        )
        hashed = np.where(inside, data, 0).astype("uint64") * POWERS[np.minimum(place, 63)]
        words = np.add.reduceat(hashed, starts)
        where = at[starts]
        total = np.maximum(np.bincount(where, minlength=n), 1)
        for column, back in enumerate((1, 2)):
            same = np.zeros(len(words), bool)
            same[back:] = (words[back:] == words[:-back]) & (where[back:] == where[:-back])
            features[:, KINDS**2 + column] = np.bincount(where[same], minlength=n) / total
        order = np.lexsort((words, where))
        again = np.zeros(len(words), bool)
        again[1:] = (np.diff(words[order]) == 0) & (np.diff(where[order]) == 0)
        features[:, -2] = np.bincount(where[order][again], minlength=n) / total
        features[:, -1] = np.log1p(total) / 5
    return features, each


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class AttentionNetwork:
    """Encoder, gated attention over a document's passages, and a logistic output."""

    def __init__(self, features: np.ndarray, seed: int = 7) -> None:
        rng = np.random.default_rng(seed)
        self.mean = features.mean(axis=0)
        self.scale = 1 / (features.std(axis=0) + 0.02)
        draw = lambda a, b: (rng.standard_normal((a, b)) / np.sqrt(a)).astype("float32")
        self.weights = {
            "encode": draw(WIDTH, HIDDEN),
            "shift": np.zeros(HIDDEN, "float32"),
            "value": draw(HIDDEN, GATES),
            "gate": draw(HIDDEN, GATES),
            "attend": draw(GATES, 1)[:, 0],
            "out": draw(HIDDEN, 1)[:, 0],
            "bias": np.zeros(1, "float32"),
        }

    def forward(self, features: np.ndarray, each: np.ndarray) -> dict:
        w = self.weights
        first = np.cumsum(each) - each
        x = (features - self.mean) * self.scale
        h = np.maximum(x @ w["encode"] + w["shift"], 0)
        value, gate = np.tanh(h @ w["value"]), sigmoid(h @ w["gate"])
        raw = (value * gate) @ w["attend"]
        raw = np.exp(raw - np.repeat(np.maximum.reduceat(raw, first), each))
        attention = raw / np.repeat(np.add.reduceat(raw, first), each)
        bag = np.add.reduceat(h * attention[:, None], first)
        p = sigmoid(bag @ w["out"] + w["bias"])
        return dict(x=x, h=h, value=value, gate=gate, attention=attention, bag=bag, p=p, first=first)

    def gradients(self, features: np.ndarray, each: np.ndarray, labels: np.ndarray) -> dict:
        w, s = self.weights, self.forward(features, each)
        error = (s["p"] - labels) / len(labels)
        to_bag = np.repeat(error[:, None] * w["out"], each, axis=0)
        by_attention = (to_bag * s["h"]).sum(axis=1)
        mean = np.add.reduceat(by_attention * s["attention"], s["first"])
        raw = s["attention"] * (by_attention - np.repeat(mean, each))
        both = raw[:, None] * w["attend"]
        value = both * s["gate"] * (1 - s["value"] ** 2)
        gate = both * s["value"] * s["gate"] * (1 - s["gate"])
        h = to_bag * s["attention"][:, None] + value @ w["value"].T + gate @ w["gate"].T
        h *= s["h"] > 0
        return {
            "encode": s["x"].T @ h + 1e-4 * w["encode"],
            "shift": h.sum(axis=0),
            "value": s["h"].T @ value,
            "gate": s["h"].T @ gate,
            "attend": (s["value"] * s["gate"]).T @ raw,
            "out": s["bag"].T @ error + 1e-4 * w["out"],
            "bias": error.sum(keepdims=True),
        }

    def fit(self, features: np.ndarray, each: np.ndarray, labels: np.ndarray, steps: int = STEPS) -> None:
        """Adam with a falling rate, each step over as many documents as STEP_PASSAGES allows."""
        ends = np.cumsum(each)
        first = np.flatnonzero(np.diff((ends - 1) // STEP_PASSAGES, prepend=-1))
        groups = list(zip(first, [*first[1:], len(each)]))
        steps = max(steps, 20 * len(groups))
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for step in range(1, steps + 1):
            rate = 0.01 * (1 - step / (steps + 1))
            a, b = groups[step % len(groups)]
            passages_of = slice(ends[a] - each[a], ends[b - 1])
            for k, g in self.gradients(features[passages_of], each[a:b], labels[a:b]).items():
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.999 * square[k] + 0.001 * g * g
                update = mean[k] / (1 - 0.9**step) / (np.sqrt(square[k] / (1 - 0.999**step)) + 1e-8)
                self.weights[k] = (self.weights[k] - rate * update).astype("float32")

    def score(self, texts: list[str]) -> np.ndarray:
        return self.forward(*passages(texts))["p"].astype("float64")


def learn(labelled: DataFrame, text: str = "text", label: str = "label") -> AttentionNetwork | None:
    """Fit a network on documents with a text and a label of 0 or 1; none without documents."""

    def setup():
        def compute(texts):
            return [pa.array([passages([t or ""])[0].ravel() for t in texts], pa.list_(pa.float32()))]

        return compute

    field = StructField("features", ArrayType(FloatType()))
    chosen = labelled.select(quoted(text), quoted(label).alias("label"))
    rows = map_column(chosen, text, [field], setup).toArrow()
    if not rows.num_rows:
        return None
    bags = rows["features"].combine_chunks()
    each = np.diff(bags.offsets.to_numpy()) // WIDTH
    features = bags.flatten().to_numpy().reshape(-1, WIDTH)
    network = AttentionNetwork(features)
    network.fit(features, each, rows["label"].to_numpy().astype("float32"))
    return network


def score(docs: DataFrame, network: AttentionNetwork | None, text: str = "text") -> DataFrame:
    """Replace the text column by ``score``, from 0 to 1; higher is likelier label 1.

    Every passage of the whole text counts.  A null or empty text is one
    passage without words.  Without a network every score is 0.5.  Other
    columns pass through, except one named score.
    """

    def setup():
        def compute(texts):
            if network is None:
                return [[0.5] * len(texts)]
            # Few texts at once, so that long ones do not add up.
            parts = [texts[i : i + 50] for i in range(0, len(texts), 50)]
            return [np.concatenate([network.score([t or "" for t in p]) for p in parts]).tolist()]

        return compute

    return map_column(docs, text, [StructField("score", DoubleType())], setup)
