"""Conversation repair against every possible list of edits; all turns are made up for the test."""

import hashlib
import itertools
import random
import re

from quoteflow.llm.conversations import repair

ROLE = {"u": "user", "a": "assistant"}
GAPS = ["", "u", "a", "ua", "au"]


def faults(turns):
    seen, found = set(), []
    for role, text in turns:
        body = text.strip(" \t\n\x0b\x0c\r")
        found.append(
            "blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else None
        )
        seen.add((role, text))
    return found


def cheapest(turns):
    """Try all edits of up to three turns with up to two insertions between them."""
    found = faults(turns)
    options = []
    for (role, text), fault in zip(turns, found):
        each = [("D", 3, None)]
        if fault in (None, "truncated"):
            extra = fault is not None
            each += [("K", extra, (role, text)), ("R", 2 + extra, ("user", text)), ("R", 2 + extra, ("assistant", text))]
        options.append(each)
    best = None
    for edits in itertools.product(*options):
        for gaps in itertools.product(GAPS, repeat=len(turns) + 1):
            lines, audit, cost = [], "", 0
            for i, gap in enumerate(gaps):
                lines += [(ROLE[g], "") for g in gap]
                audit, cost = audit + "I" * len(gap), cost + 2 * len(gap)
                if i < len(edits):
                    edit, price, line = edits[i]
                    audit, cost = audit + edit, cost + price
                    lines += [line] if line else []
            if (best is None or (cost, audit) < best[:2]) and re.fullmatch("(s?(ua)+)?", "".join(r[:1] or "-" for r, _ in lines)):
                best = (cost, audit, "\n".join(f"{r}:{t}" for r, t in lines))
    return best


def expected(rows):
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or " ", r[2] or " "))
    turns = [(r or " ", " " if t is None else t) for _, r, t in rows]
    numbers = {n for n, _, _ in rows if n is not None}
    found = faults(turns)
    cost, audit, text = cheapest(turns)
    return (
        max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        *[found.count(f) for f in ("blank", "duplicate", "truncated")],
        sum(a[:1] + b[:1] not in ("su", "ua", "au") for (a, _), (b, _) in zip(turns, turns[1:])),
        cost,
        audit,
        hashlib.sha256(text.encode()).hexdigest(),
    )


def test_repairs_are_the_cheapest(spark):
    rng = random.Random(5)
    made = {}
    for conv in range(60):
        made[conv] = [
            (
                rng.choice([None, *range(5)]),
                rng.choice(["user", "assistant", "system", "tool", None]),
                rng.choice(["Yes.", "Yes.", "no", " \n", None, "Why?  ", "é!"]),
            )
            for _ in range(rng.randint(1, 3))
        ]
    rows = [(c, *t, 1) for c, turns in made.items() for t in turns]
    frame = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, cost int")
    got = {r["conv_id"]: tuple(r)[1:] for r in repair(frame).collect()}
    assert got == {c: expected(turns) for c, turns in made.items()}
    assert repair(frame.limit(0)).count() == 0


def test_long_conversation_keeps_its_edits(spark):
    turns = [(0, i, ("user", "assistant")[i % 2], f"Turn {i}.") for i in range(3001)]
    got = repair(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")).collect()
    assert got[0]["audit"] == "K" * 3001 + "I" and got[0]["cost"] == 2
    text = "\n".join([f"{r}:{t}" for _, _, r, t in turns] + ["assistant:"])
    assert got[0]["repaired_sha256"] == hashlib.sha256(text.encode()).hexdigest()
