"""Conversation repair against a plain search over all edits."""

from __future__ import annotations

import hashlib
import itertools
import random

import pytest
from pyspark.sql import functions as F

from tillsight.llm import conversation_repair as repair


def _brute_force(turns):
    """Least cost and letters, from all roles that the repaired conversation may give each turn."""
    best = None
    states = {("", ""): 0}  # (roles so far, letters) -> cost
    def inserted(states):
        out = dict(states)
        for _ in range(2):
            for (roles, letters), cost in list(out.items()):
                for role in "ua":
                    key = (roles + role, letters + "I")
                    if _prefix(key[0]) and cost + 5 < out.get(key, 99) and key[1].count("I") <= 4:
                        out[key] = cost + 5
        return out
    states = inserted(states)
    for initial, fault in turns:
        after = {}
        for (roles, letters), cost in states.items():
            options = [(roles, "D", 2)]
            if fault not in ("blank", "duplicate"):
                extra = 5 if fault == "truncated" else 0
                options += [(roles + initial, "K", extra), (roles + "u", "R", 1 + extra), (roles + "a", "R", 1 + extra)]
            for made, letter, price in options:
                if _prefix(made):
                    key = (made, letters + letter)
                    after[key] = min(cost + price, after.get(key, 10**9))
        states = inserted(after)
    for (roles, letters), cost in states.items():
        if roles == "" or roles[-1] == "a":
            best = min(best or (cost, letters), (cost, letters))
    return best


def _prefix(roles):
    rest = roles[1:] if roles.startswith("s") else roles
    return all(role == "ua"[i % 2] for i, role in enumerate(rest))


def test_every_short_conversation_matches_all_edits():
    kinds = [(initial, fault) for initial in "sua" for fault in (None, "blank", "truncated")] + [(" ", None)]
    rng = random.Random(4)
    cases = [c for n in range(3) for c in itertools.product(kinds, repeat=n)] + [rng.choices(kinds, k=rng.randint(3, 5)) for _ in range(150)]
    for turns in cases:
        assert repair.cheapest_edits(list(turns)) == _brute_force(turns), turns


FAULTS = ("blank", "duplicate", "truncated")


def _expected(rows):
    """Faults, edits and digest of one conversation's (turn, role, text) rows, as plain Python."""
    rows = sorted(((t, r if r is not None else " ", x if x is not None else " ") for t, r, x in rows),
                  key=lambda row: (row[0] is not None, row[0] or 0, row[1], hashlib.md5(row[2].encode()).hexdigest()))
    turns, seen = [], set()
    for _, role, text in rows:
        bare = text.rstrip(repair.WHITE_SPACE)
        fault = "blank" if not bare else "duplicate" if (role, text) in seen else None if bare[-1] in ".!?" else "truncated"
        seen.add((role, text))
        turns.append((role[:1], fault))
    numbers = {t for t, _, _ in rows if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    cost, audit = repair.cheapest_edits(turns)
    lines, left = [], iter(rows)
    for letter in audit:
        _, role, text = (None, None, "") if letter == "I" else next(left)
        if letter != "D":
            last = lines[-1][0] if lines else "s"
            lines.append((role or "") + ":" + text if letter == "K" else ("assistant:" if last == "u" else "user:") + text)
    return gaps, *[[f for _, f in turns].count(f) for f in FAULTS], illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest()


# made-up chat turns, some damaged on purpose
TEXTS = ["Where is it?", "Behind the park.", "cut off", "", " \t\n", None, "Good.", "So be it! ", "Yes."]
SCHEMA = "conv_id long, turn long, role string, text string, audit string"


def _rows(seed, conversations, longest):
    rng = random.Random(seed)
    rows = []
    for c in range(conversations):
        for t in range(rng.randint(1, longest)):
            role = rng.choice(["user", "assistant"] * 4 + ["system", None])
            turn = None if rng.random() < 0.05 else t + rng.choice([0, 0, 0, 1])
            rows += [(c, turn, role, rng.choice(TEXTS + [f"Number {t}."] * 6), "x")] * rng.choice([1, 1, 1, 1, 2])
    return rows


@pytest.mark.parametrize("segment", [2, 512])
def test_repairs_match_plain_python_in_segments_and_whole(spark, monkeypatch, segment):
    rows = _rows(1, 60, 8) + [(99, t, "user" if t % 3 else "assistant", f"Turn {t}.", None) for t in range(40)]
    monkeypatch.setattr(repair, "SEGMENT_TURNS", segment)
    turns = spark.createDataFrame(rows, SCHEMA)
    every = spark.createDataFrame([(c,) for c in [*range(60), 99, 1000]], "conv_id long")
    got = {r[0]: tuple(r[1:]) for r in repair.repair_digests(turns, every=every).collect()}
    want = {c: _expected([row[1:4] for row in rows if row[0] == c]) for c in {row[0] for row in rows}}
    want[1000] = (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    assert got == want


def test_segments_join_to_the_whole():
    rng = random.Random(3)
    for _ in range(40):
        turns = [(rng.choice("suaua"), rng.choice([None, None, None, "blank", "truncated"])) for _ in range(rng.randint(2, 30))]
        ends = {repair.NOTHING: (0, "")}
        for start in range(0, len(turns), 7):
            reached = {}
            for entry, (cost, letters) in ends.items():
                for end in range(4):
                    way = repair.cheapest_edits(turns[start : start + 7], entry, (end,))
                    if way:
                        option = (cost + way[0], letters + way[1])
                        reached[end] = min(option, reached.get(end, option))
            ends = reached
        assert min(ends[e] for e in repair.SOUND_ENDS if e in ends) == repair.cheapest_edits(turns)


def test_repaired_turns(spark):
    rows = [(1, 0, "assistant", "Hello.", None), (1, 1, "assistant", "Hello.", None), (1, 2, "user", "", None), (None, 0, None, None, None)]
    got = repair.repair_conversations(spark.createDataFrame(rows, SCHEMA)).orderBy("position").collect()
    assert [tuple(r) for r in got] == []
    rows = [(1, 0, "user", "Hello.", None), (1, 1, "user", "Hello to you.", None), (1, 1, "user", "Hello to you.", None)]
    got = repair.repair_conversations(spark.createDataFrame(rows, SCHEMA)).orderBy("position").collect()
    assert [tuple(r) for r in got] == [("1", 0, "K", "user", "Hello."), ("1", 1, "R", "assistant", "Hello to you.")]
    none = spark.createDataFrame([], SCHEMA)
    assert repair.repair_conversations(none).count() == 0
    assert repair.repair_digests(none).where(F.lit(True)).columns[0] == "conv_id"
