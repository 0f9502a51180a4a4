"""The conversation trie against a plain version, on chat turns made up for the test."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from riskbeam.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string, node string"


def plain_trie(rows: list[tuple], others: list[int] = ()) -> dict:
    turns = defaultdict(list, {c: [] for c in others})
    for conv, turn, role, text in rows:
        turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    members, kids = defaultdict(list), defaultdict(list)
    for conv in sorted(turns):
        talk = [t[2:] for t in sorted(turns[conv])]
        for d in range(len(talk) + 1):
            members[tuple(talk[:d])].append((conv, len(talk) == d))
    for prefix in members:
        if prefix:
            kids[prefix[:-1]].append(prefix)
    leaves, saved = {}, {}
    for p in sorted(members, key=len, reverse=True):
        leaves[p] = sum(leaves[k] for k in kids[p]) or 1
        saved[p] = sum(saved[k] for k in kids[p]) + ((len(members[p]) - 1) * len(p[-1][1]) if p else 0)
    return {
        (m[0][0], len(p)): (members[p[:-1]][0][0] if p else None, len(m), len(kids[p]), leaves[p], saved[p],
                            hashlib.sha256(",".join(str(c) for c, ends in m if ends).encode()).hexdigest())
        for p, m in members.items()
    }


def built(spark, rows: list[tuple], others: list[int] | None = None) -> dict:
    # Two extra columns have names that the operator uses itself.
    df = spark.createDataFrame([(*row, "x", "y") for row in rows], SCHEMA)
    more = None if others is None else spark.createDataFrame([(c,) for c in others], "conv_id long")
    return {tuple(r[:2]): tuple(r[2:]) for r in prefix_trie.trie(prefix_trie.place_turns(df), more).collect()}


def test_branching_conversations(spark):
    pick = random.Random(5)
    rows = [(c, t, pick.choice(["user", "assistant", None]), pick.choice(["yes", "no", "", None, "é😀"])) for c in range(150) for t in range(pick.randrange(1, 7))]
    rows += [(150, None, "user", "no turn"), (150, None, "user", "no turn"), (150, 3, "b", "tie"), (150, 3, "a", "tie")]
    assert built(spark, rows) == plain_trie(rows)


def test_chain_of_ever_longer_conversations(spark):
    # Each is the one before and a turn more, so the tree is a chain in which no two nodes have the same members.
    rows = [(c, t, "user", f"turn {t}") for c in range(40) for t in range(c)]
    assert built(spark, rows, [0]) == plain_trie(rows, [0])


def test_long_conversations_are_cut_into_runs(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "RUN", 8)
    rows = [(c, t, "user", f"turn {t}" if t < 60 else f"turn {t} of {c % 2}") for c in range(30) for t in range(70)]
    assert built(spark, rows) == plain_trie(rows)


def test_conversations_without_turns(spark):
    assert built(spark, []) == {}
    assert built(spark, [], [7, 3]) == plain_trie([], [7, 3])
    assert built(spark, [(None, 1, "user", "lost")]) == {}
