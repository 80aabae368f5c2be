"""Prefix tree, structure repair and source mixing on small rows made up for
these tests, odd ones included, against brute force."""

import heapq
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from viewtrends.llm.mixing import mix_sources, settle
from viewtrends.llm.prefix_trie import TernaryTree, conversation_trie, middle_first
from viewtrends.llm.turn_repair import plan_edits, repair_conversations

# The last two columns have names that the operators use inside.
TURNS = "conv_id long, turn long, role string, text string, id string, path string"
FULL = {"u": "user", "a": "assistant"}


@pytest.fixture(scope="module")
def turns(spark):
    """Made-up conversations: shared openings, copies, ties, nulls, a very long
    text, a very long conversation, one without turns, and whole random ones."""
    chance = random.Random(5)
    told = {
        1: [("user", "Hi."), ("assistant", "Hello."), ("user", "More?")],
        2: [("user", "Hi."), ("assistant", "Hello.")],
        3: [("user", "Hi."), ("assistant", "Hello.")],
        4: [("system", "Be brief."), ("system", "x" * 50_000)],
        5: [(None, "Hi."), ("user", None), ("tool", " \t")],
        6: [("user" if i % 2 else "assistant", f"Turn {i // 3}.") for i in range(700)],
        7: [("user", "Hi."), ("user", "Hi."), ("user", "cut off in the")],
    }
    for c in range(10, 60):
        told[c] = [(chance.choice(["system", "user", "assistant", "tool"]), chance.choice(["", "Yes.", "No!", "well"])) for _ in range(chance.randrange(7))]
    rows = [(c, i, role, text, "x", "y") for c, said in told.items() for i, (role, text) in enumerate(said)]
    rows += [(c, None, None, None, "x", "y") for c, said in told.items() if not said]
    rows += [(8, None, "user", "First.", "x", "y"), (8, 3, "assistant", "B.", "x", "y"), (8, 3, "assistant", "A.", "x", "y"), (9, None, None, None, "x", "y")]
    return spark.createDataFrame(rows, TURNS)


def _told(turns):
    told = defaultdict(list)
    for r in turns.collect():
        told[r.conv_id]
        if (r.turn, r.role, r.text) != (None, None, None):
            told[r.conv_id].append(((r.turn is not None, r.turn or 0), r.role or "", r.text or ""))
    return {c: [turn[1:] for turn in sorted(said)] for c, said in told.items()}


def test_trie_matches_brute_force(spark, turns):
    told = _told(turns.where("conv_id <> 8"))  # turns of equal number have no stated order here
    members, children = defaultdict(list), defaultdict(set)
    for c, said in told.items():
        for d in range(len(said) + 1):
            members[tuple(said[:d])].append(c)
            if d:
                children[tuple(said[: d - 1])].add(tuple(said[:d]))
    leaves, saved = defaultdict(int), defaultdict(int)
    for node in sorted(members, key=len, reverse=True):
        leaves[node] += not children[node]
        saved[node] += (len(members[node]) - 1) * (len(node[-1][1]) if node else 0)
        if node:
            leaves[node[:-1]] += leaves[node]
            saved[node[:-1]] += saved[node]
    want = sorted(
        (len(n), min(m), min(members[n[:-1]]) if n else -1, len(m), len(children[n]), leaves[n], saved[n], sorted(c for c in m if len(told[c]) == len(n)))
        for n, m in members.items()
    )
    for ranges in ("1", "8", "23"):  # many ranges leave many nodes to merge
        spark.conf.set("spark.sql.shuffle.partitions", ranges)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        try:
            found = conversation_trie(turns.where("conv_id <> 8")).withColumn("parent", F.coalesce("parent", F.lit(-1)))
            got = sorted(tuple(r) for r in found.select("depth", "conv_id", "parent", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends").collect())
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
            spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
        assert got == want
    assert conversation_trie(turns.where("conv_id < 0")).count() == 0


def test_middle_first_insertion_keeps_searches_short():
    assert sorted(middle_first(1000)) == list(range(1000))
    tree = TernaryTree()
    for i in middle_first(1000):
        tree.insert([i])
    depth = [0] * len(tree.turn)
    for node in range(1, len(depth)):
        for rival in (tree.left[node], tree.right[node]):
            depth[rival] = depth[node] + 1
    assert max(depth[1:]) <= 10


def _cheapest(rows):
    """Least cost, then least audit, by trying edits in that order."""
    follows = {"": "u", "s": "u", "u": "a", "a": "u"}
    heap, seen = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, i, last, out = heapq.heappop(heap)
        if i == len(rows) and last in ("", "a"):
            ties = [h for h in heap if h[0] == cost]
            assert all(h[1] > audit for h in ties if h[2] == len(rows) and h[3] in ("", "a"))
            return cost, audit, list(out)
        if (i, last) in seen:
            continue
        seen.add((i, last))
        after = follows[last]
        heapq.heappush(heap, (cost + 3, audit + "I", i, after, (*out, (FULL[after], ""))))
        if i < len(rows):
            role, text, fault = rows[i]
            heapq.heappush(heap, (cost + 4, audit + "D", i + 1, last, out))
            if fault not in ("blank", "duplicate"):
                leave = cost + 3 * (fault == "truncated")
                if role[:1] == after or (role[:1], last) == ("s", ""):
                    heapq.heappush(heap, (leave, audit + "K", i + 1, role[:1], (*out, (role, text))))
                heapq.heappush(heap, (leave + 3, audit + "R", i + 1, after, (*out, (FULL[after], text))))


def test_repair_matches_search(turns):
    found = {r.conv_id: r for r in repair_conversations(turns).collect()}
    told = _told(turns)
    assert found.keys() == told.keys()
    for c, said in told.items():
        rows, seen = [], set()
        for role, text in said:
            core = text.strip(" \t\n\r\v\f")
            fault = "blank" if not core else "duplicate" if (role, text) in seen else None if core[-1] in ".!?" else "truncated"
            seen.add((role, text))
            rows.append((role, text, fault))
        r = found[c]
        assert (r.cost, r.audit, [tuple(t) for t in r.turns]) == _cheapest(rows), c
        assert [r.blank, r.duplicate, r.truncated] == [sum(f == n for *_, f in rows) for n in ("blank", "duplicate", "truncated")]
        assert r.illegal == sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    assert found[8].gaps == 0 and found[9].audit == "" and found[9].turns == []
    assert repair_conversations(turns.where("conv_id < 0")).count() == 0
    assert repair_conversations(turns.where("conv_id = 1 AND turn <> 1")).first().gaps == 1


def test_edits_of_random_shapes():
    """All conversations of a batch at once, long and short, as one by one."""
    chance = random.Random(2)
    fault = {"-": "blank", "S": "truncated", "U": "truncated", "A": "truncated", "X": "truncated"}
    shapes = ["".join(chance.choice("suaxSUAX-ua") for _ in range(chance.choice([0, 1, 2, 5, 40]))) for _ in range(300)]
    cost, edits, initials, _, _ = plan_edits(shapes)
    audits = np.split(initials, np.cumsum(edits)[:-1])
    for shape, price, audit in zip(shapes, cost, audits):
        assert (price, audit.tobytes().decode()) == _cheapest([(c.lower(), "", fault.get(c)) for c in shape])[:2]


def test_settle_keeps_words_and_expected_shares():
    size, share = np.array([900.0, 5, 70, 1, 70, 300, 12]), np.array([0.3, 0.3, 0.5, 0.9, 0.5, 0.0, 1.0])
    runs = np.array([settle(size, share, np.random.default_rng(i)) for i in range(4000)])
    assert (((runs > 0) & (runs < 1)).sum(axis=1) <= 1).all()
    assert np.allclose(runs @ size, share @ size)
    assert np.allclose(runs.mean(axis=0), share, atol=0.04)


def test_mix_reaches_its_targets(spark):
    """Sources from one word to most of the table; chunks of several levels."""
    chance = random.Random(3)
    rows = [(i, "w " * chance.randrange(60), chance.choice(["big", "big", "big", "é", None])) for i in range(3000)]
    rows += [(5000, "one", "tiny"), (5001, None, "void"), (None, "no id", "big"), (7, "twice twice", "big"), (7, "twice twice", "big"), (5002, "w " * 30_000, "z")]
    docs = spark.createDataFrame([(*r, "a", "b") for r in rows], "doc_id long, text string, source string, share string, number string")
    found = mix_sources(docs).join(docs.select("doc_id", "source").distinct(), "doc_id", "left").collect()
    size = defaultdict(int)
    for _, text, source in rows:
        size[source] += len((text or "").split())
    order = sorted((s for s in size if s is not None), key=lambda s: s.encode()) + [None]
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    target, open_ = {}, set(order)
    while True:  # share what is left by weight; whatever is above three times its size stays there
        left = sum(size.values()) - sum(target.values())
        shares = {s: left * weight[s] / sum(weight[o] for o in open_) for s in open_}
        above = {s for s in open_ if shares[s] > 3 * size[s]}
        if not above:
            target |= shares
            break
        target |= {s: 3 * size[s] for s in above}
        open_ -= above
    taken = defaultdict(int)
    assert len(found) == len(rows)
    for r in found:
        source = r.source if r.doc_id is not None else "big"
        assert r.source_size == size[source] and r.target == pytest.approx(target[source])
        assert 0 <= r.taken <= 3 * r.size
        taken[source] += r.taken
    assert all(abs(taken[s] - target[s]) <= 0.51 for s in order)
    again = {(r.doc_id, r.size): r.taken for r in mix_sources(docs.repartition(5)).collect()}
    assert again == {(r.doc_id, r.size): r.taken for r in found}
    assert mix_sources(docs.where("doc_id < 0")).count() == 0
