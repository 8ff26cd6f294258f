"""The trie of conversations against nested dictionaries. All turns are made up for the tests."""

import random
from hashlib import sha256

import pytest

from reelmetrics.llm.prefix_trie import prefix_trie


def brute_force(turns, ids=()):
    """Nodes of a trie built turn by turn."""
    talks = {c: [] for c in ids if c is not None}
    for conv, _, role, text in sorted((t for t in turns if t[0] is not None), key=lambda t: (t[0], -1 if t[1] is None else t[1])):
        talks.setdefault(conv, []).append((role or "", text or ""))
    members, ends = {}, {}
    for conv in sorted(talks):
        talk = tuple(talks[conv])
        ends.setdefault(talk, []).append(conv)
        for depth in range(len(talk) + 1):
            members.setdefault(talk[:depth], []).append(conv)
    children, below = {}, {}
    for node in members:
        if node:
            children[node[:-1]] = children.get(node[:-1], 0) + 1
    for node, convs in members.items():
        for depth in range(len(node) + 1):
            leaves, saved = below.get(node[:depth], (0, 0))
            own = (len(convs) - 1) * len(node[-1][1].encode()) if node else 0
            below[node[:depth]] = leaves + (node not in children), saved + own
    return sorted(
        (convs[0], len(node), members[node[:-1]][0] if node else None, len(convs), children.get(node, 0), *below[node], sha256(",".join(map(str, ends.get(node, []))).encode()).hexdigest())
        for node, convs in members.items()
    )


@pytest.mark.parametrize("longest", [0, 1, 2, 7, 8, 33])
def test_nodes_match_a_trie_built_turn_by_turn(spark, longest):
    r = random.Random(longest)
    turns = [(c, i, r.choice(["user", "user", None]), r.choice(["é", "yes", None])) for c in range(60) for i in range(r.choice([longest, r.randint(0, longest)]))]
    turns += [(c, i, "user", "hello") for c in range(900, 940) for i in range(min(longest, 3))] + [(None, 0, "user", "lost")]
    r.shuffle(turns)
    ids = spark.createDataFrame([(c,) for c in [*range(60), None]], "conv_id long")
    rows = [(*t, 1) for t in turns]
    got = prefix_trie(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, depth int").repartition(3), ids)
    assert sorted(tuple(x) for x in got.collect()) == brute_force(turns, range(60))


def test_ties_and_missing_numbers_have_a_fixed_order(spark):
    turns = [(1, 0, "a", "x"), (1, 0, "a", "x"), (1, None, "b", "y"), (2, None, "b", "y"), (2, 3, "a", "x"), (2, 4, "a", "x")]
    got = prefix_trie(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string"))
    assert sorted((x.conv_id, x.depth, x.n_convs) for x in got.collect()) == [(1, 0, 2), (1, 1, 2), (1, 2, 2), (1, 3, 2)]


def test_no_conversations(spark):
    assert prefix_trie(spark.createDataFrame([], "conv_id long, turn int, role string, text string")).count() == 0
