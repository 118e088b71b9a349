"""The prefix tree against one that is built by walking through all conversations."""

import hashlib
import random
from collections import defaultdict

import pytest

from riskframe.llm.prefix_tree import ordered_turns, prefix_tree

SCHEMA = "conv_id long, turns array<struct<role:string,text:string>>, depth string"


def tree(conversations: dict[int, tuple]) -> set[tuple]:
    members, children, leaves, saved = defaultdict(list), defaultdict(set), {}, {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
    for node in filter(None, members):
        children[node[:-1]].add(node)
    rows = set()
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        own = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        saved[node] = own + sum(saved[c] for c in children[node])
        ends = ",".join(str(c) for c in sorted(members[node]) if len(conversations[c]) == len(node))
        rows.add((
            min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]),
            len(children[node]), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return rows


# A sketch of a few cells takes most prefixes for shared ones.
@pytest.mark.parametrize(("count", "longest", "width"), [(1, 0, 1 << 24), (1, 4, 1 << 24), (250, 9, 1 << 24), (250, 9, 8)])
def test_tree_matches_brute_force(spark, count, longest, width):
    rng = random.Random(count + longest)
    conversations = {
        conv_id: tuple((rng.choice(["user", "assistant"]), rng.choice(["a", "bé"])) for _ in range(rng.randint(0, longest)))
        for conv_id in rng.sample(range(-100, 40_000), count)
    }
    rows = [(i, [list(turn) for turn in turns], "clash") for i, turns in conversations.items()]
    found = prefix_tree(spark.createDataFrame(rows, SCHEMA), most_width=width).collect()
    assert len(found) == len({tuple(r) for r in found})
    assert {tuple(r) for r in found} == tree(conversations)


def test_equal_and_long_conversations(spark):
    # Made-up chats: 900 say the same, and one goes on for 3,000 turns.
    same = [["user", "hello"], ["assistant", "hi"]]
    rows = [(i, same, None) for i in range(900)] + [(900, same * 1500, None), (901, None, None)]
    found = {(r.conv_id, r.depth): r for r in prefix_tree(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(found) == 3001
    assert (found[0, 2].n_convs, found[0, 2].n_children, found[0, 2].saved_tokens) == (901, 1, 900 * 2)
    assert (found[0, 0].n_convs, found[0, 0].n_leaves, found[900, 3].parent_conv_id) == (902, 1, 0)
    assert prefix_tree(spark.createDataFrame([], SCHEMA)).count() == 0


def test_turns_are_ordered(spark):
    rows = [(1, 2, "user", "c"), (1, None, None, "a"), (1, 1, "user", None), (1, 2, "user", "b"), (None, 0, "user", "x")]
    found = ordered_turns(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()
    assert [(r.conv_id, [tuple(t) for t in r.turns]) for r in found] == [
        (1, [("", "a"), ("user", ""), ("user", "b"), ("user", "c")])]
