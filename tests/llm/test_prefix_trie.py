"""The conversation trie against one that lists every prefix."""

import hashlib
import random
from collections import defaultdict

import pytest

from marketloom.llm import prefix_trie as pt

SCHEMA = "conv_id long, turn long, role string, text string, id int, depth int"


def plain(conversations):
    """The same report from a dictionary of all prefixes."""
    members, ends = defaultdict(list), defaultdict(list)
    for conv, turns in conversations.items():
        ends[tuple(turns)].append(conv)
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
    children = defaultdict(int)
    for prefix in members:
        if prefix:
            children[prefix[:-1]] += 1
    leaves, saved = defaultdict(int), defaultdict(int)
    for prefix, convs in members.items():
        for d in range(len(prefix) + 1):
            leaves[prefix[:d]] += not children[prefix]
            saved[prefix[:d]] += (len(convs) - 1) * (len(prefix[-1][1]) if prefix else 0)
    out = []
    for prefix, convs in members.items():
        digest = hashlib.sha256(",".join(map(str, sorted(ends[prefix]))).encode()).hexdigest()
        parent = min(members[prefix[:-1]]) if prefix else None
        out.append((min(convs), len(prefix), parent if prefix else -1, len(convs), children[prefix], leaves[prefix], saved[prefix], digest))
    return sorted(out)


def report(spark, conversations, seed=0):
    rows = [(c, k * 2, role, text, 1, 2) for c, turns in conversations.items() for k, (role, text) in enumerate(turns)]
    random.Random(seed).shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = pt.trie_report(spark.createDataFrame(rows, SCHEMA).repartition(3), ids).collect()
    return sorted((r.conv_id, r.depth, -1 if r.parent_conv_id is None else r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens, r.ends_sha256) for r in found)


@pytest.mark.parametrize("segment, held", [(1024, 400_000), (4, 30)])
def test_report_equals_a_list_of_all_prefixes(spark, monkeypatch, segment, held):
    monkeypatch.setattr(pt, "SEGMENT", segment)
    monkeypatch.setattr(pt, "HELD", held)
    rng = random.Random(5)
    # Made-up turns: few different ones, so that many conversations share openings or are equal.
    turns = [(role, text) for role in ("user", "assistant", "") for text in ("", "yes", "no, thanks", "ñandú 😀")]
    conversations = {}
    for c in rng.sample(range(1000), 150):
        base = conversations[rng.choice(list(conversations))] if conversations and rng.random() < 0.7 else []
        conversations[c] = base[: rng.randint(0, len(base))] + rng.choices(turns[:5], k=rng.randint(0, 12))
    conversations[5000] = [turns[1]] * 900
    conversations[5001] = [turns[1]] * 700 + [turns[2]]
    assert report(spark, conversations) == plain(conversations)


def test_tries_find_the_node_where_a_path_ends():
    rng = random.Random(8)
    trie, seen = pt.ZFastTrie(), set()
    for _ in range(400):
        letters = "".join(rng.choices("ab", k=rng.randint(1, 40)))
        path = [letters[: i + 1].encode() for i in range(len(letters))]
        trie.insert(path, None, ((0,), (1,)))
        seen.update(path)
        node = trie.exit_node(path)
        assert trie.end[node] == len(path) and trie.paths[node][len(path) - 1] == path[-1]
    spans = [path[top:end] for path, _, top, end, _ in trie.totals()]
    assert sorted(x for s in spans for x in s) == sorted(seen)
    assert len(spans) < 800


def test_odd_rows(spark):
    rows = [(1, None, None, None), (1, None, None, None), (2, 3, "", ""), (2, None, "", None), (None, 1, "user", "lost"), (3, 1, "user", "long " * 50_000)]
    turns = spark.createDataFrame([(*r, 0, 0) for r in rows], SCHEMA)
    found = {(r.conv_id, r.depth, r.n_convs, r.n_leaves, r.saved_tokens) for r in pt.trie_report(turns).collect()}
    assert found == {(1, 0, 3, 2, 0), (1, 1, 2, 1, 0), (1, 2, 2, 1, 0), (3, 1, 1, 1, 0)}
    assert pt.trie_report(turns.limit(0)).count() == 0
