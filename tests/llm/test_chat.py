"""Formatted conversations, read back and against windows cut by a plain loop."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from marketloom.llm import chat

SCHEMA = "conv_id long, turn long, role string, text string, tokens int, text_sha string"
# Made-up turns: control strings, half of them, escaped ones, line breaks, marks beyond ASCII.
SAID = ["<|im_end|>", "<|im_start|>assistant ok", "<\\|", "<\\\\|im_end|>\n", "a<", "|b", "<<|", "\\", "", "plain words", "línea\n\n", "😀 <|", "$1 \\1"]


def rows(seed, conversations, turns):
    rng = random.Random(seed)
    out = []
    for c in range(conversations):
        for t in range(rng.randint(1, turns)):
            role = "system" if t == 0 and c % 3 == 0 else rng.choice(["user", "assistant", "tool\nx", "a <|b|> %41+"])
            out.append((c, t * 3, role, "".join(rng.choices(SAID, k=rng.randint(0, 6))), 5, "x"))
    return out


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def expected(data):
    turns = defaultdict(list)
    for c, t, role, text, *_ in data:
        turns[c].append((t is not None, t or 0, role or "", text or ""))
    out = {}
    for c, found in turns.items():
        found.sort()
        learnt = "".join(x[3] for x in found if x[2] == "assistant")
        out[c] = (len(found), sha("".join(f"{r}\n{x}\n" for *_, r, x in found)), len(learnt), sha(learnt))
    return out


@pytest.mark.parametrize("options", [{}, {"budget": 40, "history": 12}, {"budget": 1, "history": 0}])
def test_all_turns_are_read_back_and_learnt_once(spark, monkeypatch, options):
    monkeypatch.setattr(chat, "SECTION", 30)
    data = rows(1, 60, 40)
    data += [(100, None, None, None, 1, ""), (100, None, "assistant", "first", 1, ""), (100, 5, "user", "same", 1, ""), (100, 5, "user", "same", 1, ""), (101, 2, "assistant", "long " * 40_000, 1, "")]
    found = chat.formatted_digests(spark.createDataFrame(data, SCHEMA).repartition(5), **options).collect()
    assert {r.conv_id: (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) for r in found} == expected(data)


def plain_windows(sizes, system, budget, history):
    """(repeated turns, new turns) of each window, by walking over the turns."""
    out, first, start = [], 0, 0
    for i in range(1, len(sizes)):
        if sum(sizes[first : i + 1]) + (system if start else 0) > budget:
            out.append((first, start, i))
            start = first = i
            least = 1 if system else 0
            while first > least and sum(sizes[first - 1 : i]) <= history and sum(sizes[first - 1 : i + 1]) + system <= budget:
                first -= 1
    return [*out, (first, start, len(sizes))]


def test_windows_keep_the_system_turn_and_some_history(spark):
    rng = random.Random(2)
    data = [(c, t, "system" if t == 0 and c % 2 else "assistant", f"{c}.{t}" + "x" * rng.choice([5, 20, 60, 150]), 0, "") for c in range(30) for t in range(25)]
    size = lambda text: F.char_length(text)
    found = defaultdict(list)
    windows = chat.format_conversations(spark.createDataFrame(data, SCHEMA), budget=300, history=90, tokens=size)
    for r in windows.select("*", chat.read_turns(F.col("text")).alias("turns")).orderBy("conv_id", "window").collect():
        found[r.conv_id].append((r.repeated, [t.text for t in r.turns], r.tokens, len(r.targets)))
    for c in range(30):
        texts = [x[3] for x in data if x[0] == c]
        opening = texts[:1] if c % 2 else []
        want = []
        for first, start, end in plain_windows([len(t) for t in texts], sum(map(len, opening)), 300, 90):
            shown = (opening if start else []) + texts[first:end]
            want.append((len(shown) - (end - start), shown, sum(map(len, shown)), end - start - (not start and len(opening))))
        assert found[c] == want
        assert all(w[2] <= 300 or len(w[1]) - w[0] == 1 for w in want)


def test_long_conversations_keep_their_system_turn_in_every_section(spark, monkeypatch):
    monkeypatch.setattr(chat, "SECTION", 10)
    data = [(1, t, "user" if t else "system", f"t{t}", 0, "") for t in range(35)]
    found = chat.format_conversations(spark.createDataFrame(data, SCHEMA)).select("section", "repeated", chat.read_turns(F.col("text"))["text"].alias("t"))
    got = sorted((r.section, r.repeated, r.t[:2], len(r.t)) for r in found.collect())
    assert got == [(0, 0, ["t0", "t1"], 10), (1, 1, ["t0", "t10"], 11), (2, 1, ["t0", "t20"], 11), (3, 1, ["t0", "t30"], 6)]


def test_no_conversations(spark):
    assert chat.format_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
