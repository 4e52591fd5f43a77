"""Conversation repair, prefix trie and token counts against brute-force versions."""

import hashlib
import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from shopper_analytics.llm.conversation_repair import repair_conversations, repair_report
from shopper_analytics.llm.prefix_trie import Parentheses, member_digests, prefix_trie
from shopper_analytics.llm.token_counts import count_tokens

TURNS = "conv_id long, turn long, role string, text string, chunk string, said string"
NEXT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}


def _inserted(best):
    for _ in range(4):
        for state, (cost, audit, turns) in list(best.items()):
            for role in ("user", "assistant"):
                way = (cost + 5, audit + "I", [*turns, (role, "")])
                _put(best, NEXT.get((state, role[0])), way)
    return best


def _put(best, state, way):
    if state is not None and (state not in best or way[:2] < best[state][:2]):
        best[state] = way


def cheapest_repair(turns):
    """All repairs tried turn by turn, the cheapest and first by name kept for each state."""
    best, seen, faults = _inserted({0: (0, "", [])}), set(), []
    for role, text in turns:
        end = text.rstrip(" \t\n\x0b\x0c\r")[-1:]
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else None)
        seen.add((role, text))
        found, extra = {}, 5 * (faults[-1] == "truncated")
        for state, (cost, audit, kept) in best.items():
            _put(found, state, (cost + 2, audit + "D", kept))
            if faults[-1] not in ("blank", "duplicate"):
                _put(found, NEXT.get((state, role[:1])), (cost + extra, audit + "K", [*kept, (role, text)]))
                for new in ("user", "assistant"):
                    _put(found, NEXT.get((state, new[0])), (cost + extra + 1, audit + "R", [*kept, (new, text)]))
        best = _inserted(found)
    cost, audit, kept = min((best[state] for state in (0, 3) if state in best), key=lambda way: way[:2])
    initials = [role[:1] for role, _ in turns]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False))
    digest = hashlib.sha256("\n".join(f"{role}:{text}" for role, text in kept).encode()).hexdigest()
    return (*(faults.count(name) for name in ("blank", "duplicate", "truncated")), illegal, cost, audit, digest)


@pytest.fixture(scope="module")
def conversations():
    """Made-up chats with faults of every kind, one of them long."""
    draw = random.Random(5)
    roles, texts = ["user", "assistant", "user", "assistant", "system", "tool", ""], ["a.", "b!", "c", " \t", "", "dd. ", "e?", "f\n.", "g.", "é."]
    found = {conv: [(draw.choice(roles), draw.choice(texts)) for _ in range(draw.randint(1, 14))] for conv in range(200)}
    found[900] = [(draw.choice(roles), f"turn {i}{draw.choice('.,')}") for i in range(700)]
    return found


@pytest.mark.parametrize("chunk_turns", [2, 5, 256])
def test_repairs_are_the_cheapest(spark, conversations, chunk_turns):
    rows = [(conv, i, *turn, "clash", "clash") for conv, turns in conversations.items() for i, turn in enumerate(turns)]
    report = repair_report(repair_conversations(spark.createDataFrame(rows, TURNS), chunk_turns))
    found = {row["conv_id"]: tuple(row)[2:] for row in report.collect()}
    assert found == {conv: cheapest_repair(turns) for conv, turns in conversations.items()}


def test_repair_of_null_repeated_and_missing_rows(spark):
    # Made-up turns: a null turn comes first, a null text is blank, the same row stands three times.
    rows = [(1, 4, "assistant", "yes."), (1, None, "user", "well?"), (1, 9, None, None), (2, 0, "user", "hi."), (2, 0, "user", "hi."), (2, 0, "user", "hi."), (None, 1, "user", "lost.")]
    edits = repair_conversations(spark.createDataFrame([(*row, "clash", "clash") for row in rows], TURNS))
    kept = edits.where("conv_id = 1").orderBy("chunk", "at").select("edit", "turn", "role", "text", "fault").collect()
    assert [tuple(row) for row in kept] == [("K", None, "user", "well?", None), ("K", 4, "assistant", "yes.", None), ("D", 9, None, None, "blank")]
    report = {row["conv_id"]: row for row in repair_report(edits).collect()}
    assert set(report) == {1, 2}
    assert (report[1]["gaps"], report[1]["cost"], report[1]["audit"]) == (4, 2, "KKD")
    assert (report[2]["duplicate"], report[2]["cost"], report[2]["audit"]) == (2, 6, "DDD")
    assert repair_report(repair_conversations(spark.createDataFrame([], TURNS))).count() == 0


def trie_nodes(conversations):
    """Every beginning with its members, worked out one by one."""
    members, below, found = defaultdict(list), defaultdict(list), {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    for start in members:
        if start:
            below[start[:-1]].append(start)
    for start in sorted(members, key=len, reverse=True):
        ends = ",".join(str(conv) for conv in sorted(members[start]) if len(conversations[conv]) == len(start))
        own = (len(members[start]) - 1) * len(start[-1][1]) if start else 0
        leaves, saved = sum(found[child][5] for child in below[start]) or 1, own + sum(found[child][6] for child in below[start])
        parent = min(members[start[:-1]]) if start else None
        found[start] = (min(members[start]), len(start), parent, len(members[start]), len(below[start]), leaves, saved, hashlib.sha256(ends.encode()).hexdigest())
    return sorted(found.values(), key=str)


@pytest.mark.parametrize("shard_turns", [30, 1000, 100_000])
def test_trie_holds_every_beginning(spark, shard_turns):
    draw = random.Random(7)
    # Made-up chats: many short ones, one that a third of all repeat, one very long, one without turns.
    chats = {conv: [(draw.choice("ua"), draw.choice(["", "x", "yy"])) for _ in range(draw.choice([0, 1, 2, 3, 3, 5, 9]))] for conv in range(400)}
    chats |= {1000 + i: [("u", "hot"), ("a", "turn")] for i in range(200)} | {5000: [("u", "long")] * 400, 5001: []}
    rows = [(conv, i, *turn, "clash", "clash") for conv, turns in chats.items() for i, turn in enumerate(turns)]
    ids = spark.createDataFrame([(conv,) for conv in chats], "conv_id long")
    nodes, members = prefix_trie(spark.createDataFrame(rows, TURNS), ids, shard_turns)
    joined = nodes.join(member_digests(members), "node", "left").na.fill({"ends_sha256": hashlib.sha256().hexdigest()}).drop("node")
    assert sorted(map(tuple, joined.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved", "ends_sha256").collect()), key=str) == trie_nodes(chats)


def test_trie_of_null_and_no_rows(spark):
    rows = [(1, None, None, "b"), (1, 0, "user", None), (2, 7, "", "b"), (None, 0, "user", "lost")]
    nodes, _ = prefix_trie(spark.createDataFrame([(*row, "clash", "clash") for row in rows], TURNS))
    assert sorted(tuple(row) for row in nodes.select("depth", "conv_id", "n_convs", "saved").collect()) == [(0, 1, 2, 1), (1, 1, 2, 1), (2, 1, 1, 0)]
    nodes, members = prefix_trie(spark.createDataFrame([], TURNS))
    assert nodes.count() == 0 and member_digests(members).count() == 0


def test_closing_parentheses_are_found():
    draw = random.Random(3)
    signs, depth = [], 0
    for _ in range(6000):
        opens = depth == 0 or draw.random() < 0.52
        signs.append(opens)
        depth += 1 if opens else -1
    signs += [False] * depth
    stack, closes = [], {}
    for i, opens in enumerate(signs):
        if opens:
            stack.append(i)
        else:
            closes[stack.pop()] = i
    at = np.flatnonzero(signs)
    assert Parentheses(np.array(signs)).find_close(at).tolist() == [closes[i] for i in at.tolist()]


@pytest.mark.parametrize(("size", "overlap"), [(40, 20), (300, 60), (49_152, 512)])
def test_token_counts_match_whole_encodings(spark, size, overlap):
    draw = random.Random(3)
    parts = ["a", "ab cd", " ", "  ", "\n\n", "<|endoftext|>", "'re", "don't", "12345", "été", "。中文字符", "\x1c", "!!!", "😀", "\t\r\n", "  ", "x" * 30]
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 200))) for _ in range(150)]
    texts += [None, "", "a" * 3000, "中" * 2000, "word, " * 30_000, *texts[:3]]
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    docs = spark.createDataFrame([(i, text, "clash", "clash") for i, text in enumerate(texts)], "doc_id long, text string, key string, piece string")
    docs = docs.unionByName(docs.where("doc_id < 2"))
    found = sorted(map(tuple, count_tokens(docs, path, size, overlap).collect()))
    expected = [(i, len((text or "").encode()), len(tokenizer.encode(text or "", add_special_tokens=False))) for i, text in enumerate(texts)]
    assert found == sorted(expected + expected[:2])
    assert count_tokens(docs.where("false"), path).count() == 0
