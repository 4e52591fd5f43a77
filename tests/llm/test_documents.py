"""Document operators against brute-force versions on small rows that hold odd cases."""

import hashlib
import os
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopper_analytics.llm import similarity_join
from shopper_analytics.llm.components import connected_components
from shopper_analytics.llm.exact_dedup import exact_duplicates
from shopper_analytics.llm.line_dedup import LineRuns, drop_repeated_lines
from shopper_analytics.llm.mixing import mix_sources
from shopper_analytics.llm.packing import best_fit, pack_documents
from shopper_analytics.llm.similarity_join import near_duplicate_classes

SCHEMA = "doc_id long, text string, source string, digest string, copies int, hub string"
LONG = " ".join(f"w{i % 997}x{i // 7}" for i in range(30_000))
BASE = " ".join(f"term{i}" for i in range(60))
# Made-up texts: copies that differ in white space, near copies, shared lines, empty and very long ones.
TEXTS = {
    1: None, 2: "", 3: "  \n\t", 4: "one two", 5: "ONE two", 6: "one \t two", 7: BASE, 8: BASE.upper(), 9: BASE + " more", 10: BASE.replace("term30", "other"),
    11: LONG, 12: LONG + " end", 13: "A shared line here\nown 13\n a SHARED line here ", 14: "a shared line here\nshort\nshort", 15: "x\nshort\nA shared line here",
    16: "Éa éa 's <|endoftext|> 12,5 ...", 17: "one two", 18: "　", 19: "a\x1cb c", 20: " ".join(f"term{i}" for i in range(30, 90)),
}


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, None if i % 5 == 0 else f"s{i % 3}", "clash", i, "clash") for i, text in TEXTS.items()]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.where("false")


def test_exact_duplicates(docs, nothing):
    groups = defaultdict(list)
    for i, text in TEXTS.items():
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(i)
    expected = {(i, min(ids), len(ids), i == min(ids), hashlib.sha256(t.encode()).hexdigest()) for t, ids in groups.items() for i in ids}
    found = exact_duplicates(docs.repartition(20), fan_in=2)
    assert {tuple(r) for r in found.collect()} == expected
    assert exact_duplicates(nothing).count() == 0


def test_exact_duplicates_of_repeated_rows_and_missing_ids(spark):
    rows = spark.createDataFrame([(None, "a"), (5, "a"), (5, "a"), (None, "b")], "doc_id long, text string")
    found = sorted(map(tuple, exact_duplicates(rows).select("doc_id", "keep_id", "group_size", "kept").collect()), key=str)
    assert found == [(5, 5, 3, True), (5, 5, 3, True), (None, 5, 3, False), (None, None, 1, True)]


def test_repeated_lines(docs, nothing):
    def key(line):
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\v\f\r"))

    first = {}
    for i, text in TEXTS.items():
        for line in (text or "").split("\n"):
            first.setdefault(key(line), i)
    expected = {}
    for i, text in TEXTS.items():
        lines = (text or "").split("\n")
        kept = [line for line in lines if len(key(line)) < 10 or first[key(line)] == i]
        expected[i] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    for batches in (1, 6):
        assert {r[0]: tuple(r)[1:] for r in drop_repeated_lines(docs, batches=batches).collect()} == expected
    assert drop_repeated_lines(nothing).count() == 0


def test_later_lines_meet_merged_runs(spark, monkeypatch):
    add, merged = LineRuns.add, []
    monkeypatch.setattr(LineRuns, "add", lambda runs, lines: (merged.append(any(runs.levels[1:])), add(runs, lines))[1])
    rows = [(i, f"a line that all hold\nline of document {i}\nline of pair {i % 20}") for i in range(40)]
    found = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["n_dropped"] for r in found} == {i: (i > 0) + (i >= 20) for i in range(40)}
    assert any(merged)


def test_near_duplicate_classes(docs, nothing):
    sets = {}
    for i, text in TEXTS.items():
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
        sets[i] = {tuple(words[j : j + 5]) for j in range(max(1, len(words) - 4))} if words else set()
    classes = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) > 0:
                    classes[a] = classes[b] = min(classes[a], classes[b])
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicate_classes(docs).collect()}
    assert found == {i: (len(sets[i]), classes[i]) for i in sets}
    assert near_duplicate_classes(nothing).count() == 0


def test_large_groups_lose_no_link_and_take_work_in_proportion(spark, monkeypatch):
    # Made-up near copies: most differ from the first in one word, some form classes of their own that touch the others or not.
    draw = np.random.default_rng(6)
    base, texts = [f"term{i}" for i in range(60)], {}
    for i in range(400):
        changed = list(base)
        for at in draw.choice(60, 1 if i % 10 else int(draw.integers(1, 5)), replace=False) if i else ():
            changed[at] = f"other{draw.integers(0, 50)}"
        texts[i] = " ".join(changed)
    sets = {i: {tuple(text.split()[j : j + 5]) for j in range(56)} for i, text in texts.items()}
    classes = {i: i for i in sets}
    links = [(a, b) for a in sets for b in range(a) if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    while any(classes[a] != classes[b] for a, b in links):
        for a, b in links:
            classes[a] = classes[b] = min(classes[a], classes[b])
    assert len(set(classes.values())) > 1

    grouped, by_group = [], similarity_join._by_group
    monkeypatch.setattr(similarity_join, "_by_group", lambda rows, *rest: (grouped.append(rows), by_group(rows, *rest))[1])
    monkeypatch.setattr(similarity_join, "GROUP_ROWS", 20)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert {r["doc_id"]: r["component_id"] for r in near_duplicate_classes(docs).collect()} == classes

    grouped.clear()
    same = spark.range(1, 3000).selectExpr("id AS doc_id", f"concat('{' '.join(base)} own', id) AS text")
    found = near_duplicate_classes(same)
    assert found.where("component_id <> 1").count() == 0 and found.count() == 2999
    assert sum(rows.count() for rows in grouped) < 4 * 2999  # 150 blocks that all met each other would be 150 times as many


def test_components_of_a_long_chain(spark):
    chain = spark.range(1, 60).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    odd = spark.createDataFrame([(100, 100), (None, 3), (200, 201), (200, 201)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(chain.unionByName(odd)).collect()}
    assert found == {**{i: 1 for i in range(1, 61)}, 200: 200, 201: 200}


def test_mix_meets_targets_and_repeats(spark, nothing):
    rows = [(i, "w " * (1 + i * i % 400), ["a", "b", None, "a"][i % 4]) for i in range(4000)] + [(9000, None, "c"), (9001, " ", "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mix = mix_sources(docs).toPandas()
    per_source = mix.groupby("source", dropna=False).agg({"size": "sum", "source_size": "first", "target": "first", "taken": "sum"})
    assert (per_source["size"] == per_source["source_size"]).all()
    assert ((per_source["taken"] - per_source["target"]).abs() <= 0.001 * per_source["target"]).all()
    assert abs(per_source["target"].sum() - 1.5 * mix["size"].sum()) < 1
    assert (per_source["target"] <= 2 * per_source["size"]).all() and set(mix["copies"]) <= {0, 1, 2}
    again = mix_sources(docs.repartition(7)).toPandas()
    assert mix.set_index("doc_id")["taken"].sort_index().equals(again.set_index("doc_id")["taken"].sort_index())
    assert mix_sources(nothing).count() == 0


def test_targets_match_shares_handed_out_step_by_step(spark):
    # Source b is small and gets more than twice its words at first, so the others share the rest.
    sizes = {"a": 9000, "b": 500, "c": 7000, "d": 2000, None: 6000}
    rows = [(1000 * n + i, "w " * 10, source) for n, (source, size) in enumerate(sizes.items()) for i in range(size // 10)]
    weights = dict(zip(["a", "b", "c", "d", None], [3, 1, 2, 3, 1], strict=True))
    left, targets = 1.5 * sum(sizes.values()), {}
    while over := {s: 2 * sizes[s] for s in weights if s not in targets and left * weights[s] / sum(weights[o] for o in weights if o not in targets) > 2 * sizes[s]}:
        targets |= over
        left -= sum(over.values())
    open_weights = sum(weights[s] for s in weights if s not in targets)
    targets |= {s: left * weights[s] / open_weights for s in weights if s not in targets}
    mix = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    found = {r["source"]: (r["target"], r["taken"]) for r in mix.groupBy("source").agg(F.first("target").alias("target"), F.sum("taken").alias("taken")).collect()}
    assert {s: target for s, (target, _) in found.items()} == pytest.approx(targets)
    assert all(abs(taken - target) <= 20 for target, taken in found.values())


def test_best_fit_uses_the_tightest_open_bin():
    assert best_fit([6, 5, 4, 5, 3], 10, 8) == ([0, 1, 0, 1, 2], [0, 0, 6, 5, 0])
    # With one open bin, the fuller of two closes.
    assert best_fit([6, 5, 4, 5], 10, 1) == ([0, 1, 1, 2], [0, 0, 5, 0])


def test_packed_pieces_hold_the_tokens(docs, nothing):
    import zlib

    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, expected = Tokenizer.from_file(path), set()
    for i, text in TEXTS.items():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        for piece, start in enumerate(range(0, len(ids), 2048)):
            expected.add((i, piece, start, len(ids[start : start + 2048]), zlib.crc32(ids[start : start + 2048].tobytes())))
    found = pack_documents(docs, path).toPandas()
    assert set(found[["doc_id", "piece", "start", "length", "ids_crc32"]].itertuples(index=False, name=None)) == expected
    ordered = found.sort_values(["sequence_id", "offset"])
    ends = ordered.groupby("sequence_id")["length"].cumsum()
    assert (ends - ordered["length"] == ordered["offset"]).all() and ends.max() <= 2048
    assert pack_documents(nothing, path).count() == 0
