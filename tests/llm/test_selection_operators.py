"""Operators that weigh or audit documents, against plain versions. All texts are made up."""

import hashlib
import math
import os
import random
import re
from collections import Counter
from itertools import permutations
from zlib import crc32

import duckdb
import pytest
from pyspark.sql import functions as F

from formlake.llm import filter_audit, target_sampling

DOCS = "doc_id long, text string, source string, rank string"


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Repeated rows, ids and texts, nulls, empty and long texts, and an extra column."""
    rng = random.Random(5)
    word = lambda: rng.choice(["river", "Bridge", "é", "OLD", "x1", "été", "a-b", "\x00", "und", "#"]) + rng.choice("abcdef ")
    texts = [" ".join(word() for _ in range(rng.choice([0, 1, 5, 19, 20, 60, 90]))) for _ in range(150)]
    rows = [(i, rng.choice(texts), rng.choice(["a", "b", None]), "x") for i in range(150)]
    rows += [(150, None, "a", None), (151, "", "", None), (None, texts[3], "a", None), (152, "word " * 70_000, "b", None)]
    return spark.createDataFrame(rows + rows[:4] + [(7, texts[9], "a", "x")], DOCS).repartition(6)


def test_filter_orders_match_a_walk_through_each_order(spark, odd_docs):
    labels = [(i, i % 3 == 0, i % 7 == 0) for i in range(0, 150, 2)] + [(0, 0, 1), (2, None, None), (None, 1, 1)]
    labels = [(i, None if a is None else int(a), None if b is None else int(b)) for i, a, b in labels]
    docs = [(r.doc_id, r.text or "", r.source or "") for r in odd_docs.collect()]
    good, toxic = ({i for i, *marks in labels if marks[k] and i is not None} for k in (0, 1))
    judged = []
    for i, text, part in docs:
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        judged.append((i, part, {
            "A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
            "E": i is not None and any(t == text and j is not None and j < i for j, t, _ in docs)}))
    expected, shapley = {}, Counter()
    for order in map("".join, permutations("ABCDE")):
        for part in {p for _, p, _ in judged}:
            left = own = [(i, f) for i, p, f in judged if p == part]
            for step, letter in enumerate(order, 1):
                gone = [(i, f) for i, f in left if f[letter]]
                left = [(i, f) for i, f in left if not f[letter]]
                shapley[part, letter] += len(gone)
                expected[part, order, step] = [
                    len(left), len(gone), sum(f[letter] for _, f in own) - len(gone),
                    sum(f[letter] and sum(f.values()) == 1 for _, f in own),
                    sum(i in good for i, _ in gone), sum(i in toxic for i, _ in gone)]
    rows = filter_audit.audit_filters(
        odd_docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()
    assert len(rows) == len(expected) == 3 * 600
    for part, order, step, *counts in rows:
        assert counts == [*expected[part, order, step], shapley[part, order[step - 1]]]


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01"])
def test_filter_orders_match_sql(spark, data_root, sf):
    tables_dir, con = os.path.join(data_root, sf), duckdb.connect()
    for name in ("documents", "labels"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    got = filter_audit.filter_orders(spark, tables_dir).collect()
    assert sorted(map(tuple, got)) == sorted(con.sql(filter_audit.FILTER_ORDERS_SQL).fetchall())


def test_no_documents_have_no_filter_orders(spark, odd_docs):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit_filters(odd_docs.limit(0), labels).count() == 0


def plain_features(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return words, [crc32(f.encode()) % 10_000 for f in words + [" ".join(p) for p in zip(words, words[1:])]]


def test_drawn_documents_match_a_plain_version(spark, odd_docs, monkeypatch):
    monkeypatch.setattr(target_sampling, "WORDS_AT_ONCE", 7)  # chunks end within texts
    target = ["The river and the BRIDGE xa", "old été", None, "", "été old"]
    rows = [(r.doc_id, *plain_features(r.text)) for r in odd_docs.collect()]
    s, t = Counter(b for *_, f in rows for b in f), Counter(b for x in target for b in plain_features(x)[1])
    total_s, total_t = sum(s.values()), sum(t.values())
    gain = lambda b: math.floor(1000 * math.log(
        (t[b] + 1) * (total_s + 10_000) / ((s[b] + 1) * (total_t + 10_000))))
    scored = []
    for i, words, features in rows:
        weight = sum(map(gain, features)) // len(features) if features else 0
        h = int(hashlib.sha256(f"7:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        scored.append((len(words), i, len(features), weight, score))
    order = sorted((x for x in scored if x[0] >= 20), key=lambda x: (-x[4], x[1] is None, x[1] or 0, x[2]))
    drawn = len(order) * 25 // 100
    expected = [x[1:] + (k if k <= drawn else None,) for k, x in enumerate(order, 1)]
    expected += [x[1:] + (None,) for x in scored if x[0] < 20]
    got = target_sampling.draw_documents(
        odd_docs, spark.createDataFrame([(x,) for x in target], "text string"))
    assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert drawn > 10 and sorted(map(tuple, got.collect()), key=str) == sorted(expected, key=str)


def test_drawing_from_nothing(spark, odd_docs):
    assert target_sampling.draw_documents(odd_docs.limit(0), odd_docs.limit(0)).count() == 0
    assert target_sampling.draw_documents(odd_docs, odd_docs.limit(0)).filter("rank > 0").count() > 0
