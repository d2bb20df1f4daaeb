"""Operators that compare documents, against brute-force versions. All texts are made up."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from formlake.llm import repeated_passages, shingle_join


@pytest.fixture(scope="module")
def corpus(spark):
    """Random texts with exact copies, copies with a few changed words, shared
    passages, repeated rows and ids, nulls, and an extra column."""
    rng = random.Random(11)
    word = lambda: "".join(rng.choices("abcdeé", k=rng.randint(1, 5)))
    fresh = lambda n: [word() for _ in range(n)]
    passage, texts = fresh(40), []
    for _ in range(40):
        texts.append(" ".join(fresh(rng.choice([0, 1, 3, 5, 30, 120]))))
    base = fresh(200)
    for changes in [0, 0] + [1, 2, 3, 4] * 6:
        copy = list(base)
        for _ in range(changes):
            copy[rng.randrange(200)] = word()
        texts.append(" ".join(copy))
    texts += [" ".join(fresh(20) + passage + fresh(rng.randint(5, 60))) for _ in range(12)]
    rows = [(i, t, i) for i, t in enumerate(texts)]
    rng.shuffle(rows)
    rows += [(900, None, 1), (901, "", 1), (None, texts[40], 1), rows[0], (rows[1][0], "another text of this id now", 2)]
    return spark.createDataFrame(rows, "doc_id long, text string, token long").repartition(5)


def test_near_duplicate_classes(spark, corpus):
    sets, parent = [], {}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for doc_id, text, _ in corpus.collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        size = min(5, len(words))
        sets.append((doc_id, {tuple(words[i:i + size]) for i in range(len(words) - size + 1)} if words else set()))
        parent[doc_id] = doc_id
    for i, (a, x) in enumerate(sets):
        for b, y in sets[:i]:
            if None not in (a, b) and x and 100 * len(x & y) >= 80 * len(x | y):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    expected = sorted(((d, len(s), None if d is None else root(d)) for d, s in sets), key=str)
    assert len({c for _, _, c in expected}) < len(expected) - 15
    assert sorted(map(tuple, shingle_join.near_duplicates(corpus).collect()), key=str) == expected


@pytest.mark.parametrize("frequent_runs", [repeated_passages.FREQUENT_RUNS, 5])
def test_repeated_passages_are_removed(spark, corpus, frequent_runs):
    rows = [(1 << 62 if d is None else d, d, (t or "").encode()) for d, t, _ in corpus.collect()]
    first, expected = {}, []
    for order, _, data in rows:
        for i in range(len(data) - 49):
            first[data[i:i + 50]] = min(order, first.get(data[i:i + 50], order))
    for order, doc_id, data in rows:
        gone = {k for i in range(len(data) - 49) if first[data[i:i + 50]] < order for k in range(i, i + 50)}
        spans = sum(k - 1 not in gone for k in gone)
        kept = bytes(b for k, b in enumerate(data) if k not in gone)
        expected.append((doc_id, hashlib.sha256(kept).hexdigest(), len(gone), spans))
    got = repeated_passages.remove_repeats(corpus, frequent_runs=frequent_runs).withColumn("kept", F.sha2("kept", 256))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(expected, key=str)


def test_passages_without_partly_repeated_strings(spark):
    rng = random.Random(5)
    text = lambda n: "".join(rng.choices("abcdefghij ", k=n))
    same, phrase = text(300), text(30)
    for texts, removed in (([same, same], [0, 300]), ([text(90) + phrase + text(90) for _ in range(2)], [0, 0])):
        docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
        assert [r.n_removed for r in repeated_passages.remove_repeats(docs).orderBy("doc_id").collect()] == removed


def test_anchors_take_five_bytes():
    """Most of the disk that the search needs goes to anchors."""
    data = np.random.default_rng(3).integers(97, 123, 5000, dtype=np.uint8)
    [(_, first, anchors)] = repeated_passages.string_anchors(data, np.array([0, 5000]), 50)
    assert len(np.unique(anchors[:-1])) == len(first) - 1 > 100 and not (anchors & 0xFFFFFF).any()
