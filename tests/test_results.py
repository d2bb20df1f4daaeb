"""Question results, response sheets, item history and the NPS view after a sync."""

import csv
import glob
import io
import json
import math
import os
from collections import defaultdict
from urllib.parse import unquote

import pytest
from pyspark.sql import functions as F

from formlake import jobs
from formlake.plans import nps

FOLDERS = ["sf0.001", "odd"]


def _object(text):
    """Members of a JSON object in order, or None."""
    try:
        pairs = json.loads(text, object_pairs_hook=lambda p: ("object", p))
    except (TypeError, ValueError):
        return None
    return pairs[1] if isinstance(pairs, tuple) else None


def _number(text):
    try:
        value = float(text)
    except (TypeError, ValueError):
        return None
    return value if math.isfinite(value) else None


@pytest.mark.parametrize("folder", FOLDERS)
def test_question_results_match_row_by_row_counts(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    read = lambda name: spark.read.parquet(f"{d}/{name}.parquet").collect()
    submitted = {r.id for r in read("stored_responses") if r.submitted is not None}
    gave, answered = defaultdict(set), defaultdict(set)
    for a in read("stored_answers"):
        if a.response not in submitted:
            continue
        options = []
        if a.data_type_hint in ("choice", "choices"):
            options = [(k, None) for k, _ in _object(a.answer) or []]
        elif a.data_type_hint == "boolean" and a.answer is not None:
            options = [(a.answer, None)]
        elif a.data_type_hint == "number" and _number(a.answer) is not None:
            options = [(None, _number(a.answer))]
        for option in options:
            gave[(a.form, a.field, a.data_type_hint, *option)].add(a.response)
            answered[(a.form, a.field)].add(a.response)
    expected = {k: (len(v), len(answered[k[:2]])) for k, v in gave.items()}
    rows = jobs.question_results(spark, d).collect()
    assert len(rows) == len(expected) > 0
    assert {(r.form, r.field, r.hint, r.option, r.value): (r.responses, r.answered)
            for r in rows} == expected


ANSWER = "id string, form string, response string, sequence int, field string, data_type_hint string, answer string"
ITEM = "id string, form string, position int, name string, type string, title string"


@pytest.fixture(scope="module")
def small(spark):
    """Made-up answers to one form."""
    answers = spark.createDataFrame([
        ("a1", "F", "r1", 0, "q1", "choices", '{"x":"Red","y":"Blue, \\"dark\\"","other":"Teal"}'),
        ("a2", "F", "r1", 1, "q2", "number", "8"),
        ("a3", "F", "r1", 2, "q2", "number", "9"),
        ("a4", "F", "r1", 3, "gone", "text", "old"),
        ("a5", "F", "r2", 0, "q1", "choice", "{}"),
        ("a6", "F", "r2", 1, "q2", "number", "8.0"),
        ("a7", "F", "r2", 2, "q3", "text", ' two\nlines, "quoted" '),
        ("a8", "F", "r3", 0, "q1", "choices", '{"x":"Crimson","other":"Pink"}'),
        ("a9", "F", "r4", 0, "q2", "number", "NaN"),
        ("b1", "F", "r4", 1, "q1", "choice", "not json")], ANSWER)
    day = "timestamp_ntz '2024-01-01 10:00:00'"
    responses = spark.sql(f"""select * from values ('r1', 'F', {day}, {day}), ('r2', 'F', {day}, {day}),
        ('r3', 'F', {day}, {day}), ('r4', 'F', {day}, {day}), ('r5', 'F', {day}, null),
        ('r6', 'E', {day}, null) as t(id, form, landed, submitted)""")
    items = spark.createDataFrame([
        ("q2", "F", 2, "score", "number", "Score?"), ("q1", "F", 1, "colour", None, "Colour?"),
        ("g", "F", 0, "group", "group", "Group"), ("q3", "F", 3, "say, \"why\"", "text", "Why?")], ITEM)
    return responses, answers, items


def _sheets(folder):
    """Form to the CSV rows of its parts, put together in name order."""
    sheets = {}
    for path in glob.glob(f"{folder}/form=*"):
        text = "".join(open(p, encoding="utf-8", newline="").read() for p in sorted(glob.glob(f"{path}/part-*")))
        sheets[unquote(os.path.basename(path)[5:])] = list(csv.reader(io.StringIO(text, newline="")))
    return sheets
