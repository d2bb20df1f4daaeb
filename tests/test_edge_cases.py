"""Edge cases of flattening, keys and values.  All documents are made up for the test."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from formlake.functions.keys import row_key, shake256_b85_text
from formlake.functions.values import python_number_text, wall_clock, wall_clock_text
from formlake.operators.answers import answers_flatten
from formlake.operators.responses import (choose_documents, prepared_documents,
                                          responses_submission_state, responses_table)
from formlake.plans import nps as P
from formlake.sources.landed import scan_form_definitions, scan_responses
from tests.pages import number, response, response_pages

# Keys of known inputs (first 20 bytes of SHAKE-256, base85).
KEY_VECTORS = {
    "F1hiddenutm": "Q%;nZT06_u658w?(>{|f(vX6s",
    "F1r1utm": "&DYtnWgn8|syJrnr|&9f+8Z6g",
    "F1r1q1": "UR>|2d&v!A3P$L*mLt^7a%Vgb",
    "F1r1q2": "@89tk=i!fGH!~??qS%v7Afj+i",
}


def _answers(spark, docs, form="F1"):
    pages = response_pages(spark, [{"form": form, "items": docs}])
    return answers_flatten(choose_documents(prepared_documents(scan_responses(pages))))


def _responses(spark, docs, form="F1"):
    pages = response_pages(spark, [{"form": form, "items": docs}])
    return responses_table(choose_documents(prepared_documents(scan_responses(pages))))


def test_key_vectors(spark):
    df = spark.createDataFrame([(k,) for k in KEY_VECTORS], "t string")
    got = {r.t: r.k for r in df.select("t", row_key(F.col("t")).alias("k")).collect()}
    assert got == KEY_VECTORS
    assert all(shake256_b85_text(k) == v for k, v in KEY_VECTORS.items())


def test_sha_scheme_is_native(spark):
    df = spark.createDataFrame([("F1r1q1",)], "t string")
    key = df.select(row_key(F.col("t"), scheme="sha256_hex").alias("k")).first().k
    assert len(key) == 64


@pytest.mark.parametrize("text,expected", [
    ("2020-06-01T10:00:00-03:00", dt.datetime(2020, 6, 1, 10, 0, 0)),
    ("2020-06-01T10:00:00Z", dt.datetime(2020, 6, 1, 10, 0, 0)),
    ("2020-06-01T10:00:00.250+05:30", dt.datetime(2020, 6, 1, 10, 0, 0, 250000)),
    ("0001-01-01T00:00:00Z", dt.datetime(1, 1, 1)),
    ("not a time", None),
])
def test_wall_clock(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(wall_clock(F.col("t")).alias("w")).first().w == expected


@pytest.mark.parametrize("raw,expected", [
    ("9", "9"), ("8.5", "8.5"), ("1.2345678E7", "12345678.0"), ("1.0E-4", "0.0001"),
    ("1.0E-5", "1e-05"), ("1.5E-7", "1.5e-07"), ("1.0E16", "1e+16"), ("-2.5E8", "-250000000.0"),
    ("1.0E22", "1e+22"), ("123.0", "123.0"),
])
def test_number_text_matches_shortest_repr(spark, raw, expected):
    df = spark.createDataFrame([(raw,)], "t string")
    assert df.select(python_number_text(F.col("t")).alias("x")).first().x == expected
    assert repr(float(raw)) == expected or raw == expected


def test_wall_clock_text(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 2, 3, 4, 5),),
                                (dt.datetime(2024, 1, 2, 3, 4, 5, 120),)], "t timestamp_ntz")
    assert [r.x for r in df.select(wall_clock_text(F.col("t")).alias("x")).collect()] == [
        "2024-01-02 03:04:05", "2024-01-02 03:04:05.000120"]


def test_null_answers_make_abandoned_but_keep_hidden(spark):
    docs = [response("r1", "2020-06-01T10:00:00Z", "2020-06-01T10:01:00Z", None,
                     {"utm": "mail"}),
            response("r2", "2020-06-01T10:00:00Z", "2020-06-01T10:01:00Z", "absent"),
            response("r3", "2020-06-01T10:00:00Z", "2020-06-01T10:01:00Z", [])]
    resp = {r.id: r.submitted for r in _responses(spark, docs).collect()}
    assert resp["r1"] is None
    assert resp["r2"] == resp["r3"] == dt.datetime(2020, 6, 1, 10, 1)
    answers = _answers(spark, docs).collect()
    assert [(a.response, a.data_type_hint, a.answer) for a in answers] == [("r1", "hidden", "mail")]
    assert answers[0].id == KEY_VECTORS["F1r1utm"]
    assert answers[0].field == KEY_VECTORS["F1hiddenutm"]


def test_answers_state(spark):
    docs = [response("r1", "2020-06-01T10:00:00Z", "2020-06-01T10:01:00Z", None),
            response("r2", "2020-06-01T10:00:00Z", None, "absent"),
            response("r3", "2020-06-01T10:00:00Z", None, []),
            response("r4", "2020-06-01T10:00:00Z", None, [number("q1", 3)])]
    pages = response_pages(spark, [{"form": "F1", "items": docs}])
    states = {r.response_id: r.answers_state
              for r in responses_submission_state(scan_responses(pages)).collect()}
    assert states == {"r1": "null", "r2": "absent", "r3": "empty", "r4": "list"}


def _value(spark, answer):
    doc = response("r1", "2020-06-01T10:00:00Z", "2020-06-01T10:01:00Z", [answer])
    return _answers(spark, [doc]).first().answer


@pytest.mark.parametrize("answer,expected", [
    ({"field": {"id": "c"}, "type": "choice", "choice": {"id": "a", "label": "ç", "other": "x"}},
     '{"a":"ç","other":"x"}'),
    ({"field": {"id": "c"}, "type": "choices", "choices": {"ids": ["a", "b"], "labels": ["A"]}},
     '{"a":"A"}'),
    ({"field": {"id": "c"}, "type": "choice", "choice": {"id": "a"}}, "{}"),
    ({"field": {"id": "c"}, "type": "choice", "choice": {"other": "misc"}}, '{"other":"misc"}'),
    ({"field": {"id": "c"}, "type": "choices",
      "choices": {"ids": ["a", "b", "a"], "labels": ["A", "B", "Z"], "other": "o"}},
     '{"a":"Z","b":"B","other":"o"}'),
    ({"field": {"id": "c"}, "type": "choices", "choices": {"ids": ["a"], "labels": [" 😀 "]}},
     '{"a":" 😀 "}'),
    ({"field": {"id": "b"}, "type": "boolean", "boolean": True}, "True"),
    ({"field": {"id": "b"}, "type": "boolean", "boolean": False}, "False"),
    ({"field": {"id": "n"}, "type": "number", "number": 8.5}, "8.5"),
    ({"field": {"id": "n"}, "type": "number", "number": 10}, "10"),
    ({"field": {"id": "t"}, "type": "text", "text": " a\tb\n "}, " a\tb\n "),
    ({"field": {"id": "t"}, "type": "text", "text": None}, None),
    ({"field": {"id": "t"}, "type": "email"}, None),
    ({"field": {"id": "p"}, "type": "payment",
      "payment": {"amount": "1.00", "name": "Ana 😀", "success": True}},
     '{"amount":"1.00","name":"Ana 😀","success":true}'),
])
def test_answer_values(spark, answer, expected):
    assert _value(spark, answer) == expected


def test_sequence_and_repeated_field(spark):
    doc = response("r1", "2020-06-01T10:00:00Z", "2020-06-01T10:01:00Z",
                   [number("q1", 1), number("q2", 2), number("q1", 3)], {"a": "1", "b": None})
    rows = [(r.sequence, r.data_type_hint, r.answer) for r in
            _answers(spark, [doc]).orderBy("sequence").collect()]
    assert rows == [(0, "hidden", "1"), (1, "hidden", None), (2, "number", "1"),
                    (3, "number", "2")]


def test_prefers_submitted_then_earliest_fetch(spark):
    early = response("r1", "2020-06-01T10:00:00Z", None, "absent")
    late = response("r1", "2020-06-01T10:00:00Z", "2020-06-05T10:00:00Z", [number("q1", 9)])
    pages = response_pages(spark, [{"form": "F1", "items": [early], "completed": False},
                                   {"form": "F1", "items": [late, late]}])
    rows = choose_documents(prepared_documents(scan_responses(pages))).collect()
    assert len(rows) == 1
    assert (rows[0].copies, rows[0].fetch_id, rows[0].pos) == (3, 1001, 0)
    assert rows[0].submitted == dt.datetime(2020, 6, 5, 10)


def test_invalid_documents_are_flagged(spark):
    docs = ['{"response_id": "r1", "landed_at": "2020-06-01T10:00:00Z"', '[1, 2]',
            {"token": "x"}, response("r2", "2020-06-01T10:00:00Z")]
    pages = response_pages(spark, [{"form": "F1", "items": docs}, {"form": "F1", "items": None}])
    flags = [r.valid for r in scan_responses(pages).orderBy("pos").collect()]
    assert flags == [False, False, False, True]


def test_response_without_answers_appears_once_in_super_answers(spark):
    responses = spark.createDataFrame(
        [("r1", "F1", None, dt.datetime(2020, 6, 1), None, "ua", "ref")],
        "id string, form string, ip_address string, landed timestamp_ntz, "
        "submitted timestamp_ntz, agent string, referer string")
    empty_answers = spark.createDataFrame(
        [], "id string, form string, response string, sequence int, field string, "
            "data_type_hint string, answer string")
    items = spark.createDataFrame([], "id string, parent_id string, form string, position int, "
                                      "name string, parent_name string, type string, "
                                      "title string, description string")
    forms = spark.createDataFrame([("F1", None, None, None, "T", None)],
                                  "id string, workspace string, updated timestamp_ntz, "
                                  "url string, title string, description string")
    rows = P.super_answers(empty_answers, responses, items, forms).collect()
    assert len(rows) == 1 and rows[0].id is None and rows[0].form_title == "T"


def test_running_sums_match_plain_window_with_a_hot_key(spark):
    from pyspark.sql import Window

    from formlake.functions.frames import running_sums
    # Made-up events: key "hot" holds most rows, spread over many minutes.
    rows = [("hot" if i % 5 else f"k{i % 7}", dt.datetime(2024, 1, 1) + dt.timedelta(seconds=17 * i),
             f"e{i:05d}", i % 3) for i in range(3000)]
    df = spark.createDataFrame(rows, "key string, ts timestamp_ntz, id string, v int")
    got = running_sums(df, ["key"], [F.col("ts"), F.col("id")], ["v"],
                       segment=F.date_trunc("minute", F.col("ts")))
    w = Window.partitionBy("key").orderBy("ts", "id").rowsBetween(Window.unboundedPreceding, 0)
    want = df.withColumn("v_run", F.sum("v").over(w))
    assert sorted(got.collect()) == sorted(want.collect())


def test_short_hex_scheme(spark):
    import hashlib
    df = spark.createDataFrame([(k,) for k in KEY_VECTORS], "t string")
    got = {r.t: r.k for r in df.select("t", row_key(F.col("t"), scheme="shake256_hex10")
                                      .alias("k")).collect()}
    assert got == {k: hashlib.shake_256(k.encode()).digest(5).hex() for k in KEY_VECTORS}


def test_answers_with_other_schemes(spark):
    doc = response("r1", "2020-06-01T10:00:00Z", "2020-06-01T10:01:00Z", [number("q1", 9)],
                   {"utm": "x"})
    pages = response_pages(spark, [{"form": "F1", "items": [doc]}])
    chosen = choose_documents(prepared_documents(scan_responses(pages)))
    for scheme, width in (("sha256_hex", 64), ("shake256_hex10", 10)):
        rows = answers_flatten(chosen, scheme).orderBy("sequence").collect()
        assert [len(r.id) for r in rows] == [width, width]
        assert len(rows[0].field) == width and rows[1].field == "q1"
