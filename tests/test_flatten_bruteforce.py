"""Flattening jobs agree with the row-by-row Python rules on small tables."""

import datetime as dt
import os

import pytest

from formlake import jobs
from tests import bruteforce as B
from tests.compare import assert_same_rows, rows_of_spark

SETS = ["sf0.001", "odd"]

CASES = {
    "scan_forms": (jobs.scan_forms, B.scan_forms),
    "forms_flatten": (jobs.forms_flatten, B.forms_flatten),
    "forms_workspace": (jobs.forms_workspace, B.forms_workspace),
    "form_items": (jobs.form_items, B.form_items),
    "responses_flatten": (jobs.responses_flatten, B.responses_flatten),
    "responses_submission_state": (jobs.responses_submission_state, B.submission_states),
    "answers_flatten": (jobs.answers_flatten, B.answers_flatten),
    "answers_choice_text": (jobs.answers_choice_text, B.answers_choice_text),
    "late_arrivals": (jobs.late_arrivals, B.late_arrivals),
    "quarantine_response_docs": (jobs.quarantine_response_docs, B.quarantine),
}


@pytest.mark.parametrize("sf", SETS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_bruteforce(spark, data_root, name, sf):
    d = os.path.join(data_root, sf)
    job, brute = CASES[name]
    assert_same_rows(rows_of_spark(job(spark, d)), [tuple(r) for r in brute(d)], name)


@pytest.mark.parametrize("sf", SETS)
def test_scan_form_definitions(spark, data_root, sf):
    d = os.path.join(data_root, sf)
    expected = [(form, fetched, body) for form, (fetched, body) in B.definitions(d).items()]
    assert_same_rows(rows_of_spark(jobs.scan_form_definitions(spark, d)), expected,
                     "scan_form_definitions")


@pytest.mark.parametrize("sf", SETS)
def test_dedupe_responses(spark, data_root, sf):
    d = os.path.join(data_root, sf)
    expected = [(rid, copies, p["fetch_id"], pos, B.submitted_of(doc))
                for rid, (_, (p, pos, doc), copies) in B.chosen(d).items()]
    assert_same_rows(rows_of_spark(jobs.dedupe_responses(spark, d)), expected,
                     "dedupe_responses")


@pytest.mark.parametrize("sf", SETS)
def test_reconcile_rows_left_side(spark, data_root, sf):
    d = os.path.join(data_root, sf)
    left = B.answers_flatten(d, dt.datetime(2025, 1, 1))
    got = jobs.reconcile_rows(spark, d).where("side <> 'right_only'")
    total = sum(r["n"] for r in got.where("side = 'left_only'").collect())
    assert total <= len(left)


@pytest.mark.parametrize("sf", SETS)
def test_item_parts_partition_form_items(spark, data_root, sf):
    d = os.path.join(data_root, sf)
    hidden = rows_of_spark(jobs.items_hidden(spark, d))
    fields = rows_of_spark(jobs.items_fields(spark, d))
    children = rows_of_spark(jobs.items_group_children(spark, d))
    assert_same_rows(hidden + fields + children, [tuple(r) for r in B.form_items(d)], "parts")
    assert all(r[6] == "hidden" and r[1] is None and r[4] == r[7] for r in hidden)
    assert all(r[1] is None and r[5] is None for r in fields)
    assert all(r[1] is not None and r[5] is not None for r in children)


@pytest.mark.parametrize("sf", SETS)
def test_answer_parts_partition_answers(spark, data_root, sf):
    d = os.path.join(data_root, sf)
    parts = {name: rows_of_spark(getattr(jobs, name)(spark, d))
             for name in ("answers_hidden", "answers_scalar", "answers_choice",
                          "answers_multi_choice")}
    every = [r for rows in parts.values() for r in rows]
    assert_same_rows(every, [tuple(r) for r in B.answers_flatten(d)], "parts")
    assert all(r[5] == "hidden" for r in parts["answers_hidden"])
    assert all(r[5] not in ("hidden", "choice", "choices") for r in parts["answers_scalar"])
    assert all(r[5] == "choice" for r in parts["answers_choice"])
    assert all(r[5] == "choices" for r in parts["answers_multi_choice"])
