"""Checks against the stored warehouse, compared with row-by-row Python rules."""

import datetime as dt
import os

import pytest

from formlake import jobs
from tests import bruteforce as B
from tests.compare import assert_same_rows, rows_of_spark

SETS = ["sf0.001", "odd"]


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01"])
def test_assign_keys_reproduce_stored_ids(spark, data_root, sf):
    d = os.path.join(data_root, sf)
    out = jobs.assign_keys(spark, d)
    assert out.count() > 0
    assert out.where("NOT matches").count() == 0


@pytest.mark.parametrize("sf", SETS)
def test_missing_ids(spark, data_root, sf):
    d = os.path.join(data_root, sf)
    stored = {r["id"] for r in B.table(d, "stored_responses")}
    expected = [(r[0], r[1], r[3], r[4]) for r in B.responses_flatten(d)
                if r[0] not in stored and all(v is not None for v in r)]
    assert_same_rows(rows_of_spark(jobs.missing_ids(spark, d)), expected, "missing_ids")


@pytest.mark.parametrize("sf", SETS)
def test_reconcile_after_sync(spark, data_root, sf):
    d = os.path.join(data_root, sf)
    cut = dt.datetime(2025, 1, 1)
    extract = {}
    for rid, (_, (p, pos, doc), _) in B.chosen(d, cut).items():
        meta = doc.get("metadata") if isinstance(doc.get("metadata"), dict) else {}
        extract[rid] = (p["form"], meta.get("network_id"), B.wall(doc.get("landed_at")),
                        B.submitted_of(doc), meta.get("user_agent"), meta.get("referer"))
    stored = {r["id"]: (r["form"], r["ip_address"], r["landed"], r["submitted"], r["agent"],
                        r["referer"]) for r in B.table(d, "stored_responses")}
    expected = []
    for rid in set(extract) | set(stored):
        if extract.get(rid) != stored.get(rid):
            if rid in extract:
                expected.append((rid, "extract_only", extract[rid][3]))
            if rid in stored:
                expected.append((rid, "stored_only", stored[rid][3]))
    assert_same_rows(rows_of_spark(jobs.reconcile_after_sync(spark, d)), expected,
                     "reconcile_after_sync")


@pytest.mark.parametrize("sf", SETS)
def test_stale_abandoned_visits(spark, data_root, sf):
    d = os.path.join(data_root, sf)
    seen = {}
    for p, pos, raw, doc, valid in B.documents(d):
        sub = B.submitted_of(doc) if valid else None
        if sub is not None:
            rid = doc["response_id"]
            seen[rid] = min(sub, seen.get(rid, sub))
    numbers = {}
    for a in B.table(d, "stored_answers"):
        if a["data_type_hint"] == "number":
            numbers[a["response"]] = numbers.get(a["response"], 0) + 1
    expected = [(r["id"], r["form"], seen[r["id"]], numbers.get(r["id"], 0))
                for r in B.table(d, "stored_responses")
                if r["submitted"] is None and r["id"] in seen]
    assert_same_rows(rows_of_spark(jobs.stale_abandoned_visits(spark, d)), expected,
                     "stale_abandoned_visits")


@pytest.mark.parametrize("sf", SETS)
def test_incremental_slice(spark, data_root, sf):
    d = os.path.join(data_root, sf)
    stored = B.table(d, "stored_responses")
    epoch = dt.datetime(1970, 1, 1)
    last_landed = max([r["landed"] for r in stored if r["landed"] is not None], default=epoch)
    last_submitted = max([r["submitted"] for r in stored if r["submitted"] is not None],
                         default=epoch)
    expected = []
    for p, pos, raw, doc, valid in B.documents(d):
        if not valid:
            continue
        at = B.submitted_of(doc) if p["completed"] else B.wall(doc.get("landed_at"))
        bound = last_submitted if p["completed"] else last_landed
        if at is not None and at >= bound:
            expected.append((p["fetch_id"], pos, doc["response_id"], p["completed"]))
    assert_same_rows(rows_of_spark(jobs.incremental_slice(spark, d)), expected,
                     "incremental_slice")


@pytest.mark.parametrize("sf", SETS)
def test_cascade_delete_forms_counts(spark, data_root, sf):
    d = os.path.join(data_root, sf)
    forms = B.table(d, "stored_forms")
    doomed = {f["id"] for f in forms if f["title"] is not None and "2021" in f["title"]}
    items = B.table(d, "stored_form_items")
    gone_items = {i["id"] for i in items if i["form"] in doomed}
    responses = B.table(d, "stored_responses")
    gone_responses = {r["id"] for r in responses if r["form"] in doomed}
    answers = B.table(d, "stored_answers")
    expected = {
        "forms": sum(f["id"] not in doomed for f in forms),
        "form_items": sum(i["form"] not in doomed and i["parent_id"] not in gone_items
                          for i in items),
        "responses": sum(r["form"] not in doomed for r in responses),
        "answers": sum(a["form"] not in doomed and a["response"] not in gone_responses
                       for a in answers),
    }
    got = {r.table_name: r.rows_left for r in jobs.cascade_delete_forms(spark, d).collect()}
    assert got == expected
