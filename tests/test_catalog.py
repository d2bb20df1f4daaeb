"""Warehouse tables and report views read by name from other sessions. Responses are made up."""

import datetime as dt
import json
import os

import pytest

from formlake import jobs
from formlake.plans import nps
from formlake.plans import sync as S
from formlake.session import new_work_dir
from formlake.sources.catalog import CatalogWarehouse
from formlake.sources.landed import read_table
from tests.compare import rows_of_spark


@pytest.fixture(scope="module")
def tables_dir(data_root):
    return os.path.join(data_root, "sf0.001")


def rows(df):
    return sorted(map(str, rows_of_spark(df)))


def test_views_follow_syncs_in_every_session(spark, tables_dir):
    wh = CatalogWarehouse(spark, "follow_syncs", new_work_dir(spark, "t"), prefix="now_")
    kinds = {r["name"]: r["kind"] for r in wh.publish().collect()}
    assert kinds["now_responses"] == "table" and kinds["now_nps_daily_mv"] == "view" and len(kinds) == 10
    analyst = spark.newSession()
    count = lambda name: analyst.table(f"follow_syncs.now_{name}").count()
    assert (count("responses"), count("nps"), count("options")) == (0, 0, 1)

    pages = [read_table(spark, tables_dir, n) for n in ("form_pages", "form_defs", "response_pages")]
    dry = S.sync_run(spark, wh, *pages, dry_run=True).first()
    assert count("responses") == count("synclog") == 0
    done = S.sync_run(spark, wh, *pages).first()
    assert dry == done and count("responses") == done.responses_inserted > 0
    assert count("synclog") == count("options") == 1 and count("nps_daily") == count("nps_daily_mv") > 0
    assert analyst.sql("SELECT value FROM follow_syncs.now_options").first()[0] > "2024"
    again = S.sync_run(spark, wh, *pages).first()
    assert again.responses_inserted == again.answers_inserted == 0 and count("synclog") == 2


def test_views_return_what_the_reports_do(spark, tables_dir):
    wh = jobs._synced_catalog(spark, tables_dir)
    tables = [wh.read(n) for n in ("answers", "responses", "form_items", "forms")]
    scored = nps.scored_answers(*tables)
    assert rows(wh.read("nps")) == rows(nps.nps_summary(scored))
    assert rows(wh.read("nps_daily")) == rows(nps.nps_daily(scored)) != []
    assert rows(wh.read("super_answers")) == rows(nps.super_answers(*tables))


def test_catalog_lists_what_a_second_session_reads(spark, tables_dir):
    found = {r["name"]: (r["kind"], r["row_count"]) for r in jobs.warehouse_catalog(spark, tables_dir, "a_").collect()}
    assert found["a_options"] == found["a_synclog"] == ("table", 1) and len(found) == 10
    assert found["a_nps_daily"] == found["a_nps_daily_mv"] and found["a_nps"][1] > 0


def test_completed_documents_without_answers_load_by_the_time_sent(spark):
    doc = json.dumps({"response_id": "late", "landed_at": "2024-01-01T00:00:00Z",
                      "submitted_at": "2024-06-01T00:00:00Z", "answers": None})
    pages = spark.createDataFrame(
        [(1, "f", True, None, dt.datetime(2024, 7, 1), 1, 1, [doc])],
        "fetch_id long, form string, completed boolean, since timestamp_ntz, fetched_at timestamp_ntz, "
        "page_no int, total_items long, items array<string>")
    none = [spark.createDataFrame([], s) for s in (
        "fetch_id long, page int, fetched_at timestamp_ntz, body string",
        "form string, fetched_at timestamp_ntz, body string")]
    batch = S.extract(*none, pages, (dt.datetime(2024, 5, 1), dt.datetime(2024, 5, 1)))
    assert [(r.id, r.submitted) for r in batch["responses"].collect()] == [("late", None)]
