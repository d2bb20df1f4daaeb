"""Streams equal batch, across a stop and a restart."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from formlake.operators.answers import answers_flatten
from formlake.operators.responses import choose_documents, prepared_documents, responses_table
from formlake.plans import sync as S
from formlake.sources.landed import read_table, scan_responses
from formlake.sources.store import Warehouse
from formlake.streaming import pages as ST
from formlake.streaming import reports as SR
from tests.pages import number, response, response_pages


@pytest.fixture(scope="module")
def landing(spark, data_root):
    """The sf0.001 response pages split into one file per fetch month, in two halves."""
    d = os.path.join(data_root, "sf0.001")
    pages = read_table(spark, d, "response_pages").withColumn(
        "_day", F.date_format("fetched_at", "yyyyMM"))
    days = sorted(r._day for r in pages.select("_day").distinct().collect())
    root = tempfile.mkdtemp(prefix="landing-")
    halves = (days[: len(days) // 2], days[len(days) // 2:])
    for half, chosen_days in enumerate(halves):
        for day in chosen_days:
            (pages.where(F.col("_day") == day).drop("_day").coalesce(1)
             .write.parquet(os.path.join(root, f"staging-{half}", f"pages-{day}")))
    return d, root, halves


def _land(root, half, target):
    """Link one half's files into the watched folder, one file per month."""
    src = os.path.join(root, f"staging-{half}")
    for day_dir in sorted(os.listdir(src)):
        for f in os.listdir(os.path.join(src, day_dir)):
            if f.endswith(".parquet"):
                os.link(os.path.join(src, day_dir, f), os.path.join(target, f"{day_dir}.parquet"))


def test_sync_stream_equals_batch_after_restart(spark, landing):
    d, root, _ = landing
    watched = tempfile.mkdtemp(prefix="watched-")
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-stream-"))
    checkpoint = os.path.join(root, "ckpt-sync")
    for half in (0, 1):
        _land(root, half, watched)
        stream = ST.read_page_stream(spark, watched, max_files_per_trigger=2)
        ST.start_sync_stream(wh, stream, checkpoint, compact_after=2).awaitTermination()
    batch = Warehouse(spark, tempfile.mkdtemp(prefix="wh-batch-"))
    S.sync_run(spark, batch, read_table(spark, d, "form_pages"), read_table(spark, d, "form_defs"),
               read_table(spark, d, "response_pages"), restart=True)
    for name in ("responses", "answers"):
        assert wh.read(name).count() == batch.read(name).count(), name
        assert len(wh.manifest()[name]) <= 3, name
        assert wh.read(name).groupBy("id").count().where("count > 1").count() == 0


@pytest.fixture(scope="module")
def reports(spark, landing):
    """Both reports after a stop and a restart between the two halves."""
    _, root, _ = landing
    watched, folders = tempfile.mkdtemp(prefix="watched-"), {
        name: tempfile.mkdtemp(prefix=f"{name}-") for name in ("conversion", "nps")}
    for half in (0, 1):
        _land(root, half, watched)
        SR.start_report_stream(ST.read_page_stream(spark, watched, max_files_per_trigger=4),
                               os.path.join(root, "ckpt-reports"), folders).awaitTermination()
    return {name: sorted(SR.read_report(spark, name, folder).collect()) for name, folder in folders.items()}


def test_a_better_document_replaces_what_an_earlier_one_counted(spark):
    """Made-up pages: a visit is submitted later, then an earlier fetch of it with another score turns up."""
    day = "2020-06-01T10:00:00Z"
    landing, folders = tempfile.mkdtemp(prefix="docs-"), {n: tempfile.mkdtemp(prefix=n) for n in SR.REPORTS}
    seen = []
    for fetched, docs in [(5, [response("r1", day), response("r2", day)]),
                          (7, [response("r1", day, submitted="2020-06-03T10:00:00Z", answers=[number("q", 9)])]),
                          (6, [response("r1", day, submitted="2020-06-02T10:00:00Z", answers=[number("q", 3)])] * 2)]:
        response_pages(spark, [{"form": "01234567", "items": docs}]).withColumn(
            "fetched_at", F.make_timestamp_ntz(*map(F.lit, (2021, 1, fetched, 0, 0, 0)))).coalesce(1).write.parquet(
            os.path.join(landing, f"p{len(seen)}"))
        SR.start_report_stream(ST.read_page_stream(spark, f"{landing}/p*"), f"{landing}/_ckpt", folders).awaitTermination()
        rows = [r for n in SR.REPORTS for r in SR.read_report(spark, n, folders[n]).collect()]
        seen.append([(r.form, r.landings, r.submissions or 0) if "landings" in r else (r.detractors, r.promoters, r.last.day)
                     for r in rows])
    assert seen == [[("01234567", 2, 0)], [("01234567", 2, 1), (0, 1, 3)], [("01234567", 2, 1), (1, 0, 2)]]


def test_replayed_batch_adds_nothing(spark, landing):
    d, root, _ = landing
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-replay-"))
    pages = read_table(spark, d, "response_pages")
    watched = tempfile.mkdtemp(prefix="watched-")
    _land(root, 0, watched)
    stream = ST.read_page_stream(spark, watched)
    ST.start_sync_stream(wh, stream, os.path.join(watched, "_ckpt-a")).awaitTermination()
    first = wh.read("answers").count()
    # A second query over the same files (a fresh checkpoint) replays every batch.
    ST.start_sync_stream(wh, ST.read_page_stream(spark, watched),
                         os.path.join(watched, "_ckpt-b")).awaitTermination()
    assert wh.read("answers").count() == first
    assert pages.count() > 0


def test_registered_stream_equals_batch_over_stored_tables(spark, data_root):
    from formlake import jobs
    d = os.path.join(data_root, "odd")
    stream = {r.table_name: r.row_count for r in jobs.sync_stream(spark, d).collect()}
    stored = {"forms": "stored_forms", "form_items": "stored_form_items",
              "responses": "stored_responses", "answers": "stored_answers"}
    wh = Warehouse.attach_tables(spark, tempfile.mkdtemp(prefix="wh-odd-"),
                                 {k: os.path.join(d, v + ".parquet") for k, v in stored.items()})
    S.sync_run(spark, wh, read_table(spark, d, "form_pages"), read_table(spark, d, "form_defs"),
               read_table(spark, d, "response_pages"), restart=True)
    assert stream == {t: wh.read(t).count() for t in S.WAREHOUSE_TABLES}
