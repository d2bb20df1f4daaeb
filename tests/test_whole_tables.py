"""Jobs read whole tables, strictly valid documents and the latest rows."""

import json

import pytest
from pyspark.sql import functions as F

from formlake import jobs
from formlake.functions.values import answer_text
from formlake.plans import sync as S
from formlake.session import new_work_dir
from formlake.sources.landed import read_table, scan_responses
from formlake.sources.store import Warehouse


@pytest.fixture(scope="module")
def split_tables(spark, data_root, tmp_path_factory):
    """The tables of sf0.001 with the response pages as a folder of several files."""
    folder = tmp_path_factory.mktemp("split")
    source = f"{data_root}/sf0.001"
    read_table(spark, source, "response_pages").repartition(4).write.parquet(
        f"{folder}/response_pages.parquet")
    for name in ("form_pages", "form_defs", "stored_forms", "stored_form_items",
                 "stored_responses", "stored_answers", "watchlist"):
        (folder / f"{name}.parquet").symlink_to(f"{source}/{name}.parquet")
    return str(folder)


@pytest.mark.parametrize("job", [jobs.stream_conversion_daily, jobs.stream_nps_cumulative,
                                 jobs.sync_stream])
def test_streams_read_a_folder_of_parts(spark, data_root, split_tables, job):
    one, several = (sorted(map(tuple, job(spark, d).collect()), key=str)
                    for d in (f"{data_root}/sf0.001", split_tables))
    assert one and one == several


def test_snapshot_keeps_one_row_per_repeated_item_id(spark, data_root):
    counts = jobs.snapshot_reload(spark, f"{data_root}/odd").collect()
    assert len(counts) == 4 and all(r.row_count == r.distinct_ids for r in counts)


def test_numbers_inside_objects_keep_their_text(spark):
    # Made up for the test: the note looks like a number and must stay as it is.
    doc = '{"amount":1.23456785E7,"low":1.0E-4,"note":":1.0E-4,"}'
    df = spark.createDataFrame([("payment", doc)], "t string, raw string")
    assert df.select(answer_text(F.col("t"), F.col("raw"))).first()[0] == (
        '{"amount":12345678.5,"low":0.0001,"note":":1.0E-4,"}')


def test_stored_nps_loses_deleted_forms(spark, data_root):
    d = f"{data_root}/sf0.001"
    wh = Warehouse.attach_tables(spark, new_work_dir(spark, "t"), {
        name: f"{d}/stored_{name}.parquet" for name in S.WAREHOUSE_TABLES})
    target = f"{wh.root}/nps"
    before = {r.form_id for r in S.materialize_nps_daily(wh, target).collect()}
    gone = min(before)
    touched = spark.createDataFrame([(gone,)], "form string")
    wh.commit(overwrite={"answers": wh.read("answers").where(F.col("form") != gone)})
    assert {r.form_id for r in S.materialize_nps_daily(wh, target, touched).collect()} == before - {gone}
    assert {r.form_id for r in S.materialize_nps_daily(wh, target).collect()} == before - {gone}


def test_watch_series_adds_up_to_the_report(spark, data_root):
    d = f"{data_root}/sf0.01"
    series = jobs.conversion_watch_series(spark, d).groupBy("form", "period").agg(
        F.sum("landings").alias("landings"), F.sum("submissions").alias("submissions"))
    report = {r.form: (r.landings, r.submissions) for r in jobs.conversion_watch_report(spark, d).collect()}
    rows = series.collect()
    assert report and len(rows) == 2 * len(report)
    assert all((r.landings, r.submissions) == report[r.form] for r in rows)
