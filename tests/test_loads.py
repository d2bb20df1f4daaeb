"""Invariants of loading: idempotence, dry runs, split loads, snapshots, deletes."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from formlake.operators.responses import choose_documents, prepared_documents, responses_table
from formlake.plans import sync as S
from formlake.sources.landed import read_table, scan_responses
from formlake.sources.store import Warehouse

STORED = {"forms": "stored_forms", "form_items": "stored_form_items",
          "responses": "stored_responses", "answers": "stored_answers"}


@pytest.fixture()
def d(data_root):
    return os.path.join(data_root, "sf0.001")


def _pages(spark, d):
    return (read_table(spark, d, "form_pages"), read_table(spark, d, "form_defs"),
            read_table(spark, d, "response_pages"))


def _attached(spark, d):
    return Warehouse.attach_tables(spark, tempfile.mkdtemp(prefix="wh-"),
                                   {k: os.path.join(d, v + ".parquet") for k, v in STORED.items()})


def test_dry_run_writes_nothing(spark, d):
    wh = _attached(spark, d)
    manifest = wh.manifest()
    dry = S.sync_run(spark, wh, *_pages(spark, d), dry_run=True).first()
    assert wh.manifest() == manifest
    real = S.sync_run(spark, wh, *_pages(spark, d)).first()
    assert dry == real


def test_split_loads_equal_one_load(spark, d):
    fp, fd, rp = _pages(spark, d)
    ts = F.unix_seconds(F.col("fetched_at").cast("timestamp"))
    cut = rp.agg(F.percentile_approx(ts, 0.5)).first()[0]
    one = Warehouse(spark, tempfile.mkdtemp(prefix="wh-one-"))
    S.sync_run(spark, one, fp, fd, rp, restart=True)
    split = Warehouse(spark, tempfile.mkdtemp(prefix="wh-split-"))
    S.sync_run(spark, split, fp, fd, rp.where(ts < cut + 86400), restart=True)
    S.sync_run(spark, split, fp, fd, rp.where(ts >= cut), restart=True)
    for name in ("forms", "form_items", "responses", "answers"):
        a = sorted(r.id for r in one.read(name).select("id").collect())
        b = sorted(r.id for r in split.read(name).select("id").collect())
        assert a == b, name


def test_snapshot_publishes_all_tables_at_once(spark, d):
    wh = _attached(spark, d)
    before = wh.manifest()
    counts = S.snapshot_reload(spark, wh, *_pages(spark, d)).collect()
    assert all(r.row_count == r.distinct_ids for r in counts)
    after = wh.manifest()
    assert all(after[t] != before[t] for t in S.WAREHOUSE_TABLES)
    assert len(after[S.WAREHOUSE_TABLES[0]]) == 1


def test_materialize_rewrites_only_touched_forms(spark, d):
    wh = _attached(spark, d)
    target = os.path.join(wh.root, "nps_daily")
    first = sorted(S.materialize_nps_daily(wh, target).collect())
    forms = sorted({r.form_id for r in first})
    assert len(forms) > 1

    def files():
        out = {}
        for part in os.listdir(target):
            if part.startswith("form_id="):
                p = os.path.join(target, part)
                out[part] = sorted((f, os.path.getmtime(os.path.join(p, f)))
                                   for f in os.listdir(p))
        return out

    before = files()
    touched = forms[0]
    new_answers = read_table(spark, d, "stored_answers").where(F.col("form") == touched)
    second = S.materialize_nps_daily(wh, target, new_answers)
    after = files()
    assert after[f"form_id={touched}"] != before[f"form_id={touched}"]
    for part, listing in before.items():
        if part != f"form_id={touched}":
            assert after[part] == listing
    assert sorted(second.collect()) == first


def test_compact_merges_appended_folders(spark, d):
    wh = _attached(spark, d)
    base = wh.read("responses")
    rows = sorted(base.collect())
    for part in range(3):
        wh.commit(append={"responses": base.where(F.pmod(F.hash("id"), F.lit(3)) == part)
                          .withColumn("id", F.concat(F.lit(f"copy{part}-"), "id"))})
    assert len(wh.manifest()["responses"]) == 4
    before = sorted(wh.read("responses").collect())
    assert wh.compact("responses")
    assert len(wh.manifest()["responses"]) == 2
    assert sorted(wh.read("responses").collect()) == before
    assert len(before) == 2 * len(rows)
