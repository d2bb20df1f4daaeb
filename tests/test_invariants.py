"""Whole-table invariants over the test tables."""

import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from formlake.plans import nps as P
from formlake.plans import sync as S
from formlake.sources.landed import read_table

STORED = {"forms": "stored_forms", "form_items": "stored_form_items",
          "responses": "stored_responses", "answers": "stored_answers"}


@pytest.fixture()
def d(data_root):
    return os.path.join(data_root, "sf0.01")


def test_last_running_row_equals_summary_for_unique_names(spark, d):
    t = {k: read_table(spark, d, v) for k, v in STORED.items()}
    scored = P.scored_answers(t["answers"], t["responses"], t["form_items"], t["forms"])
    unique = (t["form_items"].groupBy(F.col("form").alias("form_id"), F.col("name").alias("field_name"))
              .count().where("count = 1").drop("count"))
    scored = scored.join(unique, ["form_id", "field_name"], "left_semi")
    daily = P.nps_daily(scored, sort=False)
    last = daily.withColumn("_rn", F.row_number().over(
        Window.partitionBy("form_id", "field_name").orderBy(F.col("date").desc(),
                                                            F.col("answer_id").desc()))
    ).where("_rn = 1")
    summary = P.nps_summary(scored)
    j = last.join(summary, ["form_id", "field_name"])
    assert j.count() == summary.count() > 0
    bad = j.where((F.col("totl_cumulative") != summary["total"])
                  | (F.col("prom_cumulative") != summary["promoters"])
                  | (F.col("detr_cumulative") != summary["detractors"])
                  | ~F.col("NPS_cumulative").eqNullSafe(summary["NPS"]))
    assert bad.count() == 0


def test_positions_and_sequences_run_from_zero(spark, d):
    extract = S.extract(*[read_table(spark, d, n)
                          for n in ("form_pages", "form_defs", "response_pages")])
    for name, key, col in (("form_items", "form", "position"),
                           ("answers", "response", "sequence")):
        g = extract[name].groupBy(key).agg(F.count(F.lit(1)).alias("n"), F.min(col).alias("lo"),
                                           F.max(col).alias("hi"),
                                           F.count_distinct(col).alias("k"))
        assert g.where("lo <> 0 OR hi <> n - 1 OR k <> n").count() == 0, name
