"""Whole jobs over the warehouse: sync, snapshot and materialise.

A sync reads the landed pages with declared schemas, fixes its two cursors at
the start, extracts one batch, stages it once in the shared folder, and then
adds the unseen rows to forms, items, answers and finally responses (each as
its own commit, responses last, so a crash never moves the cursor past
answers that were not stored and a retry is safe).  It stores the checkpoint
option and appends a log row with the extracted counts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from formlake import schemas
from formlake.functions.frames import broadcast_if_bounded, write_counted
from formlake.functions.keys import DEFAULT_SCHEME
from formlake.operators.answers import answers_flatten
from formlake.operators.conform import conform_schema
from formlake.operators.forms import forms_flatten, forms_workspace
from formlake.operators.items import form_items
from formlake.operators.load import (cursor_values, incremental_slice, initial_options,
                                     latest_landing, new_rows, one_per_id, sync_checkpoint,
                                     sync_log_row)
from formlake.operators.responses import (RESPONSE_COLUMNS, choose_documents,
                                          prepared_documents, responses_table)
from formlake.plans import nps as nps_plans
from formlake.session import new_work_dir
from formlake.sources.catalog import CatalogWarehouse
from formlake.sources.landed import scan_form_definitions, scan_forms, scan_responses
from formlake.sources.store import Warehouse, stage

WAREHOUSE_TABLES = ("forms", "form_items", "responses", "answers")


def extract(form_pages: DataFrame, form_defs: DataFrame, response_pages: DataFrame,
            cursors: tuple[dt.datetime, dt.datetime] | None = None,
            scheme: str = DEFAULT_SCHEME, stage_folder: str | None = None) -> dict[str, DataFrame]:
    """The four tables' rows from landed pages, one row per id.

    Forms come from the latest listing with the workspace of the latest usable
    definition, items from each form's latest usable definition, responses
    from the chosen document per response id (only documents past
    ``cursors`` when given: the slice rule, plus unsubmitted documents landed
    after the landed cursor) and answers from that chosen document.  With
    ``stage_folder`` the chosen documents are written there once, so that
    responses and answers do not parse and shuffle the pages twice.
    """
    definitions = scan_form_definitions(form_defs)
    forms = forms_workspace(forms_flatten(scan_forms(form_pages)), definitions)
    items = form_items(definitions, scheme)
    prepared = prepared_documents(scan_responses(response_pages))
    if cursors is not None:
        prepared = incremental_slice(prepared, *cursors, unsubmitted_too=True)
    chosen = choose_documents(prepared, RESPONSE_COLUMNS + ["hidden", "answers"])
    if stage_folder is not None:
        chosen = stage(chosen, f"{stage_folder}/chosen")
    return {"forms": conform_schema(forms, "forms"),
            "form_items": conform_schema(items, "form_items"),
            "responses": conform_schema(responses_table(chosen), "responses"),
            "answers": conform_schema(answers_flatten(chosen, scheme), "answers")}


def stage_batch(spark: SparkSession, batch: dict[str, DataFrame]) -> tuple[dict[str, DataFrame], dict[str, int]]:
    """Write each extracted frame once to a fresh staging folder; the frames read back, and their rows."""
    folder = new_work_dir(spark, "staging")
    counts = {name: write_counted(df, f"{folder}/{name}") for name, df in batch.items()}
    return {name: spark.read.schema(df.schema).parquet(f"{folder}/{name}") for name, df in batch.items()}, counts


def sync_run(spark: SparkSession, warehouse: Warehouse | CatalogWarehouse, form_pages: DataFrame,
             form_defs: DataFrame, response_pages: DataFrame, restart: bool = False,
             dry_run: bool = False, scheme: str = DEFAULT_SCHEME,
             lookback: dt.timedelta | None = None) -> DataFrame:
    """One sync; returns the extracted and the inserted count of each table.

    ``restart`` re-reads everything from 1970-01-01 (the tables are kept);
    ``dry_run`` extracts and counts but writes nothing to the warehouse;
    ``lookback`` starts both cursors earlier to pick up late arrivals.
    """
    started = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    cursors = cursor_values(warehouse.read("responses"), restart, lookback)
    folder = new_work_dir(spark, "extract")
    batch, counts = stage_batch(spark, extract(form_pages, form_defs, response_pages, cursors, scheme, folder))
    inserted = {}
    for name in schemas.LOAD_ORDER:
        fresh = new_rows(warehouse.read(name), batch[name])
        if dry_run:
            inserted[name] = fresh.count()
            continue
        inserted[name] = warehouse.append(name, fresh)
    if not dry_run:
        options = warehouse.read("options") if warehouse.has("options") else initial_options(spark)
        options = stage(sync_checkpoint(options, latest_landing(batch["responses"])),
                        new_work_dir(spark, "options"))
        log = warehouse.read("synclog")
        run_id = log.count() + 1
        warehouse.replace_options(options)
        warehouse.append("synclog", sync_log_row(spark, run_id, started, counts))
    row = [counts[n] for n in WAREHOUSE_TABLES] + [inserted[n] for n in WAREHOUSE_TABLES]
    return spark.createDataFrame(
        [tuple(row)],
        "forms bigint, form_items bigint, responses bigint, answers bigint, "
        "forms_inserted bigint, form_items_inserted bigint, responses_inserted bigint, "
        "answers_inserted bigint")


def snapshot_reload(spark: SparkSession, warehouse: Warehouse, form_pages: DataFrame,
                    form_defs: DataFrame, response_pages: DataFrame,
                    scheme: str = DEFAULT_SCHEME) -> DataFrame:
    """Replace the four tables with a full extract, published in one commit.

    Returns (table_name, row_count, distinct_ids) of the new tables.
    """
    batch = extract(form_pages, form_defs, response_pages, None, scheme,
                    new_work_dir(spark, "extract"))
    # Two forms may list a field with the same id; one of them stays, as in a sync.
    batch["form_items"] = one_per_id(batch["form_items"]).select(*batch["form_items"].columns)
    written = warehouse.commit(overwrite=batch)
    parts = [spark.read.parquet(written[name]).agg(
        F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("id").alias("distinct_ids")) for name in WAREHOUSE_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


MATERIALIZED_NPS_COLUMNS = ["answer_id", "form_id", "field_name", "date", "NPS_ofdate",
                            "NPS_cumulative"]


def materialize_nps_daily(warehouse: Warehouse, target: str,
                          new_answers: DataFrame | None = None) -> DataFrame:
    """Store a copy of the daily NPS view at ``target``, partitioned by form.

    Without ``new_answers`` every form is written.  With a batch of new
    answers only the forms it touches are recomputed (the semi-join runs
    before the windows) and only their partitions are overwritten; other
    forms' files stay untouched.  A touched form without rows keeps a marker
    row without an answer, which readers skip.  Returns the stored rows.
    """
    tables = {name: warehouse.read(name) for name in WAREHOUSE_TABLES}
    scored = nps_plans.scored_answers(tables["answers"], tables["responses"],
                                      tables["form_items"], tables["forms"])
    if new_answers is not None:
        touched = new_answers.select(F.col("form").alias("form_id")).distinct()
        scored = scored.join(broadcast_if_bounded(touched), "form_id", "left_semi")
    daily = nps_plans.nps_daily(scored, sort=False,
                                stage_to=new_work_dir(warehouse.spark, "scored")
                                ).select(*MATERIALIZED_NPS_COLUMNS)
    if new_answers is not None:
        empty = touched.join(scored.select("form_id").distinct(), "form_id", "left_anti")
        daily = daily.unionByName(empty, allowMissingColumns=True)
    # Rebalancing merges small forms into few files and splits busy ones.
    (daily.hint("rebalance", "form_id").write.mode("overwrite")
     .option("partitionOverwriteMode", "static" if new_answers is None else "dynamic")
     .partitionBy("form_id").parquet(target))
    # Declared schema: partition values (form ids) stay text, never inferred.
    schema = T.StructType([f for f in daily.schema.fields if f.name != "form_id"]
                          + [T.StructField("form_id", T.StringType())])
    stored = warehouse.spark.read.schema(schema).parquet(target)
    return stored.where("answer_id is not null").select(*MATERIALIZED_NPS_COLUMNS)
