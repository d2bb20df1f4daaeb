"""Named jobs over a folder of tables.

Every job takes ``(spark, tables_dir)``, reads the tables it needs as
``<tables_dir>/<name>.parquet`` and returns a DataFrame.  Landed inputs are
``form_pages``, ``form_defs``, ``response_pages`` and ``watchlist``; the
existing warehouse is ``stored_forms``, ``stored_form_items``,
``stored_responses`` and ``stored_answers``.  Jobs that write (syncs,
snapshots, streams, materialisations) work on a fresh warehouse folder under
the shared checkpoint folder whose first commit names the stored tables
without copying them; the inputs are never modified.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formlake import schemas
from formlake.functions.frames import broadcast_if_bounded
from formlake.functions.keys import DEFAULT_SCHEME, row_key
from formlake.operators import answers as A
from formlake.operators import forms as FO
from formlake.operators import items as IT
from formlake.operators import load as L
from formlake.operators import quality as Q
from formlake.operators import responses as R
from formlake.plans import conversion as C
from formlake.plans import nps as P
from formlake.plans import results as RS
from formlake.plans import sync as S
from formlake.plans.views import VIEWS
from formlake.session import new_work_dir
from formlake.sources import landed
from formlake.sources.catalog import CatalogWarehouse
from formlake.sources.store import Warehouse, stage
from formlake.streaming import pages as ST
from formlake.streaming import reports as SR

STORED = {"forms": "stored_forms", "form_items": "stored_form_items",
          "responses": "stored_responses", "answers": "stored_answers"}


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return landed.read_table(spark, tables_dir, name)


def _stored(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {k: _t(spark, tables_dir, v) for k, v in STORED.items()}


def _scanned(spark, d):
    return landed.scan_responses(_t(spark, d, "response_pages"))


def _chosen(spark, d, landed_before: str | None = None, keep: list[str] | None = None):
    prepared = R.prepared_documents(_scanned(spark, d))
    if landed_before is not None:
        prepared = prepared.where(F.col("landed") < F.lit(landed_before).cast("timestamp_ntz"))
    return R.choose_documents(prepared, keep)


_RESPONSE_ONLY = R.RESPONSE_COLUMNS
_ANSWER_ONLY = ["form", "hidden", "answers"]


def _definitions(spark, d):
    return landed.scan_form_definitions(_t(spark, d, "form_defs"))


def _forms(spark, d):
    return FO.forms_flatten(landed.scan_forms(_t(spark, d, "form_pages")))


def _scored(spark, d):
    s = _stored(spark, d)
    return P.scored_answers(s["answers"], s["responses"], s["form_items"], s["forms"])


def _attached_warehouse(spark: SparkSession, d: str) -> Warehouse:
    root = new_work_dir(spark, "warehouse")
    base = d.rstrip("/")
    return Warehouse.attach_tables(spark, root, {k: f"{base}/{v}.parquet"
                                                 for k, v in STORED.items()})


# -- conversion ---------------------------------------------------------------
def daily_landings(spark, d):
    """Visits per form and landing date."""
    return C.daily_landings(_t(spark, d, "stored_responses"))


def daily_submissions(spark, d):
    """Submissions and mean seconds to complete per form and landing date."""
    return C.daily_submissions(_t(spark, d, "stored_responses"))


def conversion_daily(spark, d):
    """Daily landings, submissions, mean completion time and rate, with titles."""
    return C.conversion_daily(_t(spark, d, "stored_responses"), _t(spark, d, "stored_forms"))


def conversion_abandoned(spark, d, zero_fill: bool = False):
    """Abandoned visits per form and landing date."""
    return C.conversion_abandoned(conversion_daily(spark, d), zero_fill)


def completion_time_stats(spark, d, zero_fill: bool = False):
    """Mean, median and sample deviation of each form's daily mean times."""
    return C.completion_time_stats(conversion_abandoned(spark, d, zero_fill))


def conversion_weekly(spark, d):
    """Weekly abandonment, submissions and mean time, empty weeks shown."""
    return C.conversion_weekly(conversion_abandoned(spark, d))


def conversion_overall(spark, d):
    """Overall conversion percentage and mean daily completion time per form."""
    return C.conversion_overall(conversion_daily(spark, d))


def completion_time_quantiles(spark, d):
    """Approximate p50/p90/p99 of completion seconds per form."""
    return C.completion_time_quantiles(_t(spark, d, "stored_responses"))


def approx_respondents_per_form(spark, d):
    """Visits and distinct networks per form and month."""
    return C.respondents_per_form(_t(spark, d, "stored_responses"))


def latest_visits(spark, d):
    """The ten latest visits of each form."""
    return C.latest_visits(_t(spark, d, "stored_responses"), 10)


def conversion_watch_report(spark, d):
    """Overall conversion of each watched form, stored in one commit with the
    daily and weekly series and the time statistics of the same forms."""
    report = C.conversion_watch_report(_t(spark, d, "stored_responses"),
                                       _t(spark, d, "stored_forms"), _t(spark, d, "watchlist"))
    wh = Warehouse(spark, new_work_dir(spark, "watch-report"))
    wh.commit(overwrite={f"watch_{name}": frame for name, frame in report.items()})
    return wh.read("watch_overall").drop("mean_time_text")


def conversion_watch_series(spark, d):
    """Daily and weekly conversion series of the watched forms."""
    return C.conversion_watch_series(_t(spark, d, "stored_responses"),
                                     _t(spark, d, "stored_forms"), _t(spark, d, "watchlist"))


# -- scans and flattening -----------------------------------------------------
def scan_forms(spark, d):
    """Every listed form of every landed form-list page."""
    return landed.scan_forms(_t(spark, d, "form_pages"))


def forms_flatten(spark, d):
    """The forms table from the latest listing of each form."""
    return _forms(spark, d)


def scan_form_definitions(spark, d, forms=None):
    """Latest usable definition per form."""
    return landed.scan_form_definitions(_t(spark, d, "form_defs"), forms)


def forms_workspace(spark, d):
    """Forms with the workspace of their latest definition."""
    return FO.forms_workspace(_forms(spark, d), _definitions(spark, d))


def items_hidden(spark, d):
    """Hidden-name items of the latest definitions."""
    return IT.items_hidden(_definitions(spark, d))


def items_fields(spark, d):
    """Top-level field items of the latest definitions."""
    return IT.items_fields(_definitions(spark, d))


def items_group_children(spark, d):
    """Group-child items of the latest definitions."""
    return IT.items_group_children(_definitions(spark, d))


def form_items(spark, d):
    """The form_items table of the latest definitions."""
    return IT.form_items(_definitions(spark, d))


def form_item_history(spark, d):
    """Every wording of each form item, with the time it was in force."""
    return IT.form_item_history(_t(spark, d, "form_defs"))


def scan_responses(spark, d):
    """One row per response document of every landed page; what cannot be loaded
    is recorded in a quarantine table first."""
    quarantine_response_docs(spark, d)
    return landed.scan_responses_view(_t(spark, d, "response_pages"))


def responses_submission_state(spark, d):
    """Submission state of every valid response document."""
    return R.responses_submission_state(_scanned(spark, d))


def responses_flatten(spark, d):
    """The responses table from all valid documents."""
    return R.responses_table(_chosen(spark, d, keep=_RESPONSE_ONLY))


def dedupe_responses(spark, d):
    """Copies per response id and the chosen document."""
    return R.dedupe_responses(_scanned(spark, d))


def late_arrivals(spark, d):
    """Documents that arrived behind their page's request bound."""
    return R.late_arrivals(_scanned(spark, d))


def quarantine_response_docs(spark, d):
    """Failed pages and unloadable documents, stored in a quarantine table."""
    pages = _t(spark, d, "response_pages")
    bad = Q.quarantine_response_docs(pages, landed.scan_responses(pages))
    folder = new_work_dir(spark, "quarantine")
    bad.write.parquet(folder)
    return spark.read.parquet(folder)


def answers_hidden(spark, d):
    """Hidden-value answers of the chosen documents."""
    return A.answers_hidden(_chosen(spark, d, keep=_ANSWER_ONLY))


def answers_scalar(spark, d):
    """Non-choice answers of the chosen documents."""
    return A.answers_scalar(_chosen(spark, d, keep=_ANSWER_ONLY))


def answers_choice(spark, d):
    """Single-choice answers as compact JSON."""
    return A.answers_choice(_chosen(spark, d, keep=_ANSWER_ONLY))


def answers_multi_choice(spark, d):
    """Multi-choice answers as compact JSON."""
    return A.answers_multi_choice(_chosen(spark, d, keep=_ANSWER_ONLY))


def answers_flatten(spark, d):
    """The answers table of the chosen documents."""
    return A.answers_flatten(_chosen(spark, d, keep=_ANSWER_ONLY))


def answers_choice_text(spark, d):
    """Choice answers as readable text."""
    return A.answers_choice_text(_chosen(spark, d, keep=_ANSWER_ONLY))


def answers_clean_text(spark, d):
    """Stored answers without zero-width spaces."""
    return A.answers_clean_text(_t(spark, d, "stored_answers"))


def assign_keys(spark, d, scheme: str = DEFAULT_SCHEME):
    """Recomputed keys of stored answers against their stored ids."""
    s = _stored(spark, d)
    answers = s["answers"].join(s["responses"].select(F.col("id").alias("response")),
                                "response", "left_semi")
    names = broadcast_if_bounded(s["form_items"].select(F.col("id").alias("_iid"),
                                                          F.col("name").alias("_name")))
    hidden = F.col("data_type_hint") == "hidden"
    j = answers.join(names, F.col("field") == F.col("_iid"), "left").where(
        ~hidden | F.col("_name").isNotNull())
    part = F.when(hidden, F.col("_name")).otherwise(F.col("field"))
    computed = row_key(F.col("form"), F.col("response"), part, scheme=scheme)
    return j.select("id", computed.alias("computed_id")).withColumn(
        "matches", F.coalesce(F.col("id") == F.col("computed_id"), F.lit(False)))


# -- loading ------------------------------------------------------------------
def sync_cursor(spark, d, restart: bool = False):
    """The two high-water marks over the stored responses."""
    return L.sync_cursor(_t(spark, d, "stored_responses"), restart)


def _sliced(spark, d):
    cursors = L.cursor_values(_t(spark, d, "stored_responses"))
    return L.incremental_slice(R.prepared_documents(_scanned(spark, d)), *cursors)


def incremental_slice(spark, d):
    """Documents past the cursors."""
    return _sliced(spark, d).select("fetch_id", "pos", "response_id", "completed")


def merge_insert_new(spark, d):
    """Stored responses plus unseen extracted ones, written as a new table version."""
    wh = _attached_warehouse(spark, d)
    batch = stage(R.responses_table(_chosen(spark, d, keep=_RESPONSE_ONLY)),
                  new_work_dir(spark, "batch"))
    fresh = L.new_rows(wh.read("responses"), batch)
    wh.commit(append={"responses": fresh})
    return wh.read("responses").select(*schemas.RESPONSES.fieldNames())


def upsert_responses(spark, d):
    """Stored responses updated by the extract, written atomically."""
    wh = _attached_warehouse(spark, d)
    batch = R.responses_table(_chosen(spark, d, keep=_RESPONSE_ONLY))
    merged = L.upsert_responses(wh.read("responses"), batch)
    wh.commit(overwrite={"responses": merged})
    return wh.read("responses")


def sync_checkpoint(spark, d):
    """The options row after storing the sliced batch's latest landing."""
    batch = R.responses_table(R.choose_documents(_sliced(spark, d)))
    return L.sync_checkpoint(L.initial_options(spark), L.latest_landing(batch))


def sync_run(spark, d, restart: bool = False, dry_run: bool = False):
    """One sync into a warehouse seeded with the stored tables."""
    wh = _attached_warehouse(spark, d)
    return S.sync_run(spark, wh, _t(spark, d, "form_pages"), _t(spark, d, "form_defs"),
                      _t(spark, d, "response_pages"), restart=restart, dry_run=dry_run)


def sync_log(spark, d):
    """The sync log after one sync run."""
    wh = _attached_warehouse(spark, d)
    S.sync_run(spark, wh, _t(spark, d, "form_pages"), _t(spark, d, "form_defs"),
               _t(spark, d, "response_pages"))
    return wh.read("synclog")


def snapshot_reload(spark, d):
    """Replace the four tables with a full extract; counts per table."""
    wh = _attached_warehouse(spark, d)
    return S.snapshot_reload(spark, wh, _t(spark, d, "form_pages"), _t(spark, d, "form_defs"),
                             _t(spark, d, "response_pages"))


def _catalog_warehouse(spark, d, prefix: str = "") -> CatalogWarehouse:
    """A published warehouse in a catalog database of its own, with the stored tables as first load."""
    root = new_work_dir(spark, "catalog")
    wh = CatalogWarehouse(spark, root.rsplit("/", 1)[-1].replace("-", "_"), root, prefix)
    wh.publish()
    for name, df in _stored(spark, d).items():
        wh.append(name, df)
    return wh


def _synced_catalog(spark, d, prefix: str = "") -> CatalogWarehouse:
    wh = _catalog_warehouse(spark, d, prefix)
    S.sync_run(spark, wh, _t(spark, d, "form_pages"), _t(spark, d, "form_defs"), _t(spark, d, "response_pages"))
    return wh


def publish_tables(spark, d, prefix: str = ""):
    """Names and columns of the tables and views published over the stored tables."""
    return _catalog_warehouse(spark, d, prefix).publish()


def nps_after_sync(spark, d):
    """The NPS view, published before a sync, as it reads after the sync."""
    return _synced_catalog(spark, d).read("nps")


def warehouse_catalog(spark, d, prefix: str = ""):
    """What a second session reads by name after a sync: one row per table and view."""
    wh = _synced_catalog(spark, d, prefix)
    analyst = spark.newSession()
    rows = [(prefix + name, "view" if name in VIEWS else "table", analyst.table(wh.name(name)).count())
            for name in [*schemas.TABLES, *VIEWS]]
    return spark.createDataFrame(rows, "name string, kind string, row_count bigint")


def materialize_nps_daily(spark, d):
    """A stored copy of the daily NPS view, partitioned by form."""
    wh = _attached_warehouse(spark, d)
    return S.materialize_nps_daily(wh, f"{wh.root}/nps_daily")


def _page_stream(spark, d):
    # As a pattern, the path is watched whether it is one file or a folder of parts.
    return ST.read_page_stream(spark, f"{d.rstrip('/')}/response_pages.parque[t]")


def sync_stream(spark, d):
    """Row counts per table after streaming every response page into the warehouse."""
    wh = _attached_warehouse(spark, d)
    definitions = _definitions(spark, d)
    forms = FO.forms_workspace(_forms(spark, d), definitions)
    items = IT.form_items(definitions)
    for name, batch in (("forms", forms), ("form_items", items)):
        wh.commit(append={name: L.new_rows(wh.read(name), batch)})
    q = ST.start_sync_stream(wh, _page_stream(spark, d), ST.stream_checkpoint(spark, "sync"))
    q.awaitTermination()
    return spark.createDataFrame(
        [(name, wh.read(name).count()) for name in S.WAREHOUSE_TABLES],
        "table_name string, row_count bigint")


def _stream_report(spark, d, name: str) -> DataFrame:
    folder = new_work_dir(spark, f"report-{name}")
    SR.start_report_stream(_page_stream(spark, d), ST.stream_checkpoint(spark, name), {name: folder}).awaitTermination()
    return SR.read_report(spark, name, folder)


def stream_conversion_daily(spark, d):
    """Daily conversion kept current from the response page stream."""
    return _stream_report(spark, d, "conversion")


def stream_nps_cumulative(spark, d):
    """Running NPS per form and field kept current from the response page stream."""
    return _stream_report(spark, d, "nps")


# -- results ------------------------------------------------------------------
def question_results(spark, d):
    """Responses and share of every option of the closed questions."""
    s = _stored(spark, d)
    return RS.question_results(s["answers"], s["responses"], s["form_items"],
                               new_work_dir(spark, "results"))


def response_sheets(spark, d):
    """One row per response with a cell per question, also written as a CSV sheet per form."""
    s = _stored(spark, d)
    folder = new_work_dir(spark, "sheets")
    sheets = stage(RS.response_sheets(s["responses"], s["answers"], s["form_items"]), f"{folder}/rows")
    RS.write_sheets(sheets, s["form_items"], f"{folder}/csv")
    return sheets


# -- quality ------------------------------------------------------------------
def integrity_violations(spark, d):
    """Key, required-value and foreign-key violations of the stored tables."""
    s = _stored(spark, d)
    return Q.integrity_violations(s["forms"], s["form_items"], s["responses"], s["answers"])


def cascade_delete_forms(spark, d, title_contains: str = "2021"):
    """Delete forms whose title contains a text, with everything that hangs on them."""
    wh = _attached_warehouse(spark, d)
    tables = {name: wh.read(name) for name in S.WAREHOUSE_TABLES}
    doomed = tables["forms"].where(F.col("title").contains(title_contains)).select("id")
    wh.commit(overwrite=Q.cascade_delete_forms(tables["forms"], tables["form_items"],
                                               tables["responses"], tables["answers"], doomed))
    return spark.createDataFrame(
        [(name, wh.read(name).count()) for name in S.WAREHOUSE_TABLES],
        "table_name string, rows_left bigint")


def reconcile_after_sync(spark, d, landed_before: str = "2025-01-01"):
    """Responses differing between an extract and the stored table."""
    extract = R.responses_table(_chosen(spark, d, landed_before, _RESPONSE_ONLY))
    cols = ["form", "ip_address", "landed", "submitted", "agent", "referer"]
    out = Q.reconcile_by_id(extract, _t(spark, d, "stored_responses"), cols)
    return out.select("id", "side", "submitted")


def reconcile_rows(spark, d, landed_before: str = "2025-01-01"):
    """Answers matched between an extract and the stored table, by side."""
    left = A.answers_flatten(_chosen(spark, d, landed_before, _ANSWER_ONLY))
    cols = ["form", "response", "sequence", "field", "data_type_hint", "answer"]
    return Q.reconcile_rows(left, _t(spark, d, "stored_answers"), cols)


def missing_ids(spark, d):
    """Extracted complete responses that are not stored."""
    extracted = R.responses_table(_chosen(spark, d, keep=_RESPONSE_ONLY))
    out = Q.missing_ids(extracted, _t(spark, d, "stored_responses"))
    return out.select("id", "form", "landed", "submitted")


def type_frequencies(spark, d):
    """Counts of answer type hints."""
    return Q.type_frequencies(_t(spark, d, "stored_answers"))


def answers_by_landing(spark, d):
    """Stored answers ranked by their response's landing time."""
    return Q.answers_by_landing(_t(spark, d, "stored_answers"), _t(spark, d, "stored_responses"))


def codepoint_profile(spark, d):
    """Non-ASCII and control code points across stored answers."""
    return Q.codepoint_profile(_t(spark, d, "stored_answers"))


def stale_abandoned_visits(spark, d):
    """Stored abandoned visits that the pages show as submitted."""
    return Q.stale_abandoned_visits(_t(spark, d, "stored_responses"),
                                    _t(spark, d, "stored_answers"),
                                    R.responses_submission_state(_scanned(spark, d)))


# -- NPS ----------------------------------------------------------------------
def super_answers(spark, d):
    """The wide answer view."""
    s = _stored(spark, d)
    return P.super_answers(s["answers"], s["responses"], s["form_items"], s["forms"])


def scored_answers(spark, d):
    """Numeric answers of submitted responses with field and form."""
    return _scored(spark, d)


def nps_summary(spark, d):
    """NPS per form and field name."""
    return P.nps_summary(_scored(spark, d))


def nps_of_day(spark, d):
    """Each scored answer with its day's NPS."""
    return P.nps_of_day(_scored(spark, d), stage_to=new_work_dir(spark, "scored"))


def nps_cumulative(spark, d):
    """Each scored answer with the running NPS of its field."""
    return P.nps_cumulative(_scored(spark, d), stage_to=new_work_dir(spark, "scored"))


def nps_daily(spark, d):
    """The daily NPS view."""
    return P.nps_daily(_scored(spark, d), stage_to=new_work_dir(spark, "scored"))


def nps_weekly(spark, d):
    """Weekly NPS per form and field name."""
    return P.nps_weekly(_scored(spark, d))


def nps_watchlist(spark, d):
    """NPS of the watched pairs."""
    return P.nps_watchlist(_scored(spark, d), _t(spark, d, "watchlist"))


def nps_watch_report(spark, d):
    """Daily NPS series of the watched pairs."""
    return P.nps_watch_report(_scored(spark, d), _t(spark, d, "watchlist"),
                              stage_to=new_work_dir(spark, "scored"))


def answer_series(spark, d):
    """Numeric series of the watched fields."""
    s = _stored(spark, d)
    return P.answer_series(s["answers"], s["responses"], s["form_items"],
                           _t(spark, d, "watchlist"))


def answers_per_week(spark, d):
    """Watched-field answers per form and week."""
    return P.answers_per_week(answer_series(spark, d))


def nps_by_hidden_value(spark, d, hidden_name: str = "utm_source"):
    """NPS per form, field and traffic source."""
    s = _stored(spark, d)
    return P.nps_by_hidden_value(s["answers"], s["responses"], s["form_items"], s["forms"],
                                 hidden_name)


def field_answer_counts(spark, d):
    """How many submitted responses answered each item."""
    s = _stored(spark, d)
    return P.field_answer_counts(s["answers"], s["responses"], s["form_items"])
