"""Answer views and Net Promoter Score reports over the warehouse tables.

``scored_answers`` is the input of every NPS report: numeric answers of
submitted responses with their field and form.  The answers-responses join is
the one large join (shuffle on response id); forms and items are dimension
tables, broadcast only after their size is checked.

Running NPS is skew-safe: instead of one window over all answers of a field
(one task for a busy field), answers are windowed per (form, field, minute)
and each minute's running counts are offset by the totals of the field's
earlier minutes (``functions.frames.segmented_running_sums``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formlake.functions import nps as N
from formlake.functions.frames import (broadcast_if_bounded, earlier_segment_totals,
                                       segmented_running_sums)
from formlake.functions.values import closing_monday, numeric_value


def super_answers(answers: DataFrame, responses: DataFrame, items: DataFrame,
                  forms: DataFrame) -> DataFrame:
    """Each answer with its response, field and form.

    A response without answers appears once with NULL answer columns.  Fields
    nobody answered give no row: the view starts from responses, not items.
    """
    r = responses.select(F.col("id").alias("response_id"), F.col("form").alias("form_id"),
                         "ip_address", "landed", "submitted")
    a = answers.select(F.col("id").alias("_aid"), F.col("response").alias("_resp"),
                       "sequence", F.col("field").alias("_field"), "data_type_hint", "answer")
    f = broadcast_if_bounded(forms.select(F.col("id").alias("_fid"),
                                          F.col("title").alias("form_title")))
    it = broadcast_if_bounded(items.select(
        F.col("id").alias("field_id"), F.col("name").alias("field_name"),
        F.col("parent_id").alias("field_parent_id"),
        F.col("parent_name").alias("field_parent_name"), "position", "type",
        F.col("title").alias("field_title"), F.col("description").alias("field_description")))
    j = (r.join(a, r["response_id"] == a["_resp"], "left")
         .join(f, F.col("form_id") == f["_fid"], "left")
         .join(it, F.col("_field") == it["field_id"], "left"))
    return j.select(F.col("_aid").alias("id"), "response_id", "ip_address", "landed",
                    "submitted", "form_id", "form_title", "sequence", "field_id", "field_name",
                    "field_parent_id", "field_parent_name", "position", "type", "field_title",
                    "field_description", "data_type_hint", "answer")


def scored_with_response(answers: DataFrame, responses: DataFrame, items: DataFrame,
                         forms: DataFrame) -> DataFrame:
    """``scored_answers`` plus the answer's response id."""
    a = answers.where(F.col("data_type_hint") == "number").select(
        F.col("id").alias("answer_id"), F.col("form").alias("form_id"),
        F.col("response"), F.col("field").alias("field_id"), "answer")
    it = broadcast_if_bounded(items.select(
        F.col("id").alias("_iid"), F.col("form").alias("_iform"),
        F.col("name").alias("field_name"), "type", F.col("title").alias("field_title")))
    f = broadcast_if_bounded(forms.select(F.col("id").alias("_fid"),
                                          F.col("title").alias("form_title")))
    r = responses.where(F.col("submitted").isNotNull()).select(
        F.col("id").alias("_rid"), "submitted")
    j = (a.join(it, (a["field_id"] == it["_iid"]) & (a["form_id"] == it["_iform"]))
         .join(f, F.col("form_id") == f["_fid"])
         .join(r, F.col("response") == r["_rid"]))
    return j.select("answer_id", "form_id", "field_id", "field_name", "type", "form_title",
                    "field_title", "submitted", numeric_value(F.col("answer")).alias("value"),
                    "response")


def scored_answers(answers: DataFrame, responses: DataFrame, items: DataFrame,
                   forms: DataFrame) -> DataFrame:
    """Numeric answers of submitted responses whose field and form are known.

    ``value`` is the answer read as a number; other text, NaN or infinity give
    NULL and the row stays (it counts in no bucket and not in the total).
    """
    return scored_with_response(answers, responses, items, forms).drop("response")


def nps_summary(scored: DataFrame) -> DataFrame:
    """NPS per form and field name, with first and last submission, mean and
    population standard deviation.  Descriptive columns take the group's least
    value."""
    agg = scored.groupBy("form_id", "field_name").agg(
        F.min("submitted").alias("first"), F.max("submitted").alias("last"),
        F.min("type").alias("type"), F.min("form_title").alias("form_title"),
        F.min("field_title").alias("field_title"),
        *N.bucket_counts(F.col("value")),
        F.avg("value").alias("average"), F.stddev_pop("value").alias("std_deviation"))
    return agg.select("form_id", "field_name", "first", "last", "type", "form_title",
                      "field_title",
                      N.nps(F.col("promoters"), F.col("detractors"), F.col("total")).alias("NPS"),
                      "detractors", "passives", "promoters", "total", "average", "std_deviation")


def _flags(scored: DataFrame) -> DataFrame:
    return scored.select("*", F.to_date("submitted").alias("_day"),
                         *N.bucket_flags(F.col("value")))


_FLAG_COLS = ("_detr", "_pass", "_prom", "_totl")


def _staged(scored: DataFrame, stage_to: str | None) -> DataFrame:
    """The scored answers, written once to ``stage_to`` when given.

    The windows below read their input in several branches that prune
    different columns, so Spark cannot share one scan between them; staging
    makes the answers-responses join run once.
    """
    if stage_to is None:
        return scored
    scored.write.mode("errorifexists").parquet(stage_to)
    return scored.sparkSession.read.parquet(stage_to)


def nps_windows(scored: DataFrame, stage_to: str | None = None) -> DataFrame:
    """Every scored answer with its day's bucket counts and the running counts.

    Skew-safe for a field that holds a large share of all answers, and one
    pass over the scored answers: rows are windowed per (form, field, minute)
    for the running counts inside the minute; a small table of minute totals
    gives both the totals of earlier minutes (added to the running counts)
    and the day totals; that table is joined back once on (form, field,
    minute), matching the rows' existing partitioning.
    """
    scored = _staged(scored, stage_to)
    keys = ["form_id", "field_id"]
    cols = list(_FLAG_COLS)
    rows, totals = segmented_running_sums(
        _flags(scored), keys, [F.col("submitted"), F.col("answer_id")], cols,
        segment=F.date_trunc("minute", F.col("submitted")))
    day = F.to_date("_seg")
    days = totals.groupBy(*keys, day.alias("_sday")).agg(
        *[F.sum(c + "_t").alias(c + "_day") for c in cols])
    per_minute = (earlier_segment_totals(totals, keys, cols)
                  .withColumn("_sday", day)
                  .join(days, [*keys, "_sday"]))
    out = rows.join(per_minute, [*keys, "_seg"])
    names = {"_detr": ("detractors", "detr_cumulative"), "_pass": ("passives", "pass_cumulative"),
             "_prom": ("promoters", "prom_cumulative"), "_totl": ("total", "totl_cumulative")}
    picked = []
    for c, (day_name, cum_name) in names.items():
        picked.append(F.col(c + "_day").cast("long").alias(day_name))
        picked.append((F.col(c + "_o") + F.col(c + "_w")).cast("long").alias(cum_name))
    out = out.select(*scored.columns, *picked)
    return (out.withColumn("NPS_ofdate", N.nps(F.col("promoters"), F.col("detractors"),
                                                 F.col("total")))
            .withColumn("NPS_cumulative", N.nps(F.col("prom_cumulative"),
                                                F.col("detr_cumulative"),
                                                F.col("totl_cumulative"))))


def nps_of_day(scored: DataFrame, stage_to: str | None = None) -> DataFrame:
    """On every scored answer, the bucket counts and NPS of its submission day,
    per form and field id."""
    rows = _flags(_staged(scored, stage_to))
    keys = ["form_id", "field_id", "_day"]
    names = dict(zip(_FLAG_COLS, ("detractors", "passives", "promoters", "total")))
    days = rows.groupBy(*keys).agg(*[F.sum(c).cast("long").alias(name) for c, name in names.items()])
    return rows.select(*keys, "answer_id", F.col("submitted").alias("date")).join(days, keys).select(
        "answer_id", "form_id", "field_id", "date", *names.values(),
        N.nps(F.col("promoters"), F.col("detractors"), F.col("total")).alias("NPS_ofdate"))


def nps_cumulative(scored: DataFrame, stage_to: str | None = None) -> DataFrame:
    """Running bucket counts and NPS in submission order (ties by answer id),
    per form and field id."""
    return nps_windows(scored, stage_to).select(
        "answer_id", "form_id", "field_id", F.col("submitted").alias("date"),
        "detr_cumulative", "pass_cumulative", "prom_cumulative", "totl_cumulative",
        "NPS_cumulative")


NPS_DAILY_COLUMNS = ["answer_id", "form_id", "field_name", "date", "type", "form_title",
                     "field_title", "NPS_ofdate", "detractors", "passives", "promoters", "total",
                     "NPS_cumulative", "detr_cumulative", "pass_cumulative", "prom_cumulative",
                     "totl_cumulative"]


def nps_daily(scored: DataFrame, sort: bool = True, stage_to: str | None = None) -> DataFrame:
    """The daily NPS view: one row per scored answer with its day's NPS and the
    running NPS, sorted by form, field and time."""
    out = nps_windows(scored, stage_to).withColumn("date", F.col("submitted"))
    if sort:
        out = out.orderBy("form_id", "field_id", "date", "answer_id")
    return out.select(*NPS_DAILY_COLUMNS)


def nps_weekly(scored: DataFrame) -> DataFrame:
    """NPS per form, field name and week (Tuesday to Monday, labelled by the
    closing Monday): bucket counts and score of each week with answers."""
    agg = (scored.withColumn("week", closing_monday(F.to_date("submitted")))
           .groupBy("form_id", "field_name", "week").agg(*N.bucket_counts(F.col("value"))))
    return agg.select("form_id", "field_name", "week", "detractors", "passives", "promoters",
                      "total", N.nps(F.col("promoters"), F.col("detractors"),
                                     F.col("total")).alias("NPS"))


def watch_pairs(watchlist: DataFrame) -> DataFrame:
    """Distinct (form_id, field_name) pairs of a watch list, broadcast when small."""
    return broadcast_if_bounded(watchlist.select("form_id", "field_name").distinct())


def nps_watchlist(scored: DataFrame, watchlist: DataFrame) -> DataFrame:
    """``nps_summary`` of the watched (form, field name) pairs only.

    The semi-join runs before the aggregation; a pair listed twice counts once.
    """
    watched = scored.join(watch_pairs(watchlist), ["form_id", "field_name"], "left_semi")
    return nps_summary(watched).select("form_id", "field_name", "NPS", "detractors",
                                       "passives", "promoters", "total")


def nps_watch_report(scored: DataFrame, watchlist: DataFrame,
                     stage_to: str | None = None) -> DataFrame:
    """Daily NPS series of watched pairs with cumulative NPS as a percentage.

    Filtering before the windows is safe: a field id has one name, so whole
    window partitions are kept or dropped.
    """
    watched = scored.join(watch_pairs(watchlist), ["form_id", "field_name"], "left_semi")
    return (nps_daily(watched, stage_to=stage_to)
            .withColumn("nps_cumulative_pct", F.col("NPS_cumulative") * 100)
            .select("answer_id", "form_id", "field_name", "date", "NPS_ofdate",
                    "NPS_cumulative", "totl_cumulative", "nps_cumulative_pct"))


def answer_series(answers: DataFrame, responses: DataFrame, items: DataFrame,
                  watchlist: DataFrame) -> DataFrame:
    """Numeric series of watched fields: (id, form_id, field_name, submitted, value).

    Same rows as ``super_answers`` restricted to submitted responses and watched
    (form, field name) pairs: the form is the response's, the name the item's.
    """
    it = broadcast_if_bounded(items.select(F.col("id").alias("_iid"),
                                           F.col("name").alias("field_name")))
    r = responses.where(F.col("submitted").isNotNull()).select(
        F.col("id").alias("_rid"), F.col("form").alias("form_id"), "submitted")
    a = answers.select("id", "response", "field", "answer").join(
        it, F.col("field") == it["_iid"])
    j = a.join(r, a["response"] == r["_rid"]).join(watch_pairs(watchlist),
                                                  ["form_id", "field_name"], "left_semi")
    return j.select("id", "form_id", "field_name", "submitted",
                    numeric_value(F.col("answer")).alias("value"))


def answers_per_week(series: DataFrame) -> DataFrame:
    """Answers per form and week (Tuesday to Monday, labelled by the closing
    Monday), every week from the form's first to last, empty weeks as 0."""
    weekly = (series.withColumn("week", closing_monday(F.to_date("submitted")))
              .groupBy("form_id", "week").agg(F.count(F.lit(1)).alias("answers")))
    return fill_weeks(weekly, "form_id", {"answers": 0})


def fill_weeks(weekly: DataFrame, key: str, zero: dict) -> DataFrame:
    """Add the missing weeks between each key's first and last week."""
    span = weekly.groupBy(key).agg(F.min("week").alias("_lo"), F.max("week").alias("_hi"))
    calendar = span.select(key, F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 7 DAYS")))
                           .alias("week"))
    return calendar.join(weekly, [key, "week"], "left").fillna(zero)


def nps_by_hidden_value(answers: DataFrame, responses: DataFrame, items: DataFrame,
                        forms: DataFrame, hidden_name: str = "utm_source") -> DataFrame:
    """NPS per form, field name and the response's value of one hidden field.

    The hidden value is the stored text, unchanged (case and spaces matter);
    responses without it form their own NULL group.
    """
    hidden_items = broadcast_if_bounded(items.where(F.col("name") == hidden_name).select(
        F.col("id").alias("_hid")))
    sources = (answers.where(F.col("data_type_hint") == "hidden")
               .join(hidden_items, F.col("field") == hidden_items["_hid"])
               .groupBy(F.col("response").alias("_sresp"))
               .agg(F.min("answer").alias("source")))
    scored = scored_with_response(answers, responses, items, forms)
    j = scored.join(sources, scored["response"] == sources["_sresp"], "left")
    agg = j.groupBy("form_id", "field_name", "source").agg(*N.bucket_counts(F.col("value")))
    return agg.select("form_id", "field_name", "source", "promoters", "detractors", "total",
                      N.nps(F.col("promoters"), F.col("detractors"), F.col("total")).alias("NPS"))


def field_answer_counts(answers: DataFrame, responses: DataFrame,
                        items: DataFrame) -> DataFrame:
    """Per item (groups and statements excluded): the form's submitted responses
    and how many of them answered the item."""
    submitted = responses.where(F.col("submitted").isNotNull()).select(
        F.col("id").alias("_rid"), F.col("form").alias("_rform"))
    per_form = submitted.groupBy(F.col("_rform").alias("form")).agg(
        F.count(F.lit(1)).alias("submitted"))
    answered = (answers.select("response", "field")
                .join(submitted, F.col("response") == submitted["_rid"])
                .select("field", "_rform", "response").distinct()
                .groupBy(F.col("field").alias("_field"), F.col("_rform").alias("_aform"))
                .agg(F.count(F.lit(1)).alias("answered")))
    it = items.where(~F.coalesce(F.col("type").isin("group", "statement"), F.lit(False))) \
        .select("form", "id", "name")
    out = (it.join(per_form, "form", "left")
           .join(answered, (F.col("id") == F.col("_field")) & (F.col("form") == F.col("_aform")),
                 "left"))
    sub = F.coalesce(F.col("submitted"), F.lit(0)).cast("long")
    ans = F.coalesce(F.col("answered"), F.lit(0)).cast("long")
    return out.select("form", "id", "name", sub.alias("submitted"), ans.alias("answered"),
                      F.when(sub == 0, F.lit(None).cast("double"))
                      .otherwise(ans / sub).alias("rate"))


# SQL (DuckDB dialect) stating what the NPS views return.
_VALUE_SQL = ("CASE WHEN isnan(TRY_CAST(trim(a.answer) AS DOUBLE)) OR "
              "isinf(TRY_CAST(trim(a.answer) AS DOUBLE)) THEN NULL "
              "ELSE TRY_CAST(trim(a.answer) AS DOUBLE) END")

SCORED_ANSWERS_SQL = f"""
SELECT a.id AS answer_id, a.form AS form_id, a.field AS field_id, i.name AS field_name, i.type,
       f.title AS form_title, i.title AS field_title, r.submitted, {_VALUE_SQL} AS value
FROM stored_answers a
JOIN stored_responses r ON r.id = a.response AND r.submitted IS NOT NULL
JOIN stored_form_items i ON i.id = a.field AND i.form = a.form
JOIN stored_forms f ON f.id = a.form
WHERE a.data_type_hint = 'number'
"""

_BUCKETS_SQL = """count(CASE WHEN value < 7 THEN 1 END) AS detractors,
       count(CASE WHEN value >= 7 AND value <= 8 THEN 1 END) AS passives,
       count(CASE WHEN value >= 9 THEN 1 END) AS promoters, count(value) AS total"""

NPS_SUMMARY_SQL = f"""
SELECT form_id, field_name, first, last, type, form_title, field_title,
       (promoters - detractors)::DOUBLE / nullif(total, 0) AS "NPS",
       detractors, passives, promoters, total, average, std_deviation
FROM (SELECT form_id, field_name, min(submitted) AS first, max(submitted) AS last,
             min(type) AS type, min(form_title) AS form_title, min(field_title) AS field_title,
             {_BUCKETS_SQL}, avg(value) AS average, stddev_pop(value) AS std_deviation
      FROM ({SCORED_ANSWERS_SQL}) GROUP BY 1, 2)
"""

_DAY_WINDOW = "OVER (PARTITION BY form_id, field_id, CAST(submitted AS DATE))"
_RUN_WINDOW = ("OVER (PARTITION BY form_id, field_id ORDER BY submitted, answer_id "
               "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)")

NPS_OF_DAY_SQL = f"""
SELECT answer_id, form_id, field_id, submitted AS date, detractors, passives, promoters, total,
       (promoters - detractors)::DOUBLE / nullif(total, 0) AS "NPS_ofdate"
FROM (SELECT *, count(CASE WHEN value < 7 THEN 1 END) {_DAY_WINDOW} AS detractors,
             count(CASE WHEN value >= 7 AND value <= 8 THEN 1 END) {_DAY_WINDOW} AS passives,
             count(CASE WHEN value >= 9 THEN 1 END) {_DAY_WINDOW} AS promoters,
             count(value) {_DAY_WINDOW} AS total
      FROM ({SCORED_ANSWERS_SQL}))
"""

NPS_CUMULATIVE_SQL = f"""
SELECT answer_id, form_id, field_id, submitted AS date, detr_cumulative, pass_cumulative,
       prom_cumulative, totl_cumulative,
       (prom_cumulative - detr_cumulative)::DOUBLE / nullif(totl_cumulative, 0)
         AS "NPS_cumulative"
FROM (SELECT *, count(CASE WHEN value < 7 THEN 1 END) {_RUN_WINDOW} AS detr_cumulative,
             count(CASE WHEN value >= 7 AND value <= 8 THEN 1 END) {_RUN_WINDOW} AS pass_cumulative,
             count(CASE WHEN value >= 9 THEN 1 END) {_RUN_WINDOW} AS prom_cumulative,
             count(value) {_RUN_WINDOW} AS totl_cumulative
      FROM ({SCORED_ANSWERS_SQL}))
"""

NPS_DAILY_SQL = f"""
SELECT s.answer_id, s.form_id, s.field_name, s.submitted AS date, s.type, s.form_title,
       s.field_title, d."NPS_ofdate", d.detractors, d.passives, d.promoters, d.total,
       c."NPS_cumulative", c.detr_cumulative, c.pass_cumulative, c.prom_cumulative,
       c.totl_cumulative
FROM ({SCORED_ANSWERS_SQL}) s
JOIN ({NPS_OF_DAY_SQL}) d ON d.answer_id = s.answer_id
JOIN ({NPS_CUMULATIVE_SQL}) c ON c.answer_id = s.answer_id
"""

NPS_WEEKLY_SQL = f"""
SELECT form_id, field_name, week, detractors, passives, promoters, total,
       (promoters - detractors)::DOUBLE / nullif(total, 0) AS "NPS"
FROM (SELECT form_id, field_name,
             CAST(CAST(submitted AS DATE) + to_days(CAST((8 - isodow(CAST(submitted AS DATE))) % 7
                  AS INTEGER)) AS DATE) AS week,
             {_BUCKETS_SQL}
      FROM ({SCORED_ANSWERS_SQL}) GROUP BY 1, 2, 3)
"""

NPS_WATCHLIST_SQL = f"""
SELECT form_id, field_name, "NPS", detractors, passives, promoters, total
FROM ({NPS_SUMMARY_SQL})
WHERE (form_id, field_name) IN (SELECT (form_id, field_name) FROM watchlist)
"""

NPS_WATCH_REPORT_SQL = f"""
SELECT answer_id, form_id, field_name, date, "NPS_ofdate", "NPS_cumulative", totl_cumulative,
       "NPS_cumulative" * 100 AS nps_cumulative_pct
FROM ({NPS_DAILY_SQL})
WHERE (form_id, field_name) IN (SELECT (form_id, field_name) FROM watchlist)
"""

SUPER_ANSWERS_SQL = """
SELECT a.id, r.id AS response_id, r.ip_address, r.landed, r.submitted, r.form AS form_id,
       f.title AS form_title, a.sequence, i.id AS field_id, i.name AS field_name,
       i.parent_id AS field_parent_id, i.parent_name AS field_parent_name, i.position, i.type,
       i.title AS field_title, i.description AS field_description, a.data_type_hint, a.answer
FROM stored_responses r
LEFT JOIN stored_answers a ON a.response = r.id
LEFT JOIN stored_forms f ON f.id = r.form
LEFT JOIN stored_form_items i ON i.id = a.field
"""

ANSWER_SERIES_SQL = f"""
SELECT id, form_id, field_name, submitted,
       CASE WHEN isnan(TRY_CAST(trim(answer) AS DOUBLE)) OR isinf(TRY_CAST(trim(answer) AS DOUBLE))
            THEN NULL ELSE TRY_CAST(trim(answer) AS DOUBLE) END AS value
FROM ({SUPER_ANSWERS_SQL})
WHERE submitted IS NOT NULL AND id IS NOT NULL
  AND (form_id, field_name) IN (SELECT (form_id, field_name) FROM watchlist)
"""

ANSWERS_PER_WEEK_SQL = f"""
WITH w AS (SELECT form_id, CAST(CAST(submitted AS DATE)
                  + to_days(CAST((8 - isodow(CAST(submitted AS DATE))) % 7 AS INTEGER)) AS DATE)
                  AS week FROM ({ANSWER_SERIES_SQL})),
     g AS (SELECT form_id, week, count(*) AS answers FROM w GROUP BY 1, 2),
     span AS (SELECT form_id, min(week) AS lo, max(week) AS hi FROM g GROUP BY 1),
     cal AS (SELECT form_id, CAST(unnest(generate_series(lo, hi, INTERVAL 7 DAY)) AS DATE)
                    AS week FROM span)
SELECT cal.form_id, cal.week, coalesce(g.answers, 0) AS answers
FROM cal LEFT JOIN g ON g.form_id = cal.form_id AND g.week = cal.week
"""

NPS_BY_HIDDEN_VALUE_SQL = f"""
WITH src AS (SELECT a.response, min(a.answer) AS source
             FROM stored_answers a JOIN stored_form_items i ON i.id = a.field
             WHERE a.data_type_hint = 'hidden' AND i.name = 'utm_source'
             GROUP BY a.response),
     scored AS (SELECT s.*, src.source FROM ({SCORED_ANSWERS_SQL.replace(
         "SELECT a.id AS answer_id", "SELECT a.response, a.id AS answer_id")}) s
                LEFT JOIN src ON src.response = s.response)
SELECT form_id, field_name, source, count(CASE WHEN value >= 9 THEN 1 END) AS promoters,
       count(CASE WHEN value < 7 THEN 1 END) AS detractors, count(value) AS total,
       (count(CASE WHEN value >= 9 THEN 1 END) - count(CASE WHEN value < 7 THEN 1 END))::DOUBLE / nullif(count(value), 0) AS "NPS"
FROM scored GROUP BY 1, 2, 3
"""

FIELD_ANSWER_COUNTS_SQL = """
WITH sub AS (SELECT id, form FROM stored_responses WHERE submitted IS NOT NULL),
     per_form AS (SELECT form, count(*) AS submitted FROM sub GROUP BY form),
     answered AS (SELECT a.field, sub.form, count(DISTINCT a.response) AS answered
                  FROM stored_answers a JOIN sub ON sub.id = a.response GROUP BY 1, 2)
SELECT i.form, i.id, i.name, coalesce(p.submitted, 0) AS submitted,
       coalesce(x.answered, 0) AS answered,
       CASE WHEN coalesce(p.submitted, 0) = 0 THEN NULL
            ELSE coalesce(x.answered, 0)::DOUBLE / p.submitted END AS rate
FROM stored_form_items i
LEFT JOIN per_form p ON p.form = i.form
LEFT JOIN answered x ON x.field = i.id AND x.form = i.form
WHERE i.type IS NULL OR i.type NOT IN ('group', 'statement')
"""
