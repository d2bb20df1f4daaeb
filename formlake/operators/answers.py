"""Chosen response documents to the ``answers`` table.

Each response gives one answer row per hidden value (in document order,
abandoned visits included) and then one per answered field (in list order);
``sequence`` numbers them from 0.  Values are stored as text:

* hidden values unchanged (JSON null stays NULL), hint ``hidden``;
* scalar answers: the member named by the answer's ``type``, strings
  unchanged, booleans ``True``/``False``, numbers in shortest round-trip form,
  objects as compact JSON;
* ``choice``: compact JSON of choice id to label, then ``other``;
* ``choices``: ids paired with labels by position (stopping at the shorter
  list; a repeated id keeps its first position and last label), then ``other``.

The whole row set of one response is built with array functions inside that
response's row and exploded once, so no shuffle is needed.  Row ids are keys
over form + response + field id (or hidden name), see ``functions.keys``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formlake import schemas
from formlake.functions.keys import DEFAULT_SCHEME, answer_keys, row_key
from formlake.functions.values import answer_text

_ENTRY = "array<struct<k:string,v:string>>"
_CHOICE_TYPES = ("choice", "choices")


def _first_key_last_value(entries: Column) -> Column:
    """Dictionary semantics for (k, v) entries: a repeated key keeps its first
    position and its last value."""
    keys = F.transform(entries, lambda e: e["k"])
    last_value = F.transform(entries, lambda e: F.struct(
        e["k"].alias("k"),
        F.element_at(F.filter(entries, lambda x: x["k"] == e["k"]), -1)["v"].alias("v")))
    return F.filter(last_value, lambda e, i: F.array_position(keys, e["k"]) == i + 1)


def _json_object(entries: Column) -> Column:
    return F.to_json(F.map_from_entries(_first_key_last_value(entries)))


def _maybe(cond: Column, entry: Column) -> Column:
    return F.when(cond, F.array(entry)).otherwise(F.array().cast(_ENTRY))


def _kv(k: Column, v: Column) -> Column:
    return F.struct(k.alias("k"), v.alias("v"))


def choice_json(raw: Column) -> Column:
    """Single choice as compact JSON: id to label if there is a label, then other."""
    c = F.from_json(raw, schemas.CHOICE_VALUE)
    entries = F.concat(
        _maybe(c["label"].isNotNull(), _kv(F.coalesce(c["id"], F.lit("null")), c["label"])),
        _maybe(c["other"].isNotNull(), _kv(F.lit("other"), c["other"])))
    return _json_object(entries)


def choices_json(raw: Column) -> Column:
    """Multi choice as compact JSON: ids paired with labels in order, then other."""
    c = F.from_json(raw, schemas.CHOICE_VALUE)
    ids = F.coalesce(c["ids"], F.array().cast("array<string>"))
    labels = c["labels"]
    n = F.least(F.size(ids), F.size(labels))
    pairs = F.when(labels.isNull(), F.array().cast(_ENTRY)).otherwise(
        F.zip_with(F.slice(ids, 1, n), F.slice(labels, 1, n),
                   lambda i, lab: _kv(F.coalesce(i, F.lit("null")), lab)))
    entries = F.concat(pairs, _maybe(c["other"].isNotNull(), _kv(F.lit("other"), c["other"])))
    return _json_object(entries)


def choice_text(answer_type: Column, raw: Column) -> Column:
    """Readable choice text: labels joined by '|' then other; a single choice's
    label, else its other; NULL when there is nothing."""
    c = F.from_json(raw, schemas.CHOICE_VALUE)
    parts = F.concat(F.coalesce(c["labels"], F.array().cast("array<string>")),
                     F.when(c["other"].isNotNull(), F.array(c["other"]))
                     .otherwise(F.array().cast("array<string>")))
    multi = F.when(F.size(F.filter(parts, lambda p: p.isNotNull())) > 0, F.array_join(parts, "|"))
    return F.when(answer_type == "choices", multi).otherwise(F.coalesce(c["label"], c["other"]))


def with_answer_entries(docs: DataFrame, out: str = "entries") -> DataFrame:
    """Add the ordered (kind, key, type, raw) entries of each response document.

    Hidden members come first with dictionary semantics for repeated names.
    Answers follow, skipping null elements and answers without a field id; a
    field answered twice keeps its first answer.

    The arrays are built in separate projections, so every array referenced
    inside a lambda is a computed column: each answer's field JSON is read
    once, not once per element of the list.
    """
    hidden_kv = F.coalesce(F.transform(F.map_entries("hidden"),
                                       lambda e: _kv(e["key"], e["value"])),
                           F.array().cast(_ENTRY))
    regular = F.filter(F.transform(
        F.filter(F.coalesce(F.col("answers"), F.array().cast("array<map<string,string>>")),
                 lambda a: a.isNotNull()),
        lambda a: F.struct(F.lit("answer").alias("kind"),
                           F.get_json_object(a["field"], "$.id").alias("key"),
                           a["type"].alias("type"),
                           F.try_element_at(a, a["type"]).alias("raw"))),
        lambda e: e["key"].isNotNull())
    step1 = docs.withColumn("_hkv", hidden_kv).withColumn("_reg", regular)
    step2 = (step1.withColumn("_hkeys", F.transform("_hkv", lambda e: e["k"]))
             .withColumn("_rkeys", F.transform("_reg", lambda e: e["key"])))
    hkv = F.col("_hkv")
    hidden_last = F.transform(hkv, lambda e: F.struct(
        e["k"].alias("k"),
        F.element_at(F.filter(hkv, lambda x: x["k"] == e["k"]), -1)["v"].alias("v")))
    hidden_once = F.when(F.size(F.array_distinct("_hkeys")) == F.size("_hkeys"), hkv).otherwise(
        F.filter(hidden_last, lambda e, i: F.array_position(F.col("_hkeys"), e["k"]) == i + 1))
    hidden_e = F.transform(hidden_once, lambda e: F.struct(
        F.lit("hidden").alias("kind"), e["k"].alias("key"), F.lit("hidden").alias("type"),
        e["v"].alias("raw")))
    regular_once = F.when(F.size(F.array_distinct("_rkeys")) == F.size("_rkeys"),
                          F.col("_reg")).otherwise(
        F.filter("_reg", lambda e, i: F.array_position(F.col("_rkeys"), e["key"]) == i + 1))
    return step2.withColumn(out, F.concat(hidden_e, regular_once)).drop(
        "_hkv", "_reg", "_hkeys", "_rkeys")


def answer_entries(chosen: DataFrame) -> DataFrame:
    """One row per entry: form, response, sequence, kind, key, type, raw."""
    docs = chosen.select("form", F.col("response_id").alias("response"), "hidden", "answers")
    return with_answer_entries(docs).select(
        "form", "response", F.posexplode("entries").alias("sequence", "e")
    ).select("form", "response", F.col("sequence").cast("int").alias("sequence"),
             F.col("e.kind").alias("kind"), F.col("e.key").alias("key"),
             F.col("e.type").alias("type"), F.col("e.raw").alias("raw"))


def answers_table(entries: DataFrame, scheme: str = DEFAULT_SCHEME) -> DataFrame:
    """Answer rows in the ``answers`` table's column order."""
    hidden = F.col("kind") == "hidden"
    keys = answer_keys(F.col("form"), F.col("response"), F.col("key"), hidden, scheme)
    text = (F.when(hidden, F.col("raw"))
            .when(F.col("type") == "choice", choice_json(F.col("raw")))
            .when(F.col("type") == "choices", choices_json(F.col("raw")))
            .otherwise(answer_text(F.col("type"), F.col("raw"))))
    return (entries.select("*", keys.alias("_k"))
            .select(F.col("_k.id").alias("id"), "form", "response", "sequence",
                    F.col("_k.field").alias("field"), F.col("type").alias("data_type_hint"),
                    text.alias("answer")))


def answers_flatten(chosen: DataFrame, scheme: str = DEFAULT_SCHEME) -> DataFrame:
    """The ``answers`` table of chosen documents: hidden values, then answers."""
    return answers_table(answer_entries(chosen), scheme)


def answers_hidden(chosen: DataFrame, scheme: str = DEFAULT_SCHEME) -> DataFrame:
    """Answer rows of hidden values only."""
    return answers_table(answer_entries(chosen).where(F.col("kind") == "hidden"), scheme)


def answers_scalar(chosen: DataFrame, scheme: str = DEFAULT_SCHEME) -> DataFrame:
    """Answer rows of non-choice answers."""
    e = answer_entries(chosen)
    return answers_table(e.where((F.col("kind") == "answer")
                                 & ~F.coalesce(F.col("type").isin(*_CHOICE_TYPES), F.lit(False))),
                         scheme)


def answers_choice(chosen: DataFrame, scheme: str = DEFAULT_SCHEME) -> DataFrame:
    """Answer rows of single-choice answers."""
    return answers_table(answer_entries(chosen).where(
        (F.col("kind") == "answer") & (F.col("type") == "choice")), scheme)


def answers_multi_choice(chosen: DataFrame, scheme: str = DEFAULT_SCHEME) -> DataFrame:
    """Answer rows of multi-choice answers."""
    return answers_table(answer_entries(chosen).where(
        (F.col("kind") == "answer") & (F.col("type") == "choices")), scheme)


def answers_choice_text(chosen: DataFrame, scheme: str = DEFAULT_SCHEME) -> DataFrame:
    """Choice answers in readable form: (id, response, field, data_type_hint, answer)."""
    e = answer_entries(chosen).where(
        (F.col("kind") == "answer") & F.col("type").isin(*_CHOICE_TYPES))
    return e.select(
        row_key(F.col("form"), F.col("response"), F.col("key"), scheme=scheme).alias("id"),
        "response", F.col("key").alias("field"), F.col("type").alias("data_type_hint"),
        choice_text(F.col("type"), F.col("raw")).alias("answer"))


# Characters removed by default from stored text: the zero-width space.
ZERO_WIDTH_SPACE = "\u200b"


def answers_clean_text(answers: DataFrame, chars: str = ZERO_WIDTH_SPACE) -> DataFrame:
    """Remove every character of ``chars`` from the answer text; (id, answer, changed)."""
    cleaned = F.translate(F.col("answer"), chars, "")
    return answers.select("id", cleaned.alias("answer"),
                          F.coalesce(cleaned != F.col("answer"), F.lit(False)).alias("changed"))


# SQL (DuckDB dialect) for the text clean-up.
ANSWERS_CLEAN_TEXT_SQL = """
SELECT id, replace(answer, chr(8203), '') AS answer,
       coalesce(replace(answer, chr(8203), '') <> answer, false) AS changed
FROM stored_answers
"""
