"""Scans of landed API pages.

The survey API is polled by a fetcher that lands every page as it arrives:
form-list pages (``form_pages``), one row per form-definition fetch
(``form_defs``) and response pages (``response_pages``, items kept as raw JSON
text).  Landing raw pages once means task retries and the several projections
never fetch again.  These scans turn the pages into documents; they parse each
body once with a declared schema and never infer one.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from formlake import schemas
from formlake.functions.frames import spread_small_input
from formlake.functions.values import wall_clock


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A table stored as ``<tables_dir>/<name>.parquet``.

    Landed page tables and the watch list are read with their declared
    schemas (``schemas.LANDED``), so a file with extra or retyped columns
    cannot change what the jobs see.
    """
    reader = spark.read
    if name in schemas.LANDED:
        reader = reader.schema(schemas.LANDED[name])
    return reader.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def scan_forms(form_pages: DataFrame) -> DataFrame:
    """One row per listed form per landed form-list page.

    Bodies without an ``items`` array (error objects) give no rows.  ``updated``
    is the listing's ``last_updated_at`` as wall-clock time.
    """
    body = F.from_json("body", schemas.FORM_LIST_BODY)
    return (form_pages
            .select("fetch_id", F.col("fetched_at").cast("timestamp_ntz").alias("fetched_at"),
                    F.explode(body["items"]).alias("f"))
            .select("fetch_id", "fetched_at",
                    F.col("f.id").alias("id"),
                    F.col("f.title").alias("title"),
                    F.col("f._links.display").alias("url"),
                    wall_clock(F.col("f.last_updated_at")).alias("updated")))


def usable_definition(body) -> F.Column:
    """A definition is usable when it is a JSON object without an error ``code``."""
    keys = F.json_object_keys(body)
    return keys.isNotNull() & ~F.array_contains(keys, "code")


def scan_form_definitions(form_defs: DataFrame,
                          forms: Iterable[str] | None = None) -> DataFrame:
    """The latest usable definition of each form (ties: the greatest body text).

    ``forms`` optionally limits the scan to some form ids; the filter reaches
    the Parquet reader.  Forms without a usable definition give no row.
    """
    defs = form_defs
    if forms is not None:
        defs = defs.where(F.col("form").isin(list(forms)))
    latest = (defs.where(usable_definition(F.col("body")))
              .groupBy("form")
              .agg(F.max(F.struct(F.col("fetched_at").cast("timestamp_ntz").alias("fetched_at"),
                                  F.col("body"))).alias("d")))
    return latest.select("form", "d.fetched_at", "d.body")


def scan_responses(response_pages: DataFrame) -> DataFrame:
    """One row per response document of every page that landed with items.

    Failed pages (``items`` NULL) give no rows here; see
    ``operators.quality.quarantine_response_docs``.  ``pos`` is the document's
    index in its page.  ``parsed`` holds the document read with
    ``schemas.RESPONSE_DOC``; ``valid`` is true when the document is one JSON
    object, with nothing after it, that has ``response_id`` and ``landed_at`` as
    strings.  Repeated documents stay repeated.

    Each document is parsed once, inside the page row before it is exploded,
    so that filters on the parsed members cannot be pushed below the parse
    and repeat it.
    """
    pages = spread_small_input(response_pages.where(F.col("items").isNotNull()))
    entries = F.transform("items", lambda doc, i: F.struct(
        i.alias("pos"), doc.alias("doc"), only_object(doc, schemas.RESPONSE_DOC).alias("parsed")))
    docs = pages.select("fetch_id", "form", "completed",
                        F.col("since").cast("timestamp_ntz").alias("since"),
                        F.col("fetched_at").cast("timestamp_ntz").alias("fetched_at"),
                        F.inline(entries))
    return docs.withColumn("valid", F.coalesce(_is_text("response_id") & _is_text("landed_at"),
                                               F.lit(False)))


def only_object(doc: Column, schema: T.DataType | str) -> Column:
    """The document read with ``schema``; NULL unless it is exactly one JSON object.

    Read alone, an object followed by other text would pass; read as the only
    element of a list it does not.
    """
    kind = schema if isinstance(schema, str) else schema.simpleString()
    found = F.from_json(F.concat(F.lit("["), doc, F.lit("]")), f"array<{kind}>")
    return F.when(F.size(found) == 1, found[0])


def _is_text(member: str) -> Column:
    """True if a member of ``parsed`` was a JSON string.

    Reading turns other values into text, so text that could be one of those is
    looked up in the document again.
    """
    value = F.col(f"parsed.{member}")
    kind = F.schema_of_variant(F.try_variant_get(F.try_parse_json("doc"), f"$.{member}", "variant"))
    return F.when(value.rlike(r"^(-?[0-9.]+([eE][+-]?[0-9]+)?|true|false|[{\[].*)$"),
                  kind == "STRING").otherwise(value.isNotNull())


def scan_responses_view(response_pages: DataFrame) -> DataFrame:
    """``scan_responses`` with only the page context, the raw document and ``valid``."""
    return scan_responses(response_pages).select(
        "fetch_id", F.col("pos").cast("int").alias("pos"), "form", "completed",
        "fetched_at", "doc", "valid")
