"""Schemas of the warehouse tables and of the landed JSON documents.

The warehouse schema is fixed and downstream SQL relies on its column order;
the landed documents have no declared schema, so the parsers below name only
the members the jobs read.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Warehouse tables, columns in their fixed order.
FORMS = T.StructType([
    T.StructField("id", T.StringType(), False),
    T.StructField("workspace", T.StringType()),
    T.StructField("updated", T.TimestampNTZType()),
    T.StructField("url", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("description", T.StringType()),
])

FORM_ITEMS = T.StructType([
    T.StructField("id", T.StringType(), False),
    T.StructField("parent_id", T.StringType()),
    T.StructField("form", T.StringType(), False),
    T.StructField("position", T.IntegerType(), False),
    T.StructField("name", T.StringType()),
    T.StructField("parent_name", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("description", T.StringType()),
])

RESPONSES = T.StructType([
    T.StructField("id", T.StringType(), False),
    T.StructField("form", T.StringType(), False),
    T.StructField("ip_address", T.StringType()),
    T.StructField("landed", T.TimestampNTZType()),
    T.StructField("submitted", T.TimestampNTZType()),
    T.StructField("agent", T.StringType()),
    T.StructField("referer", T.StringType()),
])

ANSWERS = T.StructType([
    T.StructField("id", T.StringType(), False),
    T.StructField("form", T.StringType(), False),
    T.StructField("response", T.StringType(), False),
    T.StructField("sequence", T.IntegerType(), False),
    T.StructField("field", T.StringType(), False),
    T.StructField("data_type_hint", T.StringType()),
    T.StructField("answer", T.StringType()),
])

OPTIONS = T.StructType([
    T.StructField("id", T.IntegerType(), False),
    T.StructField("name", T.StringType(), False),
    T.StructField("value", T.StringType()),
    T.StructField("comment", T.StringType()),
])

SYNCLOG = T.StructType([
    T.StructField("id", T.IntegerType(), False),
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("version", T.StringType()),
    T.StructField("forms", T.LongType()),
    T.StructField("form_items", T.LongType()),
    T.StructField("responses", T.LongType()),
    T.StructField("answers", T.LongType()),
])

TABLES = {
    "forms": FORMS,
    "form_items": FORM_ITEMS,
    "responses": RESPONSES,
    "answers": ANSWERS,
    "options": OPTIONS,
    "synclog": SYNCLOG,
}

# The four tables a sync loads, in load order (responses last, so that a crash
# between tables never moves the cursor past answers that were not stored).
LOAD_ORDER = ("forms", "form_items", "answers", "responses")

# Landed page tables.
FORM_PAGES = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("body", T.StringType()),
])

FORM_DEFS = T.StructType([
    T.StructField("form", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("body", T.StringType()),
])

RESPONSE_PAGES = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("form", T.StringType()),
    T.StructField("completed", T.BooleanType()),
    T.StructField("since", T.TimestampNTZType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("total_items", T.LongType()),
    T.StructField("items", T.ArrayType(T.StringType())),
])

WATCHLIST = T.StructType([
    T.StructField("form_id", T.StringType()),
    T.StructField("field_name", T.StringType()),
    T.StructField("comment", T.StringType()),
])

# JSON documents inside the landed pages.
FORM_LIST_BODY = T.StructType([
    T.StructField("items", T.ArrayType(T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("last_updated_at", T.StringType()),
        T.StructField("_links", T.StructType([T.StructField("display", T.StringType())])),
    ]))),
])

_FIELD_CORE = [
    T.StructField("id", T.StringType()),
    T.StructField("ref", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("type", T.StringType()),
]

CHILD_FIELD = T.StructType(_FIELD_CORE + [
    T.StructField("properties", T.StructType([T.StructField("description", T.StringType())])),
])

TOP_FIELD = T.StructType(_FIELD_CORE + [
    T.StructField("properties", T.StructType([
        T.StructField("description", T.StringType()),
        T.StructField("fields", T.ArrayType(CHILD_FIELD)),
    ])),
])

DEFINITION_BODY = T.StructType([
    T.StructField("workspace", T.StructType([T.StructField("href", T.StringType())])),
    T.StructField("hidden", T.ArrayType(T.StringType())),
    T.StructField("fields", T.ArrayType(TOP_FIELD)),
])

# A response document.  Each answer is read as a map of member name to the
# member's JSON text, because the member holding the value is named by the
# answer's ``type``.
RESPONSE_DOC = T.StructType([
    T.StructField("response_id", T.StringType()),
    T.StructField("token", T.StringType()),
    T.StructField("landed_at", T.StringType()),
    T.StructField("submitted_at", T.StringType()),
    T.StructField("metadata", T.StructType([
        T.StructField("user_agent", T.StringType()),
        T.StructField("referer", T.StringType()),
        T.StructField("network_id", T.StringType()),
    ])),
    T.StructField("hidden", T.MapType(T.StringType(), T.StringType())),
    T.StructField("answers", T.ArrayType(T.MapType(T.StringType(), T.StringType()))),
])

CHOICE_VALUE = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("ids", T.ArrayType(T.StringType())),
    T.StructField("labels", T.ArrayType(T.StringType())),
    T.StructField("other", T.StringType()),
])


# Landed tables are read with these schemas, never with the files' own.
LANDED = {
    "form_pages": FORM_PAGES,
    "form_defs": FORM_DEFS,
    "response_pages": RESPONSE_PAGES,
    "watchlist": WATCHLIST,
}
