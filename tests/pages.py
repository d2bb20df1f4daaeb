"""Small landed pages built in tests; every document here is made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from formlake import schemas

T0 = dt.datetime(2020, 7, 1, 0, 0, 0)


def response_pages(spark, pages: list[dict]):
    """Rows of ``response_pages``; each page dict holds ``form``, ``items`` (dicts or
    raw strings) and optional ``completed``, ``since``, ``fetched_at``, ``fetch_id``."""
    rows = []
    for i, p in enumerate(pages):
        items = p.get("items")
        raw = None if items is None else [x if isinstance(x, str) else json.dumps(x)
                                          for x in items]
        rows.append((p.get("fetch_id", 1000 + i), p["form"], p.get("completed", True),
                     p.get("since"), p.get("fetched_at", T0 + dt.timedelta(minutes=i)), 1,
                     None if raw is None else len(raw), raw))
    return spark.createDataFrame(rows, schemas.RESPONSE_PAGES)


def form_defs(spark, defs: dict[str, dict]):
    return spark.createDataFrame([(form, T0, json.dumps(body)) for form, body in defs.items()],
                                 schemas.FORM_DEFS)


def form_pages(spark, forms: list[dict]):
    body = json.dumps({"total_items": len(forms), "page_count": 1, "items": forms})
    return spark.createDataFrame([(1, 1, T0, body)], schemas.FORM_PAGES)


def response(rid, landed, submitted=None, answers="absent", hidden=None, network="n1"):
    doc = {"response_id": rid, "token": rid, "landed_at": landed,
           "metadata": {"user_agent": "ua", "referer": "https://forms.example/F1",
                        "network_id": network}}
    if submitted is not None:
        doc["submitted_at"] = submitted
    if hidden is not None:
        doc["hidden"] = hidden
    if answers != "absent":
        doc["answers"] = answers
    return doc


def number(field, value):
    return {"field": {"id": field, "type": "opinion_scale", "ref": field}, "type": "number",
            "number": value}
