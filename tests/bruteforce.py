"""Plain-Python versions of the flattening rules, row by row, for small tables.

They read the Parquet inputs with pyarrow and apply each rule directly with
``json.loads``; the Spark jobs must return the same rows.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import json
import os

import pyarrow.parquet as pq


def table(tables_dir: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(tables_dir, f"{name}.parquet")).to_pylist()


def key(text: str) -> str:
    return base64.b85encode(hashlib.shake_256(text.encode("utf-8")).digest(20)).decode("ascii")


def wall(text):
    if not isinstance(text, str):
        return None
    try:
        return dt.datetime.fromisoformat(text.strip()).replace(tzinfo=None)
    except ValueError:
        return None


def loads(text):
    try:
        return json.loads(text)
    except (TypeError, ValueError):
        return None


def scan_forms(d):
    out = []
    for p in table(d, "form_pages"):
        body = loads(p["body"])
        items = body.get("items") if isinstance(body, dict) else None
        for f in items or []:
            out.append((p["fetch_id"], p["fetched_at"], f.get("id"), f.get("title"),
                        (f.get("_links") or {}).get("display"), wall(f.get("last_updated_at"))))
    return out


def forms_flatten(d):
    best = {}
    for fetch_id, fetched_at, id_, title, url, updated in scan_forms(d):
        if id_ is None:
            continue
        k = (fetched_at, fetch_id)
        if id_ not in best or k > best[id_][0]:
            best[id_] = (k, (id_, None, updated, url, title, None))
    return [v[1] for v in best.values()]


def definitions(d):
    best = {}
    for r in table(d, "form_defs"):
        body = loads(r["body"])
        if not isinstance(body, dict) or "code" in body:
            continue
        k = (r["fetched_at"], r["body"])
        if r["form"] not in best or k > best[r["form"]]:
            best[r["form"]] = k
    return {form: (k[0], k[1]) for form, k in best.items()}


def forms_workspace(d):
    ws = {}
    for form, (_, body) in definitions(d).items():
        href = ((loads(body) or {}).get("workspace") or {}).get("href")
        ws[form] = href[-6:] if isinstance(href, str) else None
    return [(r[0], ws.get(r[0]), *r[2:]) for r in forms_flatten(d)]


def _desc(f):
    props = f.get("properties")
    return props.get("description") if isinstance(props, dict) else None


def form_items(d):
    out = []
    for form, (_, body) in definitions(d).items():
        doc = loads(body)
        rows = []
        for name in doc.get("hidden") or []:
            rows.append((key(form + "hidden" + name), None, form, name, None, "hidden", name, None))
        for f in doc.get("fields") or []:
            rows.append((f.get("id"), None, form, f.get("ref"), None, f.get("type"),
                         f.get("title"), _desc(f)))
            props = f.get("properties") if isinstance(f.get("properties"), dict) else {}
            for c in props.get("fields") or []:
                rows.append((c.get("id"), f.get("id"), form, c.get("ref"), f.get("ref"),
                             c.get("type"), c.get("title"), _desc(c)))
        for pos, r in enumerate(rows):
            out.append((r[0], r[1], r[2], pos, r[3], r[4], r[5], r[6], r[7]))
    return out


def documents(d):
    """(page, pos, raw, parsed, valid) for every element of every page with items."""
    out = []
    for p in table(d, "response_pages"):
        if p["items"] is None:
            continue
        for pos, raw in enumerate(p["items"]):
            doc = loads(raw)
            valid = (isinstance(doc, dict) and isinstance(doc.get("response_id"), str)
                     and isinstance(doc.get("landed_at"), str))
            out.append((p, pos, raw, doc, valid))
    return out


def answers_state(doc):
    if "answers" not in doc:
        return "absent"
    if doc["answers"] is None:
        return "null"
    return "empty" if len(doc["answers"]) == 0 else "list"


def submitted_of(doc):
    if answers_state(doc) == "null":
        return None
    return wall(doc.get("submitted_at"))


def chosen(d, landed_before=None):
    best = {}
    for p, pos, raw, doc, valid in documents(d):
        if not valid:
            continue
        if landed_before is not None:
            landed = wall(doc.get("landed_at"))
            if landed is None or landed >= landed_before:
                continue
        sub = submitted_of(doc)
        k = (sub is None, p["fetched_at"], p["fetch_id"], pos)
        rid = doc["response_id"]
        copies = best[rid][2] + 1 if rid in best else 1
        if rid not in best or k < best[rid][0]:
            best[rid] = (k, (p, pos, doc), copies)
        else:
            best[rid] = (best[rid][0], best[rid][1], copies)
    return best


def responses_flatten(d):
    out = []
    for rid, (_, (p, pos, doc), _) in chosen(d).items():
        meta = doc.get("metadata") if isinstance(doc.get("metadata"), dict) else {}
        out.append((rid, p["form"], meta.get("network_id"), wall(doc.get("landed_at")),
                    submitted_of(doc), meta.get("user_agent"), meta.get("referer")))
    return out


def _text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "True" if v else "False"
    if isinstance(v, (int, float, str)):
        return str(v)
    return json.dumps(v, ensure_ascii=False, separators=(",", ":"))


def _choice(t, c):
    c = c if isinstance(c, dict) else {}
    value = {}
    if t == "choice":
        if c.get("label") is not None:
            value[c.get("id") if c.get("id") is not None else "null"] = c["label"]
    elif c.get("labels") is not None:
        for i, lab in zip(c.get("ids") or [], c["labels"]):
            value[i if i is not None else "null"] = lab
    if c.get("other") is not None:
        value["other"] = c["other"]
    return json.dumps(value, ensure_ascii=False, separators=(",", ":"))


def answers_flatten(d, landed_before=None):
    out = []
    for rid, (_, (p, pos, doc), _) in chosen(d, landed_before).items():
        form = p["form"]
        rows = []
        hidden = doc.get("hidden")
        if isinstance(hidden, dict):
            for name, value in hidden.items():
                rows.append((key(form + rid + name), form, rid, key(form + "hidden" + name),
                             "hidden", value))
        seen = set()
        answers = doc.get("answers")
        for a in answers if isinstance(answers, list) else []:
            if not isinstance(a, dict):
                continue
            fid = (a.get("field") or {}).get("id")
            if fid is None or fid in seen:
                continue
            seen.add(fid)
            t = a.get("type")
            text = _choice(t, a.get(t)) if t in ("choice", "choices") else _text(a.get(t))
            rows.append((key(form + rid + fid), form, rid, fid, t, text))
        for seq, r in enumerate(rows):
            out.append((r[0], r[1], r[2], seq, r[3], r[4], r[5]))
    return out


def answers_choice_text(d):
    out = []
    for rid, (_, (p, pos, doc), _) in chosen(d).items():
        form = p["form"]
        seen = set()
        answers = doc.get("answers")
        for a in answers if isinstance(answers, list) else []:
            if not isinstance(a, dict):
                continue
            fid = (a.get("field") or {}).get("id")
            if fid is None or fid in seen:
                continue
            seen.add(fid)
            t = a.get("type")
            if t not in ("choice", "choices"):
                continue
            c = a.get(t) if isinstance(a.get(t), dict) else {}
            if t == "choices":
                parts = [x for x in (c.get("labels") or []) if x is not None]
                if c.get("other") is not None:
                    parts.append(c["other"])
                text = "|".join(parts) if parts else None
            else:
                text = c.get("label") if c.get("label") is not None else c.get("other")
            out.append((key(form + rid + fid), rid, fid, t, text))
    return out


def submission_states(d):
    return [(p["fetch_id"], pos, doc["response_id"], answers_state(doc), submitted_of(doc))
            for p, pos, raw, doc, valid in documents(d) if valid]


def late_arrivals(d):
    out = []
    for p, pos, raw, doc, valid in documents(d):
        if not valid or p["since"] is None:
            continue
        at = submitted_of(doc) if p["completed"] else wall(doc.get("landed_at"))
        if at is not None and at < p["since"]:
            out.append((p["fetch_id"], pos, doc["response_id"],
                        int((p["since"] - at).total_seconds())))
    return out


def quarantine(d):
    out = [(p["fetch_id"], None, "failed_page") for p in table(d, "response_pages")
           if p["items"] is None]
    for p, pos, raw, doc, valid in documents(d):
        if not valid:
            out.append((p["fetch_id"], pos,
                        "missing_required" if isinstance(doc, dict) else "unparsable"))
    return out
