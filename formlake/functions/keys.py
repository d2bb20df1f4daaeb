"""Repeatable row keys.

Answers and hidden items have no natural id at the source, so the warehouse
derives one by hashing the parts that identify the row, joined with no
separator: form + response + field id for an answer, form + ``hidden`` + name
for a hidden item.  Two schemes exist:

* ``shake256_b85`` (default): the first 20 bytes of SHAKE-256, written in base85
  with the RFC 1924 alphabet, 25 characters.  These are the ids an existing
  warehouse already holds.  Spark has no SHAKE, so this runs as an
  Arrow-batched pandas UDF.
* ``shake256_hex10``: the first 5 bytes of SHAKE-256 as 10 hex characters,
  the short form an early loader used.
* ``sha256_hex``: Spark's built-in SHA-256 as 64 hex characters, which stays
  inside whole-stage code generation; use it for new warehouses.
"""

from __future__ import annotations

import base64
import hashlib

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

SCHEMES = ("shake256_b85", "shake256_hex10", "sha256_hex")
DEFAULT_SCHEME = "shake256_b85"


def shake256_b85_text(text: str) -> str:
    """The 25-character key of one string (used by tests and small lookups)."""
    digest = hashlib.shake_256(text.encode("utf-8")).digest(20)
    return base64.b85encode(digest).decode("ascii")


def _make_shake256_udf(size: int, encoding: str):
    # Built inside a function so that the UDF ships to executors by value and
    # needs no formlake install on the workers.
    def shake256(parts: pd.Series) -> pd.Series:
        import base64 as b64
        import hashlib as hl

        def key(s):
            if s is None:
                return None
            digest = hl.shake_256(s.encode("utf-8")).digest(size)
            return b64.b85encode(digest).decode("ascii") if encoding == "b85" else digest.hex()

        return pd.Series([key(s) for s in parts], dtype=object)

    return F.pandas_udf(shake256, T.StringType())


_shake256_b85 = _make_shake256_udf(20, "b85")
_shake256_hex10 = _make_shake256_udf(5, "hex")


def _make_answer_keys_udf():
    # One Arrow round trip gives both keys of an answer row: the row id, and
    # for a hidden value also the hidden item's id.
    def answer_keys(form: pd.Series, response: pd.Series, key: pd.Series,
                    hidden: pd.Series) -> pd.DataFrame:
        import base64 as b64
        import hashlib as hl

        def k(s):
            return b64.b85encode(hl.shake_256(s.encode("utf-8")).digest(20)).decode("ascii")

        ids, fields = [], []
        for f, r, x, h in zip(form, response, key, hidden):
            ok = f is not None and x is not None
            ids.append(k(f + r + x) if ok and r is not None else None)
            fields.append((k(f + "hidden" + x) if ok else None) if h else x)
        return pd.DataFrame({"id": ids, "field": fields})

    schema = T.StructType([T.StructField("id", T.StringType()),
                           T.StructField("field", T.StringType())])
    return F.pandas_udf(answer_keys, schema)


_answer_keys = _make_answer_keys_udf()


def answer_keys(form: Column, response: Column, key: Column, hidden: Column,
                scheme: str = DEFAULT_SCHEME) -> Column:
    """struct(id, field) of an answer row.

    ``id`` is the key of form + response + ``key``; ``field`` is ``key`` (a
    field id) for a regular answer and the key of form + ``hidden`` + ``key``
    for a hidden value.
    """
    if scheme == "shake256_b85":
        return _answer_keys(form, response, key, hidden)
    field = F.when(hidden, row_key(form, F.lit("hidden"), key, scheme=scheme)).otherwise(key)
    return F.struct(row_key(form, response, key, scheme=scheme).alias("id"), field.alias("field"))


def row_key(*parts: Column, scheme: str = DEFAULT_SCHEME) -> Column:
    """Key of the concatenated parts; NULL when any part is NULL."""
    joined = F.concat(*parts)
    if scheme == "shake256_b85":
        return _shake256_b85(joined)
    if scheme == "shake256_hex10":
        return _shake256_hex10(joined)
    if scheme == "sha256_hex":
        return F.sha2(joined, 256)
    raise ValueError(f"unknown key scheme {scheme!r}; expected one of {SCHEMES}")
