"""Text and time values as the warehouse stores them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def wall_clock(text: Column) -> Column:
    """ISO-8601 text as a zone-less timestamp.

    The wall-clock time is kept as written: a ``Z`` suffix or an offset such as
    ``-03:00`` is dropped, not applied.  Fractions are kept.  Unreadable text
    gives NULL.
    """
    return text.try_cast("timestamp_ntz")


def _substr(text: Column, start: Column, length: Column | None = None) -> Column:
    if length is None:
        return F.call_function("substring", text, start)
    return F.call_function("substring", text, start, length)


def python_number_text(raw: Column) -> Column:
    """A JSON number's text in the shortest round-trip form.

    Spark renders a parsed JSON decimal with Java's ``Double.toString``, which
    uses exponent notation (``1.2345678E7``, ``1.0E-4``) at other thresholds
    than the canonical shortest form (``12345678.0``, ``0.0001``, ``1e-05``):
    positional for exponents -4 to 15, otherwise ``d.ddde+XX``.  Integers and
    plain decimals are already canonical and pass through unchanged.
    """
    pattern = r"^(-?)([0-9])\.([0-9]+)E(-?[0-9]+)$"
    sign = F.regexp_extract(raw, pattern, 1)
    digits = F.concat(F.regexp_extract(raw, pattern, 2),
                      F.regexp_replace(F.regexp_extract(raw, pattern, 3), "0+$", ""))
    exp = F.regexp_extract(raw, pattern, 4).try_cast("int")
    ndig = F.length(digits)
    big = F.when(ndig <= exp + 1,
                 F.concat(digits, F.repeat(F.lit("0"), exp + 1 - ndig), F.lit(".0"))
                 ).otherwise(F.concat(_substr(digits, F.lit(1), exp + 1), F.lit("."),
                                      _substr(digits, exp + 2)))
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
    rest = _substr(digits, F.lit(2))
    scientific = F.concat(
        _substr(digits, F.lit(1), F.lit(1)),
        F.when(F.length(rest) > 0, F.concat(F.lit("."), rest)).otherwise(F.lit("")),
        F.lit("e"), F.when(exp < 0, F.lit("-")).otherwise(F.lit("+")),
        F.lpad(F.abs(exp).cast("string"), 2, "0"))
    canonical = F.concat(sign, F.when((exp >= 0) & (exp < 16), big)
                         .when((exp < 0) & (exp >= -4), small)
                         .otherwise(scientific))
    return F.when(raw.rlike(pattern), canonical).otherwise(raw)


# An escaped UTF-16 surrogate pair such as \uD83D\uDE00 (not preceded by a backslash).
_SURROGATE_PAIR = r"(?<!\\)\\u[dD][89abAB][0-9a-fA-F]{2}\\u[dD][c-fC-F][0-9a-fA-F]{2}"


def unescape_surrogate_pairs(text: Column) -> Column:
    """Replace escaped surrogate pairs in JSON text with the characters they encode.

    Spark copies nested JSON objects as text with characters outside the Basic
    Multilingual Plane (emoji) escaped as surrogate pairs; stored JSON keeps
    them as characters, like top-level strings.  Each pair becomes its code
    point, decoded from four UTF-32 bytes, all inside the JVM.
    """
    pairs = F.array_distinct(F.regexp_extract_all(text, F.lit("(" + _SURROGATE_PAIR + ")"), 1))

    def decoded(p: Column) -> Column:
        hi = F.conv(F.substring(p, 3, 4), 16, 10).cast("long")
        lo = F.conv(F.substring(p, 9, 4), 16, 10).cast("long")
        cp = F.lit(0x10000) + (hi - 0xD800) * 1024 + (lo - 0xDC00)
        return F.decode(F.unhex(F.lpad(F.hex(cp), 8, "0")), "UTF-32")

    return F.when(text.contains("\\u"), F.aggregate(
        pairs, text, lambda acc, p: F.replace(acc, p, decoded(p)))).otherwise(text)


def numbers_in_objects(text: Column) -> Column:
    """Give the numbers of an object's JSON text their shortest round-trip form.

    The text is cut into quoted strings, which stay as they are, and the rest.
    """
    parts = F.regexp_extract_all(text, F.lit(r'("(?:[^"\\]|\\.)*"|[^"]+)'), 1)
    number = r"-?[0-9]\.[0-9]+E-?[0-9]+"

    def canonical(part: Column) -> Column:
        found = F.array_distinct(F.regexp_extract_all(part, F.lit(f"({number})"), 1))
        return F.when(part.startswith('"'), part).otherwise(F.aggregate(
            found, part, lambda acc, n: F.replace(acc, n, python_number_text(n))))

    return F.when(text.rlike(number), F.array_join(F.transform(parts, canonical), "")).otherwise(text)


def answer_text(answer_type: Column, raw: Column) -> Column:
    """The stored text of a non-choice answer value.

    ``raw`` is the JSON text of the member named by the answer's type: strings
    arrive unquoted and unchanged, objects and lists as compact JSON in member
    order.  Booleans are stored as ``True``/``False`` and numbers in their
    shortest round-trip form.
    """
    return (F.when((answer_type == "boolean") & (raw == "true"), F.lit("True"))
            .when((answer_type == "boolean") & (raw == "false"), F.lit("False"))
            .when(answer_type == "number", python_number_text(raw))
            .when(raw.startswith("{") | raw.startswith("["),
                  numbers_in_objects(unescape_surrogate_pairs(raw)))
            .otherwise(raw))


def numeric_value(text: Column) -> Column:
    """Answer text read as a decimal number; NULL for other text, NaN or infinity."""
    value = F.trim(text).try_cast("double")
    return F.when(F.isnan(value) | (F.abs(value) == float("inf")), F.lit(None)
                  ).otherwise(value)


def seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end``, truncated."""
    return F.timestamp_diff("SECOND", start, end)


def closing_monday(day: Column) -> Column:
    """The Monday on or after ``day``: weeks run Tuesday to Monday."""
    return F.next_day(F.date_sub(day, 1), "Mon")


def wall_clock_text(ts: Column) -> Column:
    """``YYYY-MM-DD HH:MM:SS``, with ``.ffffff`` only when the fraction is non-zero."""
    fraction = F.date_format(ts, "SSSSSS")
    return F.concat(F.date_format(ts, "yyyy-MM-dd HH:mm:ss"),
                    F.when(fraction != "000000", F.concat(F.lit("."), fraction))
                    .otherwise(F.lit("")))
