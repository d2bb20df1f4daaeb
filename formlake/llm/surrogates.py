"""Personal data replaced by keyed surrogates of the same kind.

Each detected value is mapped to another value of its type and format by a
keyed one-to-one mapping, so a value gets the same surrogate wherever it
appears (coreference) and two values never share one (distinctness), without
any table of what was seen.  Names keep their gender and script.
"""

from __future__ import annotations

import hashlib
import re
import secrets
from collections.abc import Callable, Iterator
from math import prod

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formlake.llm.shared import read_documents

# Given names by script and gender; a name is replaced by another of its list.
GIVEN_NAMES = {
    ("latin", "f"): "Alice Anna Carmen Claire Elena Emma Greta Ines Julia Laura Lucia Maria Marie "
                    "Martha Nina Olivia Paula Sofia Susan Teresa".split(),
    ("latin", "m"): "Adam Carlos David Felix Hans Henri Jack James John Jose Juan Karl Louis Luis "
                    "Marco Michael Paul Peter Robert Thomas".split(),
    ("cyrillic", "f"): "Анна Вера Дарья Елена Ирина Мария Нина Ольга Софья Юлия".split(),
    ("cyrillic", "m"): "Антон Борис Виктор Денис Иван Максим Олег Павел Роман Юрий".split(),
    ("greek", "f"): "Άννα Ελένη Ειρήνη Μαρία Σοφία".split(),
    ("greek", "m"): "Γιώργος Δημήτρης Κώστας Νίκος Πέτρος".split(),
}
TITLES = "Mr Mrs Ms Miss Dr Prof Herr Frau Monsieur Madame Señor Señora Sr Sra Г-н Г-жа Κος Κα".split()

# Characters that may stand for each other; all others keep their place.
ALPHABETS = ["0123456789", "bcdfghjklmnpqrstvwxz", "aeiouy", "BCDFGHJKLMNPQRSTVWXZ", "AEIOUY",
             "бвгджзклмнпрстфхцчшщ", "аеёиоуыэюя", "БВГДЖЗКЛМНПРСТФХЦЧШЩ", "АЕЁИОУЫЭЮЯ",
             "βγδζθκλμνξπρστφχψ", "αεηιουω", "ΒΓΔΖΘΚΛΜΝΞΠΡΣΤΦΧΨ", "ΑΕΗΙΟΥΩ"]
_CLASS = {c: alphabet for alphabet in ALPHABETS for c in alphabet}
_GIVEN = {name: names for names in GIVEN_NAMES.values() for name in names}

# Phone numbers as written in North America, France and Germany, and any with a country code.
_COUNTRY = r"\+\d{1,3}[ .-]?"
_PHONE = "|".join([
    rf"(?:{_COUNTRY})?(?:\(\d{{2,4}}\)[ .-]?|\d{{2,4}}[ .-])\d{{3,4}}[ .-]\d{{3,4}}",
    rf"(?:{_COUNTRY}(?:\(0\) ?)?|0)[1-9](?:[ .-]\d\d){{4}}",
    r"\+\d{1,3}[ .-]\d{2,5}[ ./-]\d{5,9}",
    r"\+\d(?:[ ./()-]{0,2}\d){7,14}",
    r"(?<!\d[.,-])(?:0[1-9]\d{1,3}[ /-]\d{5,8}|0[1-9]\d{8,10}|[2-9]\d\d[2-9]\d{6})",
    r"\(\d{2,5}\) ?\d{5,8}"])
# Country codes of one or two digits; all others have three.
_CODE = re.compile(r"\+(?:\d{1,3}[ .-]|[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})|0")

_CAPITAL = r"(?=[^\W\d_a-zß-ÿа-яёα-ωά-ώ])[^\W\d_][\w'’-]+"
PATTERN = re.compile(
    r"(?P<email>(?<![\w.+-])[\w.+-]{1,64}@[\w-]{1,63}(?:\.[\w-]{1,63})+)"
    r"|(?P<key>\bAKIA[0-9A-Z]{8,32}\b)"
    r"|(?P<secret>(?i:\b(?:password|passwd|pwd|secret|token|api[_-]?key)\s{0,3}[=:]\s{0,3}[\"']?)"
    r"(?P<value>[^\s\"']{4,}))"
    r"|(?P<ip>(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?!\.?\d))"
    r"|(?P<ssn>(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-]))"
    r"|(?P<card>(?<![\d-])\d{4}(?P<gap>[ -]?)\d{4}(?P=gap)\d{4}(?P=gap)\d{3,4}(?![\d-]))"
    rf"|(?P<phone>(?<![\w+])(?:{_PHONE})(?!\w))"
    rf"|(?P<person>\b(?:{'|'.join(TITLES)})\.? {_CAPITAL}(?: {_CAPITAL})?"
    rf"|\b(?P<given>{'|'.join(sorted(_GIVEN))}) (?!(?P=given)\b){_CAPITAL})")
# A line without any of these and without a name or title holds nothing that PATTERN finds.
_HINT = re.compile(r"[@\d=:]|AKIA")
_WORD = re.compile(r"\w+")
_NAME = re.compile(r"[\w'’-]+")
_NAME_WORDS = frozenset(_WORD.match(name)[0] for name in [*_GIVEN, *TITLES])


def _shuffled(value: int, half: int, key: bytes, tweak: str, turns: list[int]) -> int:
    """One pass of a Feistel network over ``2 * half`` bits; reversed turns undo it."""
    mask = (1 << half) - 1
    left, right = value >> half, value & mask
    for turn in turns:
        if turn % 2:
            left, right = right, left
        digest = hashlib.blake2b(f"{tweak}|{turn}|{right}".encode(), key=key).digest()
        left ^= int.from_bytes(digest, "big") & mask
        if turn % 2:
            left, right = right, left
    return left << half | right


def replacement(value: int, size: int, key: bytes, tweak: str) -> int:
    """Keyed one-to-one mapping of 0..size-1 onto itself that leaves no value as it was.

    The range is shuffled, the place moves on by one, and the shuffle is
    undone.  Shuffled places outside the range are shuffled again until inside.
    """
    half = max(1, (size - 1).bit_length() + 1 >> 1)
    tweak, turns = f"{tweak}|{size}", list(range(6))
    for order, step in ((turns, 1), (turns[::-1], 0)):
        value = _shuffled(value, half, key, tweak, order)
        while value >= size:
            value = _shuffled(value, half, key, tweak, order)
        value = (value + step) % size
    return value


def same_format(text: str, key: bytes, kind: str) -> str:
    """Another text with letters, digits, case and punctuation in the same places."""
    places = [i for i, c in enumerate(text) if c in _CLASS]
    sizes = [len(_CLASS[text[i]]) for i in places]
    size = prod(sizes)
    if size < 2:
        return text
    value = 0
    for i, base in zip(places, sizes):
        value = value * base + _CLASS[text[i]].index(text[i])
    # The pattern of fixed and free places picks the mapping, so it stays one-to-one.
    pattern = "".join(_CLASS[c][0] if c in _CLASS else c for c in text)
    new = replacement(value, size, key, f"{kind}|{pattern}")
    out = list(text)
    for i, base in zip(reversed(places), reversed(sizes)):
        new, digit = divmod(new, base)
        out[i] = _CLASS[text[i]][digit]
    return "".join(out)


def _luhn(digits: str) -> int:
    """The check digit that completes ``digits``."""
    doubled = [int(d) * (2 - i % 2) for i, d in enumerate(reversed(digits))]
    return -sum(d // 10 + d % 10 for d in doubled) % 10


def _card(text: str, key: bytes) -> str:
    digits = re.sub(r"\D", "", text)
    body = digits[0] + same_format(digits[1:-1], key, "card")
    last = _luhn(body) if int(digits[-1]) == _luhn(digits[:-1]) else int(digits[-1])
    fresh = iter(f"{body}{last}")
    return re.sub(r"\d", lambda _: next(fresh), text)


def _ip(text: str, key: bytes) -> str:
    if any(int(part) > 255 for part in text.split(".")):
        return same_format(text, key, "ip")
    a, b, c, d = (int(part) for part in text.split("."))
    new = replacement(((a * 256 + b) * 256 + c) * 256 + d, 1 << 32, key, "ip")
    return ".".join(str(new >> shift & 255) for shift in (24, 16, 8, 0))


def _phone(text: str, key: bytes) -> str:
    prefix = _CODE.match(text)
    kept = prefix.end() if prefix else 0
    return text[:kept] + same_format(text[kept:], key, "phone")


def _email(text: str, key: bytes) -> str:
    local, _, domain = text.rpartition("@")
    name, dot, top = domain.rpartition(".")
    return f"{same_format(local, key, 'mail')}@{same_format(name, key, 'domain')}{dot}{top}"


def _person(text: str, key: bytes) -> str:
    def name(match: re.Match) -> str:
        word = match.group(0)
        if word in TITLES:
            return word
        names = _GIVEN.get(word)
        if names is None:
            return same_format(word, key, "surname")
        return names[replacement(names.index(word), len(names), key, names[0])]
    return _NAME.sub(name, text)


_MAKERS: dict[str, Callable[[str, bytes], str]] = {
    "email": _email, "ip": _ip, "card": _card, "phone": _phone, "person": _person,
    "key": lambda text, key: text[:4] + same_format(text[4:], key, "key"),
    "ssn": lambda text, key: same_format(text, key, "ssn"),
}


def _entities(text: str) -> Iterator[tuple[str, int, int]]:
    """(type, start, end) of every value to replace, line by line."""
    at = 0
    for line in text.split("\n"):
        if _HINT.search(line) or not _NAME_WORDS.isdisjoint(_WORD.findall(line)):
            for match in PATTERN.finditer(line):
                kind = next(k for k in ("secret", *_MAKERS) if match.group(k))
                start, end = match.span("value" if kind == "secret" else kind)
                yield kind, at + start, at + end
        at += len(line) + 1


def _with_mentions(text: str, entities: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """``entities`` and every other mention of a name that is among them."""
    names = {word for kind, start, end in entities if kind == "person"
             for word in _NAME.findall(text[start:end]) if word not in TITLES}
    if not names:
        return entities
    mention = re.compile(rf"\b(?:{'|'.join(sorted(map(re.escape, names), key=len, reverse=True))})(?!\w)")
    found, at = [], 0
    for entity in [*entities, ("", len(text), len(text))]:
        found += [("person", *m.span()) for m in mention.finditer(text, at, entity[1])] + [entity]
        at = entity[2]
    return found[:-1]


def replace_entities(text: str, key: bytes) -> tuple[str, list[tuple[str, int, int]]]:
    """The text with surrogates, and (type, start, length) of each in the new text."""
    parts, found, at, length = [], [], 0, 0
    for kind, start, end in _with_mentions(text, list(_entities(text))):
        old = text[start:end]
        new = _MAKERS[kind](old, key) if kind in _MAKERS else same_format(old, key, kind)
        parts += [text[at:start], new]
        length += start - at
        found.append((kind, length, len(new)))
        length += len(new)
        at = end
    return "".join([*parts, text[at:]]), found


def with_surrogates(docs: DataFrame, key: bytes) -> DataFrame:
    """``docs`` with surrogates in ``text`` and a list ``entities`` of what was replaced.

    All other columns pass through; an existing column ``entities`` is replaced.
    A null text stays null with an empty list.  Equal values get equal
    surrogates in every row, run and cluster that uses the same ``key``, which
    must be kept secret.  No shuffle.
    """
    docs = docs.drop("entities")
    kind = pa.list_(pa.struct([("type", pa.string()), ("start", pa.int32()), ("length", pa.int32())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            results = [(None, []) if t is None else replace_entities(t, key)
                       for t in batch.column(at).to_pylist()]
            columns = list(batch.columns)
            columns[at] = pa.array([t for t, _ in results], pa.string())
            columns.append(pa.array([[dict(zip(("type", "start", "length"), e)) for e in found]
                                     for _, found in results], kind))
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names, "entities"])

    schema = docs.select("*", F.lit(None).cast(
        "array<struct<type:string,start:int,length:int>>").alias("entities")).schema
    return docs.mapInArrow(run, schema)


def documents_with_surrogates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with personal data replaced.

    The key comes from the session setting ``spark.formlake.surrogateKey``.
    Without it every call takes a new one that is never stored, so nobody can
    trace the surrogates back, and those of two calls differ.
    """
    secret = spark.conf.get("spark.formlake.surrogateKey", None)
    key = hashlib.blake2b(secret.encode() if secret else secrets.token_bytes(32), digest_size=32).digest()
    return with_surrogates(read_documents(spark, tables_dir).select("doc_id", "text"), key)
