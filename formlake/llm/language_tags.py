"""Language of every word, and of the text, by a linear-chain random field.

Character n-grams, affixes and a hashed lexicon say how a word looks in each
language; learned transitions say how rarely a text switches.  Forward-backward
combines both, so a word that fits several languages follows its neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formlake.llm.hashing import text_blocks, word_hashes
from formlake.llm.shared import read_documents

# Whole texts per language that the model is fitted on, and their greatest length.
FIT_TEXTS = 80
FIT_LENGTH = 20_000
# A text is labelled in stretches of this many words.
STRETCH = 128
TABLE_BITS = 18
UNKNOWN = "und"


@dataclass
class Tagger:
    languages: list[str]
    weights: np.ndarray      # features x languages
    transitions: np.ndarray  # log scores, from x to


def _slots(values: np.ndarray, kind: int) -> np.ndarray:
    """Place of each feature in the hashed weight table."""
    mixed = (values.astype(np.uint64) + np.uint64(kind << 40)) * np.uint64(0x9E3779B97F4A7C15)
    return (mixed >> np.uint64(64 - TABLE_BITS)).astype(np.int32)


@dataclass
class _Words:
    """Features of the words of some texts; each text starts and ends with a space."""
    first: np.ndarray      # index of each text's first word, one more at the end
    grams: list[np.ndarray]  # per byte: slots of the two and three bytes from there
    start: np.ndarray      # bytes start..end-1 begin a word's n-grams
    end: np.ndarray
    single: np.ndarray     # per word: slots of its long affixes and of itself


def _words(data: np.ndarray, offsets: np.ndarray) -> _Words:
    hashes, first = word_hashes(data, offsets)
    space = (data == 32) | ((data >= 9) & (data <= 13))
    edges = np.diff(space.astype(np.int8))
    start, last = np.flatnonzero(edges == -1), np.flatnonzero(edges == 1)
    b = np.append(np.where(space, 32, data), [32, 32, 32]).astype(np.uint32)
    two = b[:-1] << 8 | b[1:]
    three = two[:-1] << 8 | b[2:]
    four = three[:-1] << 8 | b[3:]
    n = len(data)
    single = np.stack([_slots(four[start], 4), _slots(four[np.maximum(last - 2, 0)], 5),
                       _slots(hashes >> np.uint64(30), 6)])
    return _Words(first, [_slots(two[:n], 2), _slots(three[:n], 3)], start, last, single)


def _emissions(words: _Words, weights: np.ndarray) -> np.ndarray:
    """Score of each word in each language."""
    per_byte = weights[words.grams[0]] + weights[words.grams[1]]
    sums = np.zeros((len(per_byte) + 1, weights.shape[1]))
    np.cumsum(per_byte, axis=0, dtype=np.float64, out=sums[1:])
    return sums[words.end] - sums[words.start] + weights[words.single].sum(axis=0)


def _stretches(first: np.ndarray, length: int) -> np.ndarray:
    """Word index per (stretch, position), -1 past the end."""
    sizes = np.diff(first)
    counts = -(-sizes // length)
    text = np.repeat(np.arange(len(sizes)), counts)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    at = (first[text] + nth * length)[:, None] + np.arange(length)
    return np.where(at < first[text + 1][:, None], at, -1)


def marginals(scores: np.ndarray, transitions: np.ndarray, grid: np.ndarray,
              count_moves: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Probability of each language per word by forward-backward, and, if asked for,
    how often each language is expected to follow each."""
    k = scores.shape[1]
    local = np.exp(scores - scores.max(axis=1, keepdims=True)) + 1e-30
    local = np.vstack([local, np.ones(k)])[grid.T]        # position, stretch, language
    step = np.exp(transitions)
    forward, backward = np.empty_like(local), np.ones_like(local)
    forward[0] = local[0] / local[0].sum(axis=1, keepdims=True)
    for t in range(1, len(local)):
        np.matmul(forward[t - 1], step, out=forward[t])
        forward[t] *= local[t]
        forward[t] *= 1 / (forward[t] @ np.ones((k, 1)))
    ends = grid.T < 0
    for t in range(len(local) - 1, 0, -1):
        ahead = (local[t] * backward[t]) @ step.T
        ahead *= 1 / (ahead @ np.ones((k, 1)))
        ahead[ends[t]] = 1.0
        backward[t - 1] = ahead
    inside = ~ends
    both = (forward * backward)[inside]
    result = np.empty_like(scores)
    result[grid.T[inside]] = both / both.sum(axis=1, keepdims=True)
    moves = np.zeros((k, k))
    if count_moves:
        pairs = forward[:-1, :, :, None] * step * (local * backward)[1:, :, None, :]
        pairs = pairs[inside[1:]]
        moves = (pairs / pairs.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
    return result, moves


def _mixed_texts(texts: list[tuple[str, str]], seed: int = 5) -> list[tuple[str, str]]:
    """Cut texts into runs of 5 to 60 words and shuffle them, so that languages alternate."""
    rng, runs = np.random.default_rng(seed), []
    for language, text in texts:
        words = text.split()
        while words:
            n = int(rng.integers(5, 60))
            runs.append((language, " ".join(words[:n])))
            words = words[n:]
    return [runs[i] for i in rng.permutation(len(runs))]


def fit_tagger(texts: list[tuple[str, str]], steps: int = 30, rate: float = 0.3,
               decay: float = 1e-5) -> Tagger:
    """Learn weights and transitions from (language, lower-case text) pairs."""
    languages = sorted({language for language, _ in texts})
    runs = _mixed_texts(texts)
    data = np.frombuffer("".join(f" {t} " for _, t in runs).encode(), np.uint8)
    words = _words(data, np.array([0, len(data)]))
    truth = np.repeat([languages.index(language) for language, _ in runs],
                      [len(t.encode().split()) for _, t in runs])
    k, grid = len(languages), _stretches(words.first, STRETCH)
    gold, n = np.eye(k)[truth], len(truth)
    follows = np.arange(n - 1)[np.arange(1, n) % STRETCH != 0]
    seen = np.zeros((k, k))
    np.add.at(seen, (truth[follows], truth[follows + 1]), 1)
    owner = np.repeat(np.arange(n), words.end - words.start)
    at = np.concatenate([np.arange(a, b) for a, b in zip(words.start, words.end)])
    model = Tagger(languages, np.zeros((1 << TABLE_BITS, k), np.float32), np.zeros((k, k)))
    scale, moved = np.full(model.weights.shape, 1e-6), np.full((k, k), 1e-6)
    for _ in range(steps):
        found, moves = marginals(_emissions(words, model.weights), model.transitions, grid, True)
        error = (gold - found) / n
        grad = -decay * model.weights.astype(np.float64)
        for c in range(k):
            for slots in words.grams:
                grad[:, c] += np.bincount(slots[at], error[owner, c], 1 << TABLE_BITS)
            for slots in words.single:
                grad[:, c] += np.bincount(slots, error[:, c], 1 << TABLE_BITS)
        scale += grad ** 2
        model.weights += (rate * grad / np.sqrt(scale)).astype(np.float32)
        grad = (seen - moves) / n
        moved += grad ** 2
        model.transitions += rate * grad / np.sqrt(moved)
    return model


def text_languages(batches: Iterator[pa.RecordBatch], model: Tagger) -> Iterator[pa.RecordBatch]:
    """Add to each row the language most of its words have, and their mean probability of it."""
    for batch in batches:
        best, score = [], []
        for _, data, offsets in text_blocks(batch["text"]):
            words = _words(data, offsets)
            found, _ = marginals(_emissions(words, model.weights), model.transitions,
                                 _stretches(words.first, STRETCH))
            sums = np.vstack([np.zeros(found.shape[1]), np.cumsum(found, axis=0)])
            mean = np.diff(sums[words.first], axis=0) / np.maximum(1, np.diff(words.first))[:, None]
            best += [model.languages[i] for i in mean.argmax(axis=1)]
            score += mean.max(axis=1).clip(0, 1).tolist()
        letters = batch["has_letter"].to_pylist()
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["held_out"],
             pa.array([b if ok else UNKNOWN for b, ok in zip(best, letters)], pa.string()),
             pa.array([s if ok else 0.0 for s, ok in zip(score, letters)], pa.float64())],
            names=["doc_id", "held_out", "lang_pred", "score"])


def identify_languages(docs: DataFrame, fit_texts: int = FIT_TEXTS,
                       fit_length: int = FIT_LENGTH) -> DataFrame:
    """``doc_id``, ``held_out``, ``lang_pred`` and ``score`` of every document.

    The field is fitted on about ``fit_texts`` whole texts per language, of at most
    ``fit_length`` characters, from documents whose ``crc32(doc_id) mod 4`` is
    not 2; those are held out.  Every text is labelled whole.  A text that is
    null or has no letter is ``und`` with score 0, and so is everything when no
    row has a language to learn from.  Repeated rows are labelled one by one.
    """
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2,
                          F.lit(False))
    rows = docs.select("doc_id", "lang", held_out.alias("held_out"),
                       F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("has_letter"),
                       F.concat(F.lit(" "), F.lower(F.coalesce("text", F.lit(""))),
                                F.lit(" ")).alias("text"))
    usable = rows.filter(~F.col("held_out") & F.col("lang").isNotNull() & F.col("doc_id").isNotNull()
                         & F.col("has_letter") & (F.length("text") <= fit_length))
    counts = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}
    if not counts:
        return rows.select("doc_id", "held_out", F.lit(UNKNOWN).alias("lang_pred"),
                           F.lit(0.0).alias("score"))
    place = F.pmod(F.xxhash64(F.lit(3), "doc_id", "text"), F.lit(1 << 40))
    share = F.create_map(*[F.lit(x) for lang, n in counts.items()
                           for x in (lang, int((1 << 40) * min(1.0, fit_texts / n)))])
    sample = usable.filter(place < share[F.col("lang")]).select("lang", "text").collect()
    model = fit_tagger(sorted((r["lang"], r["text"]) for r in sample))
    types = dict(docs.dtypes)
    return rows.drop("lang").mapInArrow(
        lambda batches: text_languages(batches, model),
        f"doc_id {types['doc_id']}, held_out boolean, lang_pred string, score double")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document."""
    return identify_languages(read_documents(spark, tables_dir))
