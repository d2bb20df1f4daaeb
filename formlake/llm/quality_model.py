"""Quality scores learned from trusted positives and unlabelled text.

Only documents marked good are used as examples; everything else is an unknown
mixture.  The share of good text in that mixture is estimated first, then a
logistic model minimises the non-negative unbiased risk built from both sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from formlake.llm.shared import let, read_documents, staged

# Rows of either kind that the model is fitted on, chosen by hash of their id.
FIT_ROWS = 20_000
ACCEPT = 0.7

_CLASSES = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit": b"0123456789",
    "symbol": b"#*$%&|<>=_~^{}[]\\@+",
    "shout": b"!?",
    "stop": b".,;:",
    "line": b"\n",
}
FEATURES = ["words", "word_length", "unique_words", "repeated_next", "repeated_lines",
            *_CLASSES]


def text_features(text: str) -> list[float]:
    """Counts and shares of a whole text, in the order of ``FEATURES``."""
    data, words = text.encode(), text.split()
    n, size = len(words), len(data)
    if not n:
        return [0.0] * len(FEATURES)
    lines = text.split("\n")
    follows = sum(map(str.__eq__, words, words[1:]))
    shares = [math.log10(1e-3 + (size - len(data.translate(None, chars))) / size) + 3
              for chars in _CLASSES.values()]
    # In natural text the number of different words grows about as n ** 0.9.
    return [math.log10(1 + n), math.log10(size / n), len(set(words)) / n ** 0.9,
            math.log10(1e-2 + follows / n) + 2,
            math.log10(1e-2 + 1 - len(set(lines)) / len(lines)) + 2, *shares]


def with_features(docs: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` and one double column per feature; a null text counts as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([text_features(t.as_py() or "") for t in batch["text"]],
                              np.float64).reshape(-1, len(FEATURES))
            yield pa.RecordBatch.from_arrays(
                [batch[c] for c in keep] + [pa.array(v) for v in values.T],
                names=keep + FEATURES)

    narrow = docs.select(*keep, "text")
    types = dict(narrow.dtypes)
    schema = ", ".join([f"`{c}` {types[c]}" for c in keep] + [f"{c} double" for c in FEATURES])
    return narrow.mapInArrow(run, schema)


@F.arrow_udf(ArrayType(DoubleType()))
def feature_list(texts: pa.Array) -> pa.Array:
    """The features of each text, in the order of ``FEATURES``; a null text counts as empty."""
    return pa.array([text_features(t.as_py() or "") for t in texts], pa.list_(pa.float64()))


def _softplus(z: np.ndarray) -> np.ndarray:
    return np.logaddexp(0, z)


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * z))


def fit_non_negative(positive: np.ndarray, unlabelled: np.ndarray, prior: float,
                     steps: int = 1500, rate: float = 0.05, decay: float = 1e-4) -> np.ndarray:
    """Weights (intercept last) that minimise the non-negative unbiased risk.

    Risk: prior * loss of positives as good + max(0, loss of the mixture as bad
    - prior * loss of positives as bad).  When the second part falls below
    zero the step raises it again instead of fitting noise.
    """
    p, u = (np.hstack([x, np.ones((len(x), 1))]) for x in (positive, unlabelled))
    w, first, second = np.zeros(p.shape[1]), 0.0, 0.0
    for step in range(1, steps + 1):
        zp, zu = p @ w, u @ w
        negative = _softplus(zu).mean() - prior * _softplus(zp).mean()
        grad_negative = u.T @ _sigmoid(zu) / len(u) - prior * (p.T @ _sigmoid(zp)) / len(p)
        if negative >= 0:
            grad = grad_negative - prior * (p.T @ _sigmoid(-zp)) / len(p) + decay * w
        else:
            grad = -grad_negative
        first = 0.9 * first + 0.1 * grad
        second = 0.999 * second + 0.001 * grad ** 2
        w -= rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    return w


def estimate_prior(positive_scores: np.ndarray, unlabelled_scores: np.ndarray) -> float:
    """Share of good rows in the mixture.

    Above any score the mixture holds at least prior times the positives' share,
    so the smallest ratio of the two shares comes closest to it.  Its sampling
    error is added: it keeps thresholds with few rows from winning by chance.
    """
    cuts = np.quantile(positive_scores, np.linspace(0, 0.9, 181))
    p = 1 - np.searchsorted(np.sort(positive_scores), cuts) / len(positive_scores)
    u = 1 - np.searchsorted(np.sort(unlabelled_scores), cuts) / len(unlabelled_scores)
    u = np.maximum(u, 1 / len(unlabelled_scores))
    error = np.sqrt((1 - p) / (p * len(positive_scores)) + (1 - u) / (u * len(unlabelled_scores)))
    return float(np.clip(np.min(u / p * (1 + error)), 0.05, 0.99))


def fit_quality(featured: DataFrame, fit_rows: int = FIT_ROWS) -> dict:
    """Fit on about ``fit_rows`` positives and as many unlabelled rows.

    ``featured`` has the features and a boolean ``positive``; its false and null
    rows are never used as negatives, only as part of the mixture.  Rows are
    chosen by a hash of their values, in a share that follows from their number.
    """
    def rows(df: DataFrame, total: int) -> np.ndarray:
        place = F.pmod(F.xxhash64(F.lit(7), "doc_id", *FEATURES), F.lit(1 << 40))
        chosen = df.filter(place < int((1 << 40) * min(1.0, fit_rows / max(1, total))))
        return np.array(chosen.select(*FEATURES).collect(), np.float64).reshape(-1, len(FEATURES))

    n = featured.agg(F.count_if("positive").alias("positive"), F.count(F.lit(1)).alias("all")).first()
    positive, unlabelled = rows(featured.filter("positive"), n["positive"]), rows(featured, n["all"])
    if not len(positive) or not len(unlabelled):
        return {"prior": 0.5, "weights": [0.0] * len(FEATURES), "intercept": 0.0}
    mean, scale = unlabelled.mean(0), unlabelled.std(0) + 1e-6
    p, u = (positive - mean) / scale, (unlabelled - mean) / scale
    # A first model with a mid prior orders the rows well enough to estimate it.
    held_p, held_u = p[1::2] if len(p) > 1 else p, u[1::2] if len(u) > 1 else u
    draft = fit_non_negative(p[::2], u[::2], 0.5, steps=300)
    prior = estimate_prior(held_p @ draft[:-1], held_u @ draft[:-1])
    w = fit_non_negative(p, u, prior)
    weights = w[:-1] / scale
    return {"prior": prior, "weights": weights.tolist(), "intercept": float(w[-1] - mean @ weights)}


def quality_score(model: dict, features: list[Column] | None = None) -> Column:
    """Probability that a row of features is good text; they are columns of their names unless given."""
    features = features or [F.col(c) for c in FEATURES]
    z = sum((f * w for f, w in zip(features, model["weights"])), F.lit(model["intercept"]))
    return 1 / (1 + F.exp(-z))


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` of every document.

    Documents whose ``crc32(doc_id) mod 4`` is 2 are held out: neither their
    labels nor their texts are learned from.  A document is a positive if
    ``labels`` marks it good and never bad.  Null texts are scored as empty
    ones; a null id is scored and never learned from; without any positive
    every score is 0.5; repeated rows are scored one by one.
    """
    featured, model = _fitted(docs, labels)
    return featured.select("*", quality_score(model).alias("score")).select(
        "doc_id", "held_out", "score", (F.col("score") >= ACCEPT).cast("int").alias("predicted"))


def _fitted(docs: DataFrame, labels: DataFrame) -> tuple[DataFrame, dict]:
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2,
                          F.lit(False))
    featured = staged(with_features(docs, ["doc_id"]), "quality-features").withColumn(
        "held_out", held_out)
    good = labels.groupBy("doc_id").agg((F.min("quality") == 1).alias("positive"))
    learned = (featured.filter("not held_out and doc_id is not null")
               .join(good, "doc_id", "left"))
    return featured, fit_quality(learned)


def accepted_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents whose score reaches ``ACCEPT``, with all their columns.

    Learns and scores as ``score_documents`` does; without any positive label
    nothing can be judged and every document stays.
    """
    _, model = _fitted(docs, labels)
    if not any(model["weights"]):
        return docs
    features = feature_list("text")
    return docs.filter(let(features, lambda f: quality_score(model, [f[i] for i in range(len(FEATURES))])) >= ACCEPT)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document with a model learned from its labelled good ones."""
    return score_documents(read_documents(spark, tables_dir),
                           spark.read.parquet(f"{tables_dir}/labels.parquet"))
