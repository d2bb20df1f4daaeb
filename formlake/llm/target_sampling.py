"""Draw the documents that look most like a target set of texts.

Words and pairs of words are hashed into buckets.  A bucket that is more
frequent in the target than in the documents gives a gain; a document's mean
gain plus random noise decides whether it is drawn, which samples documents in
proportion to their importance without replacement.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import islice, repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formlake.llm.shared import read_documents, staged

BUCKETS = 10_000
MIN_WORDS = 20
DRAWN_PERCENT = 25
SEED = 7

# Text is lower-cased first, so words are runs of a-z, 0-9 and anything beyond ASCII.
WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SENTINEL = b"\n\n"
# One regex pass goes over about this many bytes; a longer text has a pass of its own.
BATCH_BYTES = 1 << 20
WORDS_AT_ONCE = 1 << 16


def _word_hashes(data: bytes) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Start of each word, its CRC, and the CRC of the word before, a space and it.

    Words come in bounded chunks, so a very long text needs little memory.
    """
    found, last = WORD.finditer(data), 0
    while chunk := list(islice(found, WORDS_AT_ONCE)):
        words = [m.group() for m in chunk]
        single = list(map(crc32, words))
        spaced = map(crc32, repeat(b" "), [last, *single[:-1]])
        pairs = np.fromiter(map(crc32, words, spaced), np.int64, len(words))
        last = single[-1]
        yield (np.fromiter((m.start() for m in chunk), np.int64, len(words)),
               np.array(single, np.int64), pairs)


def text_batches(column: pa.Array) -> Iterator[tuple[int, bytes, np.ndarray]]:
    """(first row, lower-cased texts joined by sentinels, their offsets); nulls are empty."""
    rows, size, first = [], 0, 0
    for i, value in enumerate(column):
        rows.append(b"" if value.as_py() is None else value.as_py().encode().lower())
        size += len(rows[-1])
        if size >= BATCH_BYTES or i == len(column) - 1:
            yield first, SENTINEL.join(rows), np.cumsum([0] + [len(r) + len(SENTINEL) for r in rows])
            rows, size, first = [], 0, i + 1


def batch_features(data: bytes, offsets: np.ndarray,
                   buckets: int = BUCKETS) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(text of each word, buckets of words, buckets of pairs) of a joined batch.

    The bucket of a pair that would span two texts, or that has no first word,
    is -1.
    """
    before = -1
    for starts, words, pairs in _word_hashes(data):
        owner = np.searchsorted(offsets, starts, "right") - 1
        same = owner == np.concatenate(([before], owner[:-1]))
        before = owner[-1]
        yield owner, words % buckets, np.where(same, pairs % buckets, -1)


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """``bucket`` and ``n``: features of all texts, summed within each task first."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, data, offsets in text_batches(batch["text"]):
                for _, words, pairs in batch_features(data, offsets, buckets):
                    counts += np.bincount(words, minlength=buckets)
                    counts += np.bincount(pairs[pairs >= 0], minlength=buckets)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["bucket", "n"])

    return (texts.select("text").mapInArrow(run, "bucket long, n long")
            .groupBy("bucket").agg(F.sum("n").alias("n")))


def bucket_gains(docs: DataFrame, target: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """1000 times the log ratio of each bucket's share in the target and in ``docs``.

    Only the ``buckets`` sums of either side reach the driver.
    """
    def counts(df: DataFrame) -> np.ndarray:
        out = np.zeros(buckets)
        for bucket, n in bucket_counts(df, buckets).collect():
            out[bucket] = n
        return out

    source, wanted = counts(docs), counts(target)
    ratio = ((wanted + 1) * (source.sum() + buckets)) / ((source + 1) * (wanted.sum() + buckets))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def weigh_documents(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight``, the floored mean gain."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        padded = np.append(gains, 0)  # place -1: no pair
        for batch in batches:
            n_words, n_pairs, total = np.zeros((3, batch.num_rows), np.int64)
            for row, data, offsets in text_batches(batch["text"]):
                for owner, words, pairs in batch_features(data, offsets, len(gains)):
                    np.add.at(n_words, row + owner, 1)
                    np.add.at(n_pairs, row + owner, pairs >= 0)
                    np.add.at(total, row + owner, padded[words] + padded[pairs])
            n = n_words + n_pairs
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(n_words), pa.array(n), pa.array(total // np.maximum(n, 1))],
                ["doc_id", "n_words", "n_features", "weight"])

    narrow = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return narrow.mapInArrow(run, "doc_id long, n_words long, n_features long, weight long")


def noise(doc_id: Column, seed: int = SEED) -> Column:
    """Gumbel noise, times 1000, that depends on the seed and the id alone."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256), 1, 8)
    uniform = (F.conv(digits, 16, 10).cast("double") + 0.5) / F.lit(float(1 << 32))
    return F.floor(-1000 * F.log(-F.log(uniform)))


def ranked(rows: DataFrame, *order: Column) -> DataFrame:
    """``rows`` with their place (``rank``, from 1) in a total order.

    Rows are sorted by range over all tasks; each task's count then shifts the
    places of those after it, so no task ever sees all rows.
    """
    at = "_sorted_at"
    in_order = staged(rows.orderBy(*order).withColumn(at, F.monotonically_increasing_id()), "in-order")
    part = F.shiftright(at, 33).cast("int")
    sizes = sorted(in_order.groupBy(part.alias("part")).count().collect())
    shifts = np.cumsum([0] + [n for _, n in sizes]).tolist()
    places = rows.sparkSession.createDataFrame(
        [(p, shift) for (p, _), shift in zip(sizes, shifts)], "_part int, _shift long")
    return (in_order.withColumn("_part", part).join(F.broadcast(places), "_part")
            .withColumn("rank", F.col("_shift") + F.col(at).bitwiseAND((1 << 33) - 1) + 1)
            .drop(at, "_part", "_shift"))


def draw_documents(docs: DataFrame, target: DataFrame, percent: int = DRAWN_PERCENT,
                   min_words: int = MIN_WORDS, seed: int = SEED) -> DataFrame:
    """``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` of every document.

    Of the documents with ``min_words`` words or more, ``percent`` per cent with
    the highest scores are drawn and ranked from 1, smaller ids first on ties;
    all others have a null rank.  Null and empty texts have no features and
    weight 0.  Repeated rows take part one by one, null ids after all others of
    their score.  An empty target favours rare words; no documents give no rows.
    Other columns are ignored.
    """
    scored = staged(weigh_documents(docs, bucket_gains(docs, target))
                    .withColumn("score", F.col("weight") + noise(F.col("doc_id"), seed)), "scored")
    long_enough = F.col("n_words") >= min_words
    drawn = scored.filter(long_enough).count() * percent // 100
    places = ranked(scored.filter(long_enough), F.desc("score"), F.asc_nulls_last("doc_id"), F.asc("n_features"))
    places = places.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    return (places.unionByName(scored.filter(~long_enough).withColumn("rank", F.lit(None).cast("long")))
            .drop("n_words"))


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draw the documents whose words resemble those of the benchmark."""
    return draw_documents(read_documents(spark, tables_dir),
                          spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
