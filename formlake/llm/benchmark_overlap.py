"""Benchmark leaks found by greedy string tiling.

Runs of five words shared with a benchmark item seed the search.  For each
document and item the longest common run is marked, then the longest of what is
left, and so on; the marked share of the item tells whether the document
contains it, also when its sentences were reordered.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formlake.llm.hashing import byte_codes, text_blocks, window_hashes, word_hashes
from formlake.llm.shared import read_documents

MIN_RUN = 5
MIN_COVERAGE = 0.8
# Benchmark text that one pass over the documents looks for; more takes more passes.
PASS_BYTES = 32 << 20

# Everything in ASCII but letters and digits separates words.
WORD_CODES = byte_codes(b for b in range(128) if not chr(b).isalnum())

LEAK_SCHEMA = ("doc_id long, item_id long, item_words int, covered_words int, "
               "runs array<struct<doc_word:int,item_word:int,length:int>>")


def greedy_tiles(doc_at: np.ndarray, item_at: np.ndarray,
                 min_run: int = MIN_RUN) -> list[tuple[int, int, int]]:
    """Longest non-overlapping common runs as (document word, item word, length).

    The arguments are the places where ``min_run`` words agree.  Neighbouring
    places on one diagonal join into a run, which is how the running hash of a
    longer window would find it.  The longest run is marked first; runs that
    overlap it are cut and compete again with what remains of them.
    """
    order = np.lexsort((doc_at, doc_at - item_at))
    doc_at, item_at = doc_at[order], item_at[order]
    new = np.flatnonzero(np.diff(doc_at, prepend=-2) - 1 | np.diff(doc_at - item_at, prepend=0))
    new = np.union1d([0], new)
    lengths = np.diff(np.append(new, len(doc_at))) + min_run - 1
    runs = list(zip(doc_at[new].tolist(), item_at[new].tolist(), lengths.tolist()))
    tiles = []
    while runs:
        d, i, n = tile = min(runs, key=lambda r: (-r[2], r[0], r[1]))
        tiles.append(tile)
        left = []
        for rd, ri, rn in runs:
            pieces = [(0, rn)]
            for mine, marked in ((rd, d), (ri, i)):
                lo, hi = marked - mine, marked + n - mine
                pieces = [(a, b) for s, e in pieces for a, b in ((s, min(e, lo)), (max(s, hi), e))
                          if b - a >= min_run]
            left += [(rd + a, ri + a, b - a) for a, b in pieces]
        runs = left
    return sorted(tiles)


class _Items:
    """The seeds of some benchmark items, sorted for lookup."""

    def __init__(self, rows: list):
        self.ids = [r["item_id"] for r in rows]
        texts = pa.array([r["text"] for r in rows], pa.string())
        self.sizes, seeds, owners, places = [], [], [], []
        for _, data, offsets in text_blocks(texts):
            words, first = word_hashes(data, offsets, WORD_CODES)
            for k in range(len(offsets) - 1):
                own = window_hashes(words[first[k]:first[k + 1]], MIN_RUN)
                seeds.append(own)
                places.append(np.arange(len(own)))
                owners.append(np.full(len(own), len(self.sizes)))
                self.sizes.append(int(first[k + 1] - first[k]))
        seeds = np.concatenate(seeds)
        order = np.argsort(seeds, kind="stable")
        self.seeds = seeds[order]
        self.owners, self.places = np.concatenate(owners)[order], np.concatenate(places)[order]
        self.known = np.zeros(1 << 20, bool)
        self.known[self.seeds >> np.uint64(44)] = True

    def shared(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(place in ``windows``, item, place in the item) of every shared seed."""
        maybe = np.flatnonzero(self.known[windows >> np.uint64(44)])
        low = np.searchsorted(self.seeds, windows[maybe], "left")
        count = np.searchsorted(self.seeds, windows[maybe], "right") - low
        at = np.repeat(maybe, count)
        found = np.repeat(low, count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        return at, self.owners[found], self.places[found]


def _batch_leaks(texts: pa.Array, items: _Items,
                 min_coverage: float) -> Iterator[tuple[int, int, int, list]]:
    """(row, item, covered words, tiles) of every leak in a column of texts."""
    for row, data, offsets in text_blocks(texts):
        words, first = word_hashes(data, offsets, WORD_CODES)
        at, item, place = items.shared(window_hashes(words, MIN_RUN))
        doc = np.searchsorted(first, at, "right") - 1
        inside = at + MIN_RUN <= first[np.minimum(doc + 1, len(first) - 1)]
        at, item, place, doc = at[inside], item[inside], place[inside], doc[inside]
        pairs, start = np.unique(doc * len(items.ids) + item, return_inverse=True)
        order = np.argsort(start, kind="stable")
        for pair, own in zip(pairs.tolist(), np.split(order, np.cumsum(np.bincount(start))[:-1])):
            d, i = divmod(pair, len(items.ids))
            tiles = greedy_tiles(at[own] - first[d], place[own])
            covered = sum(t[2] for t in tiles)
            if covered >= min_coverage * items.sizes[i]:
                yield row + d, i, covered, tiles


def _leaks(batches: Iterator[pa.RecordBatch], items: _Items,
           min_coverage: float) -> Iterator[pa.RecordBatch]:
    run_type = pa.list_(pa.struct([("doc_word", pa.int32()), ("item_word", pa.int32()),
                                   ("length", pa.int32())]))
    schema = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("item_words", pa.int32()),
                        ("covered_words", pa.int32()), ("runs", run_type)])
    for batch in batches:
        rows = [{"doc_id": batch["doc_id"][row].as_py(), "item_id": items.ids[i],
                 "item_words": items.sizes[i], "covered_words": covered,
                 "runs": [dict(zip(("doc_word", "item_word", "length"), t)) for t in tiles]}
                for row, i, covered, tiles in _batch_leaks(batch["text"], items, min_coverage)]
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema=schema)


def _clean_rows(batches: Iterator[pa.RecordBatch], items: _Items,
                min_coverage: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = np.ones(batch.num_rows, bool)
        keep[[row for row, *_ in _batch_leaks(batch["text"], items, min_coverage)]] = False
        yield batch.filter(pa.array(keep))


def _benchmark_parts(benchmark: DataFrame, pass_bytes: int) -> Iterator[list]:
    """The benchmark's rows in parts of about ``pass_bytes``, cut by hash."""
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").filter(
        "text is not null")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + total // pass_bytes
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(parts))
    for k in range(parts):
        if rows := items.filter(part == k).collect():
            yield rows


def find_leaks(docs: DataFrame, benchmark: DataFrame, min_coverage: float = MIN_COVERAGE,
               pass_bytes: int = PASS_BYTES) -> DataFrame:
    """Every (document, item) whose common runs cover enough of the item's words.

    Words are compared without case and punctuation.  Items of fewer than five
    words, and null or empty texts on either side, match nothing.  Repeated rows
    are reported once each; a null id is reported as null; other columns are
    ignored.  The benchmark is cut by hash into parts of about ``pass_bytes``,
    each searched in a pass of its own, so any size of it is searched whole.
    No shuffle of documents.
    """
    spark, found = docs.sparkSession, None
    narrow = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    for rows in _benchmark_parts(benchmark, pass_bytes):
        leaks = narrow.mapInArrow(
            lambda batches, rows=rows: _leaks(batches, _Items(rows), min_coverage), LEAK_SCHEMA)
        found = leaks if found is None else found.unionByName(leaks)
    if found is None:
        found = spark.createDataFrame([], LEAK_SCHEMA)
    return found.withColumn("coverage", F.col("covered_words") / F.col("item_words"))


def without_leaks(docs: DataFrame, benchmark: DataFrame, min_coverage: float = MIN_COVERAGE,
                  pass_bytes: int = PASS_BYTES) -> DataFrame:
    """``docs`` without the rows that ``find_leaks`` would report."""
    for rows in _benchmark_parts(benchmark, pass_bytes):
        docs = docs.mapInArrow(
            lambda batches, rows=rows: _clean_rows(batches, _Items(rows), min_coverage), docs.schema)
    return docs


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents that contain a benchmark item, with the item and its coverage."""
    return find_leaks(read_documents(spark, tables_dir),
                      spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
