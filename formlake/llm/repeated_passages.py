"""Byte-exact passages that repeat across documents.

Every string of 50 bytes is filed under the smallest hash among its short
substrings, its anchor, so equal strings always meet under one anchor.  Only
anchors that two documents share are looked at further: the bytes around them
are brought together, sorted like the entries of a suffix array, and each
string that also starts in a document with a smaller id is removed.  Strings
under an anchor that is very frequent are compared by their own hashes instead,
so that no task has to hold all of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from formlake.llm.hashing import rolling_hashes, text_blocks
from formlake.llm.shared import read_documents, staged

MIN_BYTES = 50
ANCHOR_BYTES = 16
# Anchors keep 39 bits.  The low bytes are zero and compress away; different substrings
# that get the same anchor only cost a comparison.
ANCHOR_BITS = np.uint64((1 << 63) - (1 << 24))
# Strings compared at once; a group under one anchor is never cut.
GROUP_BYTES = 4 << 20
# Runs of strings under one anchor from which on they are spread over many tasks.
FREQUENT_RUNS = 10_000
# Stands for a null id, after all others.
_NO_ID = (1 << 63) - 1


def string_anchors(data: np.ndarray, offsets: np.ndarray,
                   min_bytes: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(row, first start, anchor) of each run of starts whose strings share an anchor.

    The start past the last run closes the list, with anchor 0.
    """
    smallest, span = rolling_hashes(data, ANCHOR_BYTES) & ANCHOR_BITS, 1
    width = min_bytes - ANCHOR_BYTES + 1
    while span < width and len(smallest):
        step = min(span, width - span)
        smallest = np.minimum(smallest[:len(smallest) - step], smallest[step:])
        span += step
    for row in range(len(offsets) - 1):
        own = smallest[offsets[row]:max(offsets[row], offsets[row + 1] - min_bytes + 1)]
        if len(own):
            first = np.flatnonzero(np.diff(own, prepend=~own[:1]))
            yield row, np.append(first, len(own)), np.append(own[first], np.uint64(0)).astype(np.int64)


def _all_anchors(batches: Iterator[pa.RecordBatch], min_bytes: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = np.asarray(batch["_order"])
        for row, data, offsets in text_blocks(batch["text"]):
            found = [(row + r, anchors[:-1])
                     for r, _, anchors in string_anchors(data, offsets, min_bytes)]
            if found:
                rows = np.repeat([r for r, _ in found], [len(a) for _, a in found])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate([a for _, a in found])), pa.array(ids[rows])],
                    names=["anchor", "_order"])


def _shared_strings(batches: Iterator[pa.RecordBatch], min_bytes: int) -> Iterator[pa.RecordBatch]:
    """The bytes of every run whose anchor is in the row's list ``anchors``."""
    names = ["anchor", "bytes", "_order", "_key", "start"]
    for batch in batches:
        ids, keys = (np.asarray(batch[c]) for c in ("_order", "_key"))
        lists = batch["anchors"]
        for row, data, offsets in text_blocks(batch["text"]):
            for r, first, anchors in string_anchors(data, offsets, min_bytes):
                wanted = np.asarray(lists[row + r].values)
                runs = np.flatnonzero(np.isin(anchors[:-1], wanted))
                if not len(runs):
                    continue
                text = data[offsets[r]:offsets[r + 1]].tobytes()
                ends = first[runs + 1] + min_bytes - 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchors[runs]),
                     pa.array([text[a:b] for a, b in zip(first[runs].tolist(), ends.tolist())], pa.binary()),
                     pa.array(np.full(len(runs), ids[row + r])), pa.array(np.full(len(runs), keys[row + r])),
                     pa.array(first[runs])], names=names)


def _hashed_strings(batches: Iterator[pa.RecordBatch], min_bytes: int) -> Iterator[pa.RecordBatch]:
    """Hash and place of every string whose anchor is in the row's list ``frequent``."""
    for batch in batches:
        ids, keys = (np.asarray(batch[c]) for c in ("_order", "_key"))
        lists = batch["frequent"]
        for row, data, offsets in text_blocks(batch["text"]):
            hashes = rolling_hashes(data, min_bytes).view(np.int64)
            for r, first, anchors in string_anchors(data, offsets, min_bytes):
                wanted = np.isin(anchors[:-1], np.asarray(lists[row + r].values))
                starts = np.flatnonzero(np.repeat(wanted, np.diff(first)))
                if len(starts):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(hashes[offsets[r] + starts]), pa.array(np.full(len(starts), ids[row + r])),
                         pa.array(np.full(len(starts), keys[row + r])), pa.array(starts)],
                        names=["hash", "_order", "_key", "start"])


def _merged_starts(batches: Iterator[pa.RecordBatch], min_bytes: int) -> Iterator[pa.RecordBatch]:
    """Byte ranges that the strings at the given starts cover, neighbours in one."""
    for batch in batches:
        columns = [np.asarray(batch[c]) for c in ("_order", "_key", "start")]
        rank = np.lexsort(columns[::-1])
        order, key, start = (c[rank] for c in columns)
        if len(rank):
            new = np.flatnonzero((np.diff(order, prepend=~order[:1]) != 0) | (np.diff(key, prepend=key[:1]) != 0)
                                 | (np.diff(start, prepend=start[:1]) > 1))
            end = start[np.append(new[1:], len(rank)) - 1] + min_bytes
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (order[new], key[new], start[new], end)],
                                             names=["_order", "_key", "start", "end"])


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fewer, larger batches."""
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows >= 50_000:
            yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]
            held, rows = [], 0
    if rows:
        yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]


def _repeated_starts(strings: list[bytes], orders: np.ndarray,
                     min_bytes: int) -> tuple[np.ndarray, np.ndarray]:
    """(string, offset) whose ``min_bytes`` also start in a string of smaller order."""
    data = np.frombuffer(b"".join(strings), np.uint8)
    sizes = np.fromiter(map(len, strings), np.int64, len(strings))
    starts = sizes - min_bytes + 1
    owner = np.repeat(np.arange(len(strings)), starts)
    offset = np.arange(len(owner)) - np.repeat(np.cumsum(starts) - starts, starts)
    hashes = rolling_hashes(data, min_bytes)[(np.cumsum(sizes) - sizes)[owner] + offset]
    rank = np.argsort(hashes, kind="stable")
    new = np.flatnonzero(np.diff(hashes[rank], prepend=~hashes[rank][:1]))
    least = np.minimum.reduceat(orders[owner[rank]], new)
    least = np.repeat(least, np.diff(np.append(new, len(rank))))
    repeated = np.sort(rank[least < orders[owner[rank]]])
    return owner[repeated], offset[repeated]


def _removed_runs(batches: Iterator[pa.RecordBatch], min_bytes: int) -> Iterator[pa.RecordBatch]:
    """Byte ranges to remove, from rows sorted by anchor, bytes and order.

    A string equal to the one before it, from a document of smaller order, is
    removed at once; only the first of equal strings is kept for comparison, so
    a passage that many documents share takes the memory of one.
    """
    strings, facts, size = [], [], 0
    last = (None, None, None)

    def compare():
        orders, keys, starts = (np.array(x) for x in list(zip(*facts))[1:])
        owner, offset = _repeated_starts(strings, orders, min_bytes)
        if not len(owner):
            return
        new = np.flatnonzero((np.diff(owner, prepend=-1) != 0) | (np.diff(offset, prepend=-2) != 1))
        end = np.append(new[1:], len(owner)) - 1
        first = owner[new]
        yield pa.RecordBatch.from_arrays(
            [pa.array(orders[first]), pa.array(keys[first]), pa.array(starts[first] + offset[new]),
             pa.array(starts[first] + offset[end] + min_bytes)], names=["_order", "_key", "start", "end"])

    for batch in batches:
        equal = []
        for anchor, text, order, key, start in zip(*(c.to_pylist() for c in batch.columns)):
            if anchor != last[0] and size > GROUP_BYTES:
                yield from compare()
                strings, facts, size = [], [], 0
            if anchor == last[0] and text == last[1]:
                if order > last[2]:
                    equal.append((order, key, start, start + len(text)))
                    continue
            else:
                last = (anchor, text, order)
            strings.append(text)
            facts.append((anchor, order, key, start))
            size += len(text)
        if equal:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*equal)],
                                             names=["_order", "_key", "start", "end"])
    if strings:
        yield from compare()


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Remove each row's ranges from its bytes."""
    for batch in batches:
        kept, removed, spans = [], [], []
        for text, ranges in zip(batch["text"].to_pylist(), batch["ranges"].to_pylist()):
            data, at, parts, runs = (text or "").encode(), 0, [], 0
            for r in sorted((r["start"], r["end"]) for r in ranges or ()):
                if r[0] > at or not runs:
                    parts.append(data[at:r[0]])
                    runs += 1
                at = max(at, r[1])
            parts.append(data[at:])
            kept.append(b"".join(parts))
            removed.append(len(data) - len(kept[-1]))
            spans.append(runs)
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(kept, pa.binary()), pa.array(removed, pa.int64()),
             pa.array(spans, pa.int64())], names=["doc_id", "kept", "n_removed", "n_spans"])


def _frequent_ranges(marked: DataFrame, min_bytes: int) -> DataFrame:
    """Byte ranges to remove because of strings under each row's ``frequent`` anchors.

    Part of one query with the other strings, which lets Spark shuffle the texts
    once for both.
    """
    strings = marked.mapInArrow(lambda b: _joined(_hashed_strings(b, min_bytes)),
                                "hash long, _order long, _key long, start long")
    first = (strings.groupBy("hash").agg(F.min("_order").alias("_first"), F.max("_order").alias("_last"))
             .filter("_first < _last").select("hash", "_first"))
    return (strings.join(first, "hash").filter("_order > _first").select("_order", "_key", "start")
            .mapInArrow(lambda b: _merged_starts(b, min_bytes), "_order long, _key long, start long, end long"))


def remove_repeats(docs: DataFrame, min_bytes: int = MIN_BYTES,
                   frequent_runs: int = FREQUENT_RUNS) -> DataFrame:
    """``doc_id``, remaining bytes ``kept``, ``n_removed`` and ``n_spans`` of every document.

    Removes each byte covered by a ``min_bytes`` string that also starts in a
    document with a smaller id.  A null text counts as empty, a null id as
    larger than any other.  Rows with the same id do not remove each other's
    text.  Shorter texts stay as they are; other columns are ignored.  Strings
    are compared by 64-bit hash.  ``frequent_runs`` changes how the work is
    spread, not the result.
    """
    if min_bytes < 2 * ANCHOR_BYTES:
        raise ValueError(f"min_bytes must be at least {2 * ANCHOR_BYTES}")
    text = F.coalesce("text", F.lit(""))
    # Both joins below read the same three columns by the same key, so the texts are shuffled once.
    keyed = docs.select(
        text.alias("text"), F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("_order"),
        F.xxhash64("doc_id", text).alias("_key"))
    anchors = keyed.mapInArrow(lambda b: _all_anchors(b, min_bytes), "anchor long, _order long")
    together = Window.partitionBy("anchor")
    shared = staged(anchors.withColumns({"_low": F.min("_order").over(together),
                                         "_high": F.max("_order").over(together),
                                         "frequent": F.count(F.lit(1)).over(together) > frequent_runs})
                    .filter("_low < _high").select("anchor", "_order", "frequent"), "shared-anchors")
    # Rows that repeat an id look for each other's anchors too, which finds nothing more.
    lists = shared.groupBy("_order").agg(*[
        F.collect_set(F.when(F.col("frequent") == kind, F.col("anchor"))).alias(name)
        for name, kind in (("anchors", False), ("frequent", True))])
    marked = keyed.join(lists, "_order").select("text", "_order", "_key", "anchors", "frequent")
    strings = marked.select("text", "_order", "_key", "anchors").mapInArrow(
        lambda b: _joined(_shared_strings(b, min_bytes)),
        "anchor long, bytes binary, _order long, _key long, start long")
    ranges = (strings.repartition("anchor").sortWithinPartitions("anchor", "bytes", "_order")
              .mapInArrow(lambda b: _removed_runs(b, min_bytes),
                          "_order long, _key long, start long, end long"))
    if not shared.filter("frequent").isEmpty():
        frequent = marked.filter(F.size("frequent") > 0).select("text", "_order", "_key", "frequent")
        ranges = ranges.union(_frequent_ranges(frequent, min_bytes))
    ranges = ranges.groupBy("_order").agg(F.collect_set(F.struct("_key", "start", "end")).alias("ranges"))
    own = F.filter("ranges", lambda r: r["_key"] == F.col("_key"))
    return (keyed.join(ranges, "_order", "left")
            .select(F.nullif("_order", F.lit(_NO_ID)).alias("doc_id"), "text", own.alias("ranges"))
            .mapInArrow(_cut, "doc_id long, kept binary, n_removed long, n_spans long"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document, as a checksum, and how much was removed."""
    return remove_repeats(read_documents(spark, tables_dir)).select(
        "doc_id", (F.octet_length("kept") + F.col("n_removed")).cast("long").alias("n_bytes"),
        "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
