"""Documents whose sets of five-word shingles are nearly the same.

A grouped prefix join.  Shingles get one order, rarest first; two similar sets
must then share one of their first few shingles.  Equal sets collapse first,
and so do documents with the same prefix and size.  Groups that meet on a
shingle become candidates, which are verified on their whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from formlake.llm.components import connected_groups, grow_links
from formlake.llm.hashing import text_blocks, window_hashes, word_hashes
from formlake.llm.shared import read_documents, small_side, staged

SHINGLE_WORDS = 5
MIN_PERCENT = 80
# Shingles whose hash lies in this lowest share of all hashes are counted.
COUNTED_SHARE = 0.4
_COUNTED = int(COUNTED_SHARE * (1 << 63))
# 64-bit parts of a set's parity bits.
PARTS = 16
_BITS = [f"bits{i}" for i in range(PARTS)]


def shingle_sets(column: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """(row, sorted distinct 63-bit shingle hashes) of every text of a column."""
    for row, data, offsets in text_blocks(column):
        words, first = word_hashes(data, offsets)
        windows = window_hashes(words, SHINGLE_WORDS) >> np.uint64(1)
        for r in range(len(offsets) - 1):
            n = int(first[r + 1] - first[r])
            if n >= SHINGLE_WORDS:
                own = np.unique(windows[first[r]:first[r + 1] - SHINGLE_WORDS + 1])
            else:
                own = window_hashes(words[first[r]:first[r + 1]], max(1, n)) >> np.uint64(1)
            yield row + r, own.astype(np.int64)


def prefix_length(n: int, percent: int = MIN_PERCENT) -> int:
    """How many shingles a set of ``n`` can lack in a similar set, and one more."""
    return n + (-percent * n // 100) + 1 if n else 0


def _emitted(own: np.ndarray, percent: int) -> int:
    return max(int(np.searchsorted(own, _COUNTED)), min(len(own), prefix_length(len(own), percent)))


def parity_bits(own: np.ndarray) -> np.ndarray:
    """Shingles dealt over 1,024 places, each holding the parity of its number.

    Two sets differ in at least as many shingles as their bits differ in places.
    """
    odd = np.bincount(own & (64 * PARTS - 1), minlength=64 * PARTS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _summaries(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [(len(own), _emitted(own, percent), int(np.bitwise_xor.reduce(own)) if len(own) else 0,
                 int(own.sum()), *parity_bits(own).tolist()) for _, own in shingle_sets(batch["text"])]
        columns = zip(*rows) if rows else [[]] * (4 + PARTS)
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], *(pa.array(c, pa.int64()) for c in columns)],
            names=["doc_id", "n_shingles", "emitted", "mark_a", "mark_b", *_BITS])


def _prefixes(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = np.asarray(batch["doc_id"])
        tokens, owners, held = [], [], 0
        for row, own in shingle_sets(batch["text"]):
            n = _emitted(own, percent)
            tokens.append(own[:n])
            owners.append(np.full(n, ids[row]))
            held += n
            if held > 200_000 or row == len(ids) - 1:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(tokens)), pa.array(np.concatenate(owners))],
                    names=["token", "doc_id"])
                tokens, owners, held = [], [], 0


def _similar(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose texts pass: shared * 100 >= percent * together."""
    for batch in batches:
        keep, last = [], (None, None)
        rights = batch["text_b"]
        for start in range(0, batch.num_rows, 512):
            part = batch.slice(start, 512)
            lefts = part["text_a"].to_pylist()
            for (row, right), left in zip(shingle_sets(rights.slice(start, 512)), lefts):
                if left != last[0]:
                    last = (left, next(shingle_sets(pa.array([left], pa.string())))[1])
                shared = len(np.intersect1d(last[1], right, assume_unique=True))
                keep.append(100 * shared >= percent * (len(last[1]) + len(right) - shared) > 0)
        yield pa.RecordBatch.from_arrays([batch["a"], batch["b"]], names=["a", "b"]).filter(pa.array(keep))


def verified(pairs: DataFrame, texts: DataFrame, percent: int = MIN_PERCENT) -> DataFrame:
    """The pairs ``a``, ``b`` that are similar, judged on their whole texts."""
    left = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    return staged(pairs.join(right, "b").join(left, "a").select("a", "b", "text_a", "text_b")
                  .mapInArrow(lambda batches: _similar(batches, percent), "a long, b long")
                  .distinct(), "similar-pairs")


def _rare_prefixes(docs: DataFrame, summary: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """Each document's prefix without unshared shingles, and facts on each such document.

    The order is by number of documents, then by hash; shingles outside the
    counted share come last.  A document with a full prefix of shingles that
    nobody shares has no similar document and drops out.
    """
    together = Window.partitionBy("token")
    shared = staged(docs.mapInArrow(lambda b: _prefixes(b, percent), "token long, doc_id long")
                    .select("*", F.min("doc_id").over(together).alias("_low"),
                            F.max("doc_id").over(together).alias("_high"),
                            F.count(F.lit(1)).over(together).alias("_docs"))
                    .filter("_low < _high").select("token", "doc_id", "_docs"), "shared-shingles")
    # An id with several texts keeps all its shared shingles.
    sizes = summary.groupBy("doc_id").agg(
        F.max("n_shingles").alias("n"), F.max("emitted").alias("_emitted"),
        F.count(F.lit(1)).alias("_texts"), *[F.max(b).alias(b) for b in _BITS])
    found = shared.groupBy("doc_id").agg(F.count(F.lit(1)).alias("_shared"))
    n = F.col("n")
    prefix = n - F.ceil(n * percent / 100) + 1
    need = F.when(F.col("_texts") > 1, F.lit(1 << 40)).otherwise(
        prefix - (F.col("_emitted") - F.col("_shared")))
    # Sets with few shingles of their own come first as leaders; several texts have no one size.
    facts = F.struct((F.col("_emitted") - F.col("_shared")).alias("lead"),
                     F.when(F.col("_texts") == 1, n).alias("n"), *_BITS)
    wanted = staged(found.join(sizes, "doc_id").select("doc_id", facts.alias("facts"), need.alias("_need"))
                    .filter("_need > 0"), "sets-with-shared-prefix")
    rarest = Window.partitionBy("doc_id").orderBy(
        F.when(F.col("token") < _COUNTED, F.col("_docs")).otherwise(F.lit(1 << 40)), "token")
    prefixes = (shared.join(wanted.select("doc_id", "_need"), "doc_id")
                .withColumn("_rank", F.row_number().over(rarest))
                .filter("_rank <= _need").select("token", "doc_id"))
    return staged(prefixes, "rare-prefixes"), wanted.drop("_need")


def similar_links(docs: DataFrame, summary: DataFrame, percent: int) -> DataFrame:
    """Links ``a``, ``b`` that connect the same groups as all similar pairs do."""
    prefixes, facts = _rare_prefixes(docs, summary, percent)
    # Documents with the same prefix and size stand behind the smallest of them.
    mark = F.sum(F.xxhash64("token").cast("decimal(38,0)"))
    alike = prefixes.groupBy("doc_id").agg(F.count(F.lit(1)).alias("_k"), mark.alias("_mark")).join(facts, "doc_id")
    same = Window.partitionBy(F.coalesce(F.col("facts.n").cast("string"), F.concat(F.lit("id "), "doc_id")), "_k", "_mark")
    members = staged(alike.select("doc_id", "facts", F.min("doc_id").over(same).alias("group")), "prefix-groups")
    groups = prefixes.select("token", F.col("doc_id").alias("group")).join(
        members.filter("doc_id = group").select("group"), "group")
    tokens = staged(groups, "prefix-buckets")
    texts = staged(docs.join(small_side(members.select("doc_id"), 16), "doc_id", "left_semi"), "candidate-texts")

    def buckets(components: DataFrame) -> DataFrame:
        placed = members.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        return tokens.join(placed, "group").select(
            "token", F.col("doc_id").alias("node"), "facts",
            F.coalesce("component", "doc_id").alias("component"))

    def fits(x: Column, y: Column) -> Column:
        """False if sizes or parity bits show that too many shingles differ."""
        differing = sum((F.bit_count(x[b].bitwiseXOR(y[b])) for b in _BITS), F.abs(x["n"] - y["n"]) * 0)
        least = F.greatest(differing, F.abs(x["n"] - y["n"]))
        return F.coalesce(least * (100 + percent) <= (x["n"] + y["n"]) * (100 - percent), F.lit(True))

    links = verified(members.filter("doc_id != group").select(
        F.col("group").alias("a"), F.col("doc_id").alias("b")), texts, percent)
    return grow_links(links, buckets, fits, lambda pairs: verified(pairs, texts, percent))


def near_duplicates(docs: DataFrame, percent: int = MIN_PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    Two documents link when they share ``percent`` of their shingles together;
    ``component_id`` is the smallest id that links lead to.  A text of fewer
    than five words is one shingle; a null or empty text has none and links with
    nothing.  Rows that repeat an id count as one document with several texts.
    A null id is returned with its count and a null component.  Other columns
    are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    summary = staged(rows.mapInArrow(
        lambda batches: _summaries(batches, percent),
        "doc_id long, n_shingles long, emitted long, mark_a long, mark_b long, "
        + ", ".join(f"{b} long" for b in _BITS)), "shingle-summary")
    real = summary.filter("doc_id is not null and n_shingles > 0")
    # Equal sets: all but the smallest id of each are linked to it and left out of the join.
    marks = ["n_shingles", "mark_a", "mark_b"]
    first = real.groupBy(*marks).agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("_last")).filter("first < _last")
    copies = staged(real.join(first, marks).filter("doc_id != first").select("doc_id", "first").distinct(), "copies")
    texts = real.groupBy("doc_id").agg(F.count_distinct(*marks).alias("_texts"))
    spare = staged(copies.groupBy("doc_id").agg(F.count(F.lit(1)).alias("_copied"))
                   .join(texts, "doc_id").filter("_copied = _texts").select("doc_id"), "spare-copies")
    single = rows.filter("doc_id is not null").join(small_side(spare, 16), "doc_id", "left_anti")
    links = similar_links(single, real.join(small_side(spare, 16), "doc_id", "left_anti"), percent)
    groups = connected_groups(links.union(copies.select(F.col("first").alias("a"), F.col("doc_id").alias("b"))))
    return (summary.select("doc_id", "n_shingles")
            .join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))


def document_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate class of every document."""
    return near_duplicates(read_documents(spark, tables_dir))
