"""Sharding by fixed virtual slots with a versioned slot-to-shard map.

Records hash into a fixed number of slots, and only a small map says which
shard holds a slot.  Rebalancing edits that map: it moves or swaps slots
between the fullest and the emptiest shard until their bytes agree, and stores
the result as a new version beside the old ones.
"""

from __future__ import annotations

from bisect import bisect_left

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from formlake.llm.shared import read_documents, staged
from formlake.session import new_work_dir

N_SLOTS = 4096
N_SHARDS = 40
RECORD_OVERHEAD = 16


def keyed_records(docs: DataFrame, n_slots: int = N_SLOTS) -> DataFrame:
    """Size, checksum and virtual slot of every record, without its text."""
    text = F.coalesce("text", F.lit(""))
    sized = docs.select("doc_id", (F.octet_length(text) + RECORD_OVERHEAD).cast("long").alias("size"),
                        F.crc32(text.cast("binary")).alias("text_crc32"))
    return sized.withColumn("virtual_slot", F.pmod(
        F.xxhash64("doc_id", "text_crc32", "size"), F.lit(n_slots)).cast("int"))


def balanced_map(slot_bytes: dict[int, int], slot_map: dict[int, int], n_shards: int,
                 tolerance: float = 1e-4) -> dict[int, int]:
    """Edit ``slot_map`` until the shards' bytes agree within ``tolerance`` of their mean.

    Each step moves one slot from the fullest shard to the emptiest, or swaps
    two, whichever halves their gap best; it ends when no step narrows the gap.
    """
    edited = dict(slot_map)
    held = [sorted((slot_bytes.get(s, 0), s) for s, shard in edited.items() if shard == k)
            for k in range(n_shards)]
    load = [sum(size for size, _ in slots) for slots in held]
    allowed = max(1.0, tolerance * sum(load) / n_shards)
    while True:
        full, empty = max(range(n_shards), key=load.__getitem__), min(range(n_shards), key=load.__getitem__)
        gap = load[full] - load[empty]
        if gap <= allowed:
            return edited
        takes = [(0, -1), *held[empty]]
        best = None
        for size, slot in held[full]:
            at = bisect_left(takes, (size - gap // 2, -1))
            for back, other in takes[max(0, at - 1):at + 1]:
                left = abs(gap - 2 * (size - back))
                if left < gap and (best is None or left < best[0]):
                    best = (left, (size, slot), (back, other))
        if best is None:
            return edited
        _, (size, slot), (back, other) = best
        held[full].remove((size, slot))
        held[empty].append((size, slot))
        edited[slot] = empty
        if other >= 0:
            held[empty].remove((back, other))
            held[full].append((back, other))
            edited[other] = full
        held[full].sort()
        held[empty].sort()
        load[full] -= size - back
        load[empty] += size - back


def save_map(spark: SparkSession, root: str, version: int, slot_map: dict[int, int],
             rows_before: dict[int, int]) -> None:
    """Store one version; earlier versions stay, so a reader can pin one."""
    rows = [(slot, shard, rows_before.get(slot, 0)) for slot, shard in sorted(slot_map.items())]
    (spark.createDataFrame(rows, "virtual_slot int, shard int, rows_before long")
     .coalesce(1).write.parquet(f"{root}/version={version}"))


def load_map(spark: SparkSession, root: str, version: int) -> DataFrame:
    return (spark.read.schema("virtual_slot int, shard int, rows_before long")
            .parquet(f"{root}/version={version}"))


def latest_map(spark: SparkSession, root: str) -> tuple[int, dict[int, int]] | None:
    """Number and content of the newest version under ``root``, if there is one."""
    try:
        stored = spark.read.schema("virtual_slot int, shard int, version int").parquet(root)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    version = stored.agg(F.max("version")).first()[0]
    return version, {r["virtual_slot"]: r["shard"] for r in load_map(spark, root, version).collect()}


def assign_shards(docs: DataFrame, n_shards: int = N_SHARDS, n_slots: int = N_SLOTS,
                  map_root: str | None = None) -> DataFrame:
    """Each record's shard and its gapless place there, bytes near equal per shard.

    The maps lie under ``map_root`` (a new folder in the shared work area by
    default).  The first call stores version 0, which deals the slots out in
    turn.  Every call edits the latest version for the bytes it finds, so that
    few slots move when data has grown or shards were added or taken away, and
    stores the one that the result follows as the next version.  Only per-slot totals, at most ``n_slots``
    rows, reach the Spark driver.  A null text counts as empty, a null id is a
    value like any other, equal rows get places of their own, an empty table
    gives an empty result, and other columns are ignored.
    """
    spark = docs.sparkSession
    root = map_root or new_work_dir(spark, "slot-map")
    keyed = staged(keyed_records(docs, n_slots), "keyed-records")
    totals = {r["virtual_slot"]: r for r in keyed.groupBy("virtual_slot").agg(
        F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows")).collect()}

    def save(version: int, slot_map: dict[int, int]) -> None:
        before, next_row = {}, [0] * n_shards
        for slot, shard in sorted(slot_map.items()):
            before[slot] = next_row[shard]
            next_row[shard] += totals[slot]["rows"] if slot in totals else 0
        save_map(spark, root, version, slot_map, before)

    in_turn = {slot: slot % n_shards for slot in range(n_slots)}
    stored = latest_map(spark, root)
    if stored is None:
        save(0, in_turn)
        stored = 0, in_turn
    version, known = stored[0] + 1, {slot: shard for slot, shard in stored[1].items() if shard < n_shards}
    if not known.keys() <= in_turn.keys():
        raise ValueError(f"the map under {root} has more than {n_slots} slots")
    save(version, balanced_map({s: r["bytes"] for s, r in totals.items()}, in_turn | known, n_shards))
    in_slot = Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size")
    return (keyed.withColumn("_row", F.row_number().over(in_slot))
            .join(F.broadcast(load_map(spark, root, version)), "virtual_slot")
            .select("doc_id", "size", "text_crc32", "shard",
                    (F.col("rows_before") + F.col("_row") - 1).alias("slot"), "virtual_slot"))


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place all documents into 40 shards of near-equal bytes."""
    return assign_shards(read_documents(spark, tables_dir)).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")
