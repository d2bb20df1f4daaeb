"""A versioned Parquet warehouse with atomic multi-table commits.

Each write lands in a new folder under ``<root>/<table>/``; a commit then
writes one small manifest naming, for every table, the folders that make it
up.  Readers always resolve tables through the latest manifest, so they see
either all of a commit or none of it, and nothing is ever rewritten in place:

* an insert-only load appends one folder to a table's list;
* a snapshot or a rewrite replaces the list for the tables it names;
* a manifest may also name existing Parquet data (for example an export of an
  older warehouse) without copying it.

Folders are never deleted by formlake.  One writer at a time is assumed.
"""

from __future__ import annotations

import json
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from formlake import schemas
from formlake.functions.frames import write_counted

_MANIFESTS = "_manifests"


class Warehouse:
    """The six warehouse tables (and any derived ones) under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._cache: tuple[str, int, dict[str, list[str]]] | None = None

    # -- manifests -------------------------------------------------------
    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        folder = jvm.org.apache.hadoop.fs.Path(f"{self.root}/{_MANIFESTS}")
        return jvm, folder, folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _manifest_names(self) -> list[str]:
        """Committed manifest file names, oldest first (a listing, no Spark job)."""
        _, folder, fs = self._fs()
        if not fs.exists(folder):
            return []
        return sorted(st.getPath().getName() for st in fs.listStatus(folder)
                      if st.getPath().getName().endswith(".json")
                      and not st.getPath().getName().startswith(("_", ".")))

    def _latest_manifest(self) -> tuple[int, dict[str, list[str]]]:
        names = self._manifest_names()
        if not names:
            return 0, {}
        latest = names[-1]
        if self._cache is None or self._cache[0] != latest:
            jvm, folder, fs = self._fs()
            stream = fs.open(jvm.org.apache.hadoop.fs.Path(folder, latest))
            try:
                doc = json.loads(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
            finally:
                stream.close()
            self._cache = (latest, int(doc["seq"]),
                           {k: list(v) for k, v in doc["tables"].items()})
        return self._cache[1], {k: list(v) for k, v in self._cache[2].items()}

    def _write_manifest(self, seq: int, tables: dict[str, list[str]]) -> None:
        """Write the manifest to a hidden file, then rename it into place.

        The rename is the commit point: readers list only visible ``.json``
        names, and a second writer racing for the same sequence number fails.
        """
        jvm, folder, fs = self._fs()
        text = json.dumps({"seq": seq, "tables": tables}, sort_keys=True)
        tmp = jvm.org.apache.hadoop.fs.Path(folder, f".{seq:012d}-{uuid.uuid4().hex}.json.tmp")
        out = fs.create(tmp, False)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()
        final = jvm.org.apache.hadoop.fs.Path(folder, f"{seq:012d}.json")
        if not fs.rename(tmp, final):
            raise RuntimeError(f"another writer committed manifest {seq} of {self.root}")

    def manifest(self) -> dict[str, list[str]]:
        """Table name to the folders (or files) that make it up."""
        return self._latest_manifest()[1]

    # -- reads -------------------------------------------------------------
    def has(self, name: str) -> bool:
        return name in self.manifest()

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        """The table as of the latest commit; empty with its schema if absent.

        An explicit ``schema`` is also used to read the files (needed for
        tables partitioned on text columns, whose values must not be
        type-inferred from folder names).
        """
        paths = self.manifest().get(name, [])
        fallback = schema or schemas.TABLES.get(name)
        if not paths:
            if fallback is None:
                raise KeyError(f"table {name!r} is not in the warehouse")
            return self.spark.createDataFrame([], fallback)
        if schema is None:
            return self.spark.read.parquet(*paths)
        # Each folder is its own root (possibly partitioned), read one by one.
        return reduce(DataFrame.unionByName,
                      [self.spark.read.schema(schema).parquet(p) for p in paths])

    # -- writes ------------------------------------------------------------
    def _new_folder(self, name: str, seq: int) -> str:
        return f"{self.root}/{name}/{seq:012d}-{uuid.uuid4().hex[:8]}"

    def commit(self, overwrite: dict[str, DataFrame] | None = None,
               append: dict[str, DataFrame] | None = None,
               attach: dict[str, list[str]] | None = None,
               partition_by: dict[str, list[str]] | None = None) -> dict[str, str]:
        """Write the given frames and publish them together in one manifest.

        ``overwrite`` replaces a table, ``append`` adds a folder to it,
        ``attach`` makes a table out of existing data.  Returns the folders
        written.
        """
        seq, tables = self._latest_manifest()
        seq += 1
        written = {}
        for mode, frames in (("overwrite", overwrite or {}), ("append", append or {})):
            for name, df in frames.items():
                folder = self._new_folder(name, seq)
                writer = df.write.mode("errorifexists")
                if partition_by and name in partition_by:
                    writer = writer.partitionBy(*partition_by[name])
                writer.parquet(folder)
                written[name] = folder
                tables[name] = ([folder] if mode == "overwrite"
                                else tables.get(name, []) + [folder])
        for name, paths in (attach or {}).items():
            tables[name] = list(paths)
        self._write_manifest(seq, tables)
        return written

    def append(self, name: str, df: DataFrame) -> int:
        """Add rows to a table in a commit of their own and return their number."""
        folder = self._new_folder(name, self._latest_manifest()[0] + 1)
        rows = write_counted(df, folder)
        self.commit(attach={name: self.manifest().get(name, []) + [folder]})
        return rows

    def replace_options(self, options: DataFrame) -> None:
        self.commit(overwrite={"options": options})

    def compact(self, name: str, keep: int = 1, schema: T.StructType | None = None,
                partition_by: list[str] | None = None) -> bool:
        """Merge the folders appended after the first ``keep`` into one folder.

        Insert-only loads and streams append one folder per batch; merging the
        appended folders (not the base) keeps reads fast at a cost bounded by
        the recent appends.  ``schema`` and ``partition_by`` describe a
        partitioned table.  Returns whether anything was merged.
        """
        paths = self.manifest().get(name, [])
        if len(paths) <= keep + 1:
            return False
        seq, tables = self._latest_manifest()
        seq += 1
        folder = self._new_folder(name, seq)
        merged = (self.spark.read.parquet(*paths[keep:]) if schema is None else
                  reduce(DataFrame.unionByName,
                         [self.spark.read.schema(schema).parquet(p) for p in paths[keep:]]))
        writer = merged.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(folder)
        tables[name] = paths[:keep] + [folder]
        self._write_manifest(seq, tables)
        return True

    @classmethod
    def attach_tables(cls, spark: SparkSession, root: str,
                      tables: dict[str, str | list[str]]) -> "Warehouse":
        """A warehouse whose first commit names existing Parquet data, uncopied."""
        wh = cls(spark, root)
        wh.commit(attach={k: [v] if isinstance(v, str) else list(v) for k, v in tables.items()})
        return wh


def stage(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` to ``folder`` and read it back, cutting its lineage.

    Used for a batch that several later steps read (counts, anti-joins,
    appends), so that the batch is extracted once and a lost executor never
    re-runs the extraction.
    """
    df.write.mode("errorifexists").parquet(folder)
    return df.sparkSession.read.parquet(folder)
