"""Conversion and NPS reports kept current from the response page stream.

Spark's state store remembers, per response id, which of its documents counts.
When a better one arrives (submitted first, then the earliest fetch) the stream
takes back what the old one added to the reports and adds the new one.  Each
micro-batch writes the sums of its own changes to a folder of its own and reads
nothing from before; a replayed one overwrites the same folder.  A report is
the sum of all changes.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from formlake.functions import nps as N
from formlake.functions.values import numeric_value
from formlake.operators.answers import with_answer_entries
from formlake.operators.responses import prepared_documents
from formlake.session import new_work_dir
from formlake.sources.landed import scan_responses
from formlake.sources.store import stage
from formlake.streaming.pages import run_batches

# What of a document the reports need.  Times are text, which keeps them exact in the state.
_COUNTED = ("form string, landed string, submitted string, "
            "numbers array<struct<field:string,value:double>>")


def counted_documents(pages: DataFrame) -> DataFrame:
    """``response_id``, ``place`` and ``document`` of every valid document.

    The document with the least ``place`` counts for its response.
    """
    prepared = with_answer_entries(prepared_documents(scan_responses(pages)))
    numbers = F.transform(
        F.filter("entries", lambda e: (e["kind"] == "answer") & (e["type"] == "number")),
        lambda e: F.struct(e["key"].alias("field"), numeric_value(e["raw"]).alias("value")))
    place = F.format_string("%d %s %020d %010d", F.col("submitted").isNull().cast("int"),
                            F.date_format("fetched_at", "yyyy-MM-dd HH:mm:ss.SSSSSS"), "fetch_id", "pos")
    return prepared.select("response_id", place.alias("place"), F.to_json(F.struct(
        "form", F.col("landed").cast("string").alias("landed"), F.col("submitted").cast("string").alias("submitted"),
        numbers.alias("numbers"))).alias("document"))


def _replace_document(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The document that counts now, with change 1, and the one it replaces, with change -1."""
    old = tuple(state.get) if state.exists else None
    best = min([pair for frame in frames for pair in zip(frame["place"], frame["document"])]
               + ([old] if old else []))
    if best != old:
        state.update(best)
        rows = [(1, best[1])] + ([(-1, old[1])] if old else [])
        yield pd.DataFrame(rows, columns=["change", "document"])


def report_changes(pages: DataFrame) -> DataFrame:
    """The stream of documents that begin (``change`` 1) or cease (-1) to count."""
    return counted_documents(pages).groupBy("response_id").applyInPandasWithState(
        _replace_document, "change int, document string", "place string, document string",
        "update", GroupStateTimeout.NoTimeout)


def _conversion_changes(documents: DataFrame) -> DataFrame:
    return documents.groupBy("form", F.to_date("landed").alias("date")).agg(
        F.sum("change").alias("landings"),
        F.sum(F.when(F.col("submitted").isNotNull(), F.col("change")).otherwise(0)).alias("submissions"))


def _nps_changes(documents: DataFrame) -> DataFrame:
    """By submission time, so that the last one is known after a document is taken back."""
    scores = documents.where("submitted is not null").select(
        "form", "submitted", "change", F.explode("numbers").alias("n")).select(
        "form", F.col("n.field").alias("field"), "submitted", "change", *N.bucket_flags(F.col("n.value")))
    return scores.groupBy("form", "field", "submitted").agg(F.sum("change").alias("answers"), *[
        F.sum(F.col(flag) * F.col("change")).alias(name) for flag, name in (
            ("_detr", "detractors"), ("_pass", "passives"), ("_prom", "promoters"), ("_totl", "total"))])


def _conversion(changes: DataFrame) -> DataFrame:
    sums = changes.groupBy("form", "date").agg(
        F.sum("landings").alias("landings"), F.nullif(F.sum("submissions"), F.lit(0)).alias("submissions"))
    return sums.where("landings > 0").select(
        "form", "date", "landings", "submissions",
        (F.col("submissions").cast("double") / F.col("landings")).alias("rate"))


def _nps(changes: DataFrame) -> DataFrame:
    counts = ("answers", "detractors", "passives", "promoters", "total")
    times = changes.groupBy("form", "field", "submitted").agg(*[F.sum(c).alias(c) for c in counts])
    sums = times.where("answers > 0").groupBy("form", "field").agg(
        *[F.sum(c).alias(c) for c in counts], F.max("submitted").alias("last"))
    return sums.select("form", "field", *counts[1:],
                       N.nps(F.col("promoters"), F.col("detractors"), F.col("total")).alias("NPS"), "last")


# Report name: sums of a micro-batch's changes, their columns, and the report made from all of them.
REPORTS = {
    "conversion": (_conversion_changes, "form string, date date, landings long, submissions long", _conversion),
    "nps": (_nps_changes, "form string, field string, submitted timestamp_ntz, answers long, detractors long, "
                          "passives long, promoters long, total long", _nps),
}


def start_report_stream(stream: DataFrame, checkpoint: str, reports: dict[str, str],
                        available_now: bool = True) -> StreamingQuery:
    """Keep reports current from a page stream.

    ``reports`` maps a report's name to the folder of its changes.  A stopped
    query resumes from ``checkpoint``, which also holds the state, and counts
    nothing twice.
    """
    def process(batch: DataFrame, epoch_id: int) -> None:
        # The changes are computed once, whatever the number of reports.
        changes = stage(batch, new_work_dir(batch.sparkSession, f"changes-{epoch_id}"))
        documents = changes.select("change", F.from_json("document", _COUNTED).alias("d")).select(
            "change", "d.form", F.col("d.landed").cast("timestamp_ntz").alias("landed"),
            F.col("d.submitted").cast("timestamp_ntz").alias("submitted"), "d.numbers")
        for name, folder in reports.items():
            REPORTS[name][0](documents).write.mode("overwrite").parquet(f"{folder}/batch={epoch_id}")

    return run_batches(report_changes(stream), process, checkpoint, available_now)


def read_report(spark: SparkSession, name: str, folder: str) -> DataFrame:
    """The report as of the last micro-batch; the folder exists once a first one ended."""
    _, columns, report = REPORTS[name]
    return report(spark.read.schema(columns).parquet(folder))
