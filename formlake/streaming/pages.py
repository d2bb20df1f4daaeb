"""Response pages as a stream, loaded into the warehouse micro-batch by micro-batch.

Pages land as Parquet files in a folder; a file stream source with the
declared page schema picks up new files in arrival order, and a progress
checkpoint in the shared folder lets a stopped query resume without loss or
duplicates.  Every micro-batch adds unseen answers and then responses to the
warehouse (insert-only, so a replayed micro-batch adds nothing).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from formlake import schemas
from formlake.functions.keys import DEFAULT_SCHEME
from formlake.operators.answers import answers_flatten
from formlake.operators.load import new_rows
from formlake.operators.responses import (RESPONSE_COLUMNS, choose_documents, prepared_documents,
                                          responses_table)
from formlake.session import new_work_dir
from formlake.sources.landed import scan_responses
from formlake.sources.store import Warehouse, stage


def read_page_stream(spark: SparkSession, landing_dir: str, file_pattern: str = "*.parquet",
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed response-page files of ``landing_dir`` as a stream (declared schema).

    ``landing_dir`` may be a path pattern; ``file_pattern`` applies to the names
    of the files found there.
    """
    reader = (spark.readStream.schema(schemas.RESPONSE_PAGES)
              .option("pathGlobFilter", file_pattern))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def run_batches(stream: DataFrame, process, checkpoint: str, available_now: bool) -> StreamingQuery:
    """Start handing micro-batches to ``process``, up to what has landed or for good."""
    writer = stream.writeStream.outputMode("update").foreachBatch(process).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_sync_stream(warehouse: Warehouse, stream: DataFrame, checkpoint: str,
                      scheme: str = DEFAULT_SCHEME, available_now: bool = True,
                      compact_after: int = 64) -> StreamingQuery:
    """Keep ``answers`` and ``responses`` current from a page stream.

    Each micro-batch keeps one document per response id (submitted first, then
    the earliest fetch), stages its rows once, and appends the unseen answers
    and then the unseen responses.  Failed pages are skipped by the scan.  Once
    a table has more than ``compact_after`` appended folders they are merged
    into one.
    """
    def process(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        chosen = choose_documents(prepared_documents(scan_responses(batch)),
                                  RESPONSE_COLUMNS + ["hidden", "answers"])
        folder = new_work_dir(spark, f"stream-batch-{epoch_id}")
        staged = {"answers": stage(answers_flatten(chosen, scheme), f"{folder}/answers"),
                  "responses": stage(responses_table(chosen), f"{folder}/responses")}
        for name in ("answers", "responses"):
            warehouse.commit(append={name: new_rows(warehouse.read(name), staged[name])})
            if len(warehouse.manifest().get(name, [])) > compact_after + 1:
                warehouse.compact(name)

    return run_batches(stream, process, checkpoint, available_now)


def stream_checkpoint(spark: SparkSession, name: str) -> str:
    """A fresh progress-checkpoint folder for a new streaming query."""
    return new_work_dir(spark, f"stream-{name}")
