"""Export of warehouse rows to a SQL database over JDBC.

The batch is first written to a staging table in ``batch_size``-row JDBC
batches (3,000 by default), then the target's ids are read back and only the
unseen rows are appended to the target: the insert-only rule of the
warehouse, applied by Spark rather than by a statement on the database.
Both writes are ordinary Spark JDBC writes, spread over the batch's
partitions (``num_partitions`` caps the concurrent connections).
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from formlake.operators.conform import conform_schema
from formlake.operators.load import new_rows

DEFAULT_BATCH_SIZE = 3000


def export_jdbc(batch: DataFrame, url: str, table: str, staging_table: str,
                properties: dict[str, str] | None = None, warehouse_table: str | None = None,
                batch_size: int = DEFAULT_BATCH_SIZE, num_partitions: int = 8) -> dict[str, int]:
    """Stage ``batch`` in ``staging_table`` and insert its unseen ids into ``table``.

    ``warehouse_table`` names the warehouse schema to conform to (for example
    ``"answers"``).  Returns the staged and inserted row counts.
    """
    props = dict(properties or {})
    if warehouse_table is not None:
        batch = conform_schema(batch, warehouse_table)
    options = {"batchsize": str(batch_size), "numPartitions": str(num_partitions)}
    (batch.write.format("jdbc").options(url=url, dbtable=staging_table, **options, **props)
     .mode("overwrite").save())
    spark = batch.sparkSession
    staged = spark.read.format("jdbc").options(url=url, dbtable=staging_table, **props).load()
    target_ids = (spark.read.format("jdbc")
                  .options(url=url, query=f"SELECT id FROM {table}", **props).load())
    fresh = new_rows(target_ids, staged)
    inserted = fresh.count()
    (fresh.write.format("jdbc").options(url=url, dbtable=table, **options, **props)
     .mode("append").save())
    return {"staged": staged.count(), "inserted": inserted}
