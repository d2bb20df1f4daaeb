"""Helpers that several corpus operators use."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formlake.session import new_work_dir

# A side is copied to every executor only after it has proved to be this small.
BROADCAST_BYTES = 64 << 20


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    Later steps then start from files that every executor reaches, so a lost
    executor costs only its own tasks.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame, bytes_per_row: int) -> DataFrame:
    """Mark a staged side for broadcast if all its rows fit ``BROADCAST_BYTES``."""
    return F.broadcast(df) if df.count() * bytes_per_row <= BROADCAST_BYTES else df


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row."""
    return F.transform(F.array(value), body)[0]
