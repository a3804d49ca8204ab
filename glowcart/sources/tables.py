"""Readers of the shop's Parquet tables.

A table named ``name`` lives at ``<folder>/<name>.parquet`` (a file or a folder of part files).
Readers only describe the scan; Catalyst prunes the columns and pushes filters into it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glowcart.schemas import TABLES


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one of the shop's tables with its declared schema."""
    reader = spark.read
    if name in TABLES:
        reader = reader.schema(TABLES[name])
    return reader.parquet(table_path(folder, name))


def scan_days(spark: SparkSession, lake_path: str, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """Lake rows with ``start <= day < end``.

    On a lake written partitioned by ``day`` the filter prunes whole partitions, so days outside
    the range are never listed or read; on a single file it becomes a pushed row-group filter.
    """
    lake = spark.read.parquet(lake_path)
    return lake.where((F.col("day") >= F.lit(start).cast("date")) & (F.col("day") < F.lit(end).cast("date")))
