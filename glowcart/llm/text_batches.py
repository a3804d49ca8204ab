"""How many texts a Python worker gets at a time."""

from __future__ import annotations

from pyspark.sql import SparkSession

ROWS = 1_000
SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def use_text_batches(spark: SparkSession) -> SparkSession:
    """Hand Python workers at most 1,000 rows at a time in this session.

    Spark's default of 10,000 suits short rows. With documents of some kilobytes, and results of their
    size, it takes hundreds of megabytes in each worker.
    """
    if not 0 < int(spark.conf.get(SETTING)) <= ROWS:
        spark.conf.set(SETTING, str(ROWS))
    return spark
