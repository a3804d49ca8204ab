"""The latest value before each row, found slice by slice so that no key's rows are sorted in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from glowcart.functions.columns import bucket_start


def carry_latest(rows: DataFrame, key: str, order: Sequence[str], value: Column, name: str,
                 slice_seconds: int = 3600) -> DataFrame:
    """Add column ``name``: the latest non-null ``value`` of the same ``key`` up to and including each row.

    ``order`` starts with a timestamp, and no column in it may be null. Each key is cut into slices of
    ``slice_seconds``. Values are carried within a slice by a window; what a slice inherits comes from
    one summary row per earlier slice. A key with a third of all rows is thus spread over many tasks. ``rows`` is
    read twice, so pass a written table if it is costly to compute. Rows with a null key get no earlier slices' values.
    """
    sliced = rows.withColumns({"_slice": bucket_start(order[0], slice_seconds), "_value": value})
    position = F.when(F.col("_value").isNotNull(), F.struct(*order))
    earlier = Window.partitionBy(key).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    inherited = (sliced.groupBy(key, "_slice").agg(F.max_by("_value", position).alias("_last"))
                 .select(key, "_slice", F.last("_last", ignorenulls=True).over(earlier).alias("_inherited"))
                 .where(F.col("_inherited").isNotNull()))
    within = Window.partitionBy(key, "_slice").orderBy(*order)
    return (sliced.withColumn("_own", F.last("_value", ignorenulls=True).over(within))
            .join(inherited, [key, "_slice"], "left")
            .withColumn(name, F.coalesce("_own", "_inherited"))
            .drop("_slice", "_value", "_own", "_inherited"))
