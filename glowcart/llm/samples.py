"""Drawing a bounded sample of labelled rows from a table of any size."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def drawn(key: Column, rows: Column | int, wanted: int) -> Column:
    """Whether a row is among about ``wanted`` of ``rows`` rows, drawn evenly by a hash of ``key``.

    The hash is compared at its full width, so that small shares of very large tables still draw rows.
    """
    return F.xxhash64(key) / F.lit(2.0 ** 64) + 0.5 < F.lit(float(wanted)) / rows
