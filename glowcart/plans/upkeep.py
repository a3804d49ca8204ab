"""Jobs that keep stored data in order: fewer files in the lake, and the removal of closed accounts."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

from glowcart.operators.members import closed_accounts
from glowcart.session import cut_lineage
from glowcart.sinks import cache, interaction_store, lake as lake_files


def compact_lake(spark: SparkSession, lake: str, target_bytes: int = lake_files.TARGET_BYTES) -> DataFrame:
    """Merge the small files of each lake day into files of about ``target_bytes``; returns the lake's rows."""
    lake_files.compact_days(spark, lake, target_bytes)
    return lake_files.read_lake(spark, lake)


def erase_closed_accounts(spark: SparkSession, changes: DataFrame, lake: str, store: str | None = None,
                          cache_root: str | None = None, remover: Callable[[Iterable[str]], None] | None = None) -> DataFrame:
    """Remove members who closed their account from the lake, the interaction table and the published lists.

    ``changes`` are all member change records. Each of the three stores gets a new version without these members,
    and has none of their rows left to find if the job is run again, so a stopped job can simply be repeated. Files
    of earlier versions hold the rows until the storage's owner removes them
    (:func:`glowcart.sinks.lake.replaced_files`). Returns the lake's rows.
    """
    closed = cut_lineage(closed_accounts(changes))
    lake_files.erase_rows(spark, lake, closed)
    if store:
        interaction_store.erase_members(spark, store, closed)
    if cache_root:
        cache.erase_members(spark, cache_root, closed, remover)
    return lake_files.read_lake(spark, lake)
