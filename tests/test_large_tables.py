"""Work that must stay small on large tables: vector sums, full-catalogue scoring and per-key stream state."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from glowcart.operators import  similarity


def test_only_the_best_neighbours_leave_a_group_of_items(spark):
    items = 3000   # of one member, so they make 9 million pairs
    interactions = spark.range(items).select(F.lit(1).cast("long").alias("user_id"), F.col("id").alias("item_id"), F.lit(2).cast("long").alias("weight"))
    assert similarity.item_cosine(interactions, 10).count() <= items * 10 * similarity.LEAST_BLOCKS
    lists = similarity.similar_items(interactions).groupBy("item_id").agg(F.sum("neighbour_id").alias("neighbours"), F.count("*").alias("n"))
    # All are equally similar, so the lowest ids win: 0 to 9, or 10 in place of the item itself.
    expected = F.when(F.col("item_id") < 10, 55 - F.col("item_id")).otherwise(45)
    assert lists.count() == items and lists.where((F.col("n") != 10) | (F.col("neighbours") != expected)).isEmpty()


def test_neighbours_are_complete_when_a_group_is_multiplied_in_steps(monkeypatch):
    monkeypatch.setattr(similarity, "STEP_PAIRS", 50)
    weights = np.random.default_rng(5).integers(0, 4, (30, 40)) * (np.random.default_rng(6).random((30, 40)) < 0.3)
    user, item = np.nonzero(weights)
    lengths, block = np.sqrt((weights ** 2.0).sum(0)), item % 2
    rows = pd.DataFrame({"user_id": user, "item_id": item, "w": weights[user, item].astype(float), "length": lengths[item], "_block": block})
    groups = [rows[rows["_block"].isin([i, j])].assign(_i=i, _j=j) for i, j in ((0, 0), (0, 1), (1, 1))]
    with np.errstate(invalid="ignore"):
        cosine = np.nan_to_num(weights.T @ weights / np.outer(lengths, lengths))
    np.fill_diagonal(cosine, 0)
    for k in (None, 3):
        found = pd.concat([similarity._block_pairs(k)(g) for g in groups])
        assert np.allclose(found["similarity"], cosine[found["item_id"].astype(int), found["neighbour_id"].astype(int)])
        if k is None:
            assert len(found) == np.count_nonzero(cosine) and not found.duplicated(["item_id", "neighbour_id"]).any()
        for i in range(40):
            best = np.sort(found["similarity"][found["item_id"] == i])[::-1][:3]
            assert np.allclose(best, np.sort(cosine[i][cosine[i] > 0])[::-1][:3])
