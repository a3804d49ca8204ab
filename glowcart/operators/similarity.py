"""Item-to-item similarity for item pages: cosine of the items' weight vectors over members.

An item is the vector of the interaction weights members gave it; two items are similar when the
same members weigh both. The items are dealt to blocks by their hash, and one group of rows holds
all that members gave to the items of two blocks. The sums of that group's item pairs are then
complete, so only the best neighbours of each item leave it, and the pairs themselves are never
shuffled. There are more blocks for more interactions, so a group stays at about ``BLOCK_ROWS`` rows
for each of its blocks, also when one member holds a third of all interactions.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glowcart import sql_common
from glowcart.functions.columns import top_per_group
from glowcart.session import cut_lineage

BLOCK_ROWS = 1_000_000
LEAST_BLOCKS = 8

# Item pairs that are multiplied at once.
STEP_PAIRS = 4_000_000


def _best(item: np.ndarray, similarity: np.ndarray, k: int | None) -> np.ndarray:
    """Places of each item's ``k`` best neighbours by similarity (9 decimals), then neighbour.

    An item's neighbours must come in ascending order. Where the last decimal could be rounded either way, a neighbour is kept in addition.
    """
    if k is None or not len(item):
        return np.arange(len(item))
    least, most = (np.floor(similarity * 1e9 + half).astype(np.int64) for half in (0.499, 0.501))
    order = np.argsort(item * (1 << 32) - least, kind="stable")
    item, least, most = item[order], least[order], most[order]
    first = np.searchsorted(item, item)
    last = np.minimum(first + k, np.searchsorted(item, item, "right")) - 1
    return order[(np.arange(len(item)) <= last) | ((most > least) & (most >= least[last]))]


def _block_pairs(k: int | None) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """A function from the rows of two blocks to the neighbours that their items have in the other block."""
    def pairs(rows: pd.DataFrame) -> pd.DataFrame:
        same = rows["_i"].iat[0] == rows["_j"].iat[0]
        left = rows[rows["_block"] == rows["_i"]].sort_values("item_id")
        right = rows[rows["_block"] == rows["_j"]].sort_values("user_id")
        (a_ids, a_at, a), (b_ids, b_at, b) = (np.unique(side["item_id"], return_index=True, return_inverse=True) for side in (left, right))
        a_length, b_length = left["length"].to_numpy()[a_at], right["length"].to_numpy()[b_at]
        wa, wb = left["w"].to_numpy(), right["w"].to_numpy()
        start, stop = (np.searchsorted(right["user_id"], left["user_id"], side) for side in ("left", "right"))
        met = stop - start   # each left row meets the right rows of its member

        # Steps end between items, so each item's sums are complete within one.
        step = np.cumsum(np.bincount(a, met)) // STEP_PAIRS
        cuts = np.searchsorted(a, np.flatnonzero(np.diff(step)) + 1)
        out = []
        for lo, hi in zip([0, *cuts], [*cuts, len(a)]):
            n = met[lo:hi]
            if not n.sum():
                continue
            at = np.repeat(start[lo:hi] - np.cumsum(n) + n, n) + np.arange(n.sum())
            cell = np.repeat(a[lo:hi] - a[lo], n) * len(b_ids) + b[at]
            products = np.repeat(wa[lo:hi], n) * wb[at]
            cells = (a[hi - 1] - a[lo] + 1) * len(b_ids)
            if cells <= 8 * len(cell):
                hit = np.zeros(cells, bool)
                hit[cell] = True
                found = np.flatnonzero(hit)
                dot = np.bincount(cell, products, cells)[found]
            else:
                found, place = np.unique(cell, return_inverse=True)
                dot = np.bincount(place, products)
            x, y = found // len(b_ids) + a[lo], found % len(b_ids)
            if same:
                x, y, dot = x[x != y], y[x != y], dot[x != y]
            similarity = dot / (a_length[x] * b_length[y])
            top = _best(x, similarity, k)
            out.append((a_ids[x[top]], b_ids[y[top]], similarity[top]))
            if not same:
                top = _best(y, similarity, k)
                out.append((b_ids[y[top]], a_ids[x[top]], similarity[top]))
        columns = [np.concatenate(c) for c in zip(*out)] if out else [[], [], []]
        return pd.DataFrame(dict(zip(("item_id", "neighbour_id", "similarity"), columns)))
    return pairs


def item_cosine(interactions: DataFrame, k: int | None = None, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """(item_id, neighbour_id, similarity) for every ordered pair of items with a common member.

    With ``k``, pairs that can't be among an item's ``k`` most similar ones may be left out.
    """
    interactions = cut_lineage(interactions.select("user_id", "item_id", F.col("weight").cast("double").alias("w")))
    blocks = max(LEAST_BLOCKS, -(-interactions.count() // block_rows))
    lengths = interactions.groupBy("item_id").agg(F.sqrt(F.sum(F.col("w") ** 2)).alias("length"))
    rows = interactions.join(lengths, "item_id").withColumn("_block", F.pmod(F.xxhash64("item_id"), F.lit(blocks)).cast("int"))
    # A member's rows of a block go wherever the member has rows of the other block too.
    of_member = rows.groupBy("user_id").agg(F.collect_set("_block").alias("_blocks"))
    met = (rows.join(of_member, "user_id").withColumn("_other", F.explode("_blocks")).drop("_blocks")
           .select("user_id", "item_id", "w", "length", "_block", F.least("_block", "_other").alias("_i"), F.greatest("_block", "_other").alias("_j")))
    return met.groupBy("_i", "_j").applyInPandas(_block_pairs(k), "item_id bigint, neighbour_id bigint, similarity double")


def similar_items(interactions: DataFrame, k: int = 10, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Each item's ``k`` most similar items, ranked by similarity (9 decimals) then neighbour id."""
    sims = item_cosine(interactions, k, block_rows).withColumn("similarity", F.round("similarity", 9))
    ranked = top_per_group(sims, ["item_id"], [F.col("similarity").desc(), F.col("neighbour_id").asc()], k)
    return ranked.select("item_id", "neighbour_id", "similarity", F.col("rank").cast("int"))


SIMILAR_ITEMS_SQL = f"""
WITH x AS ({sql_common.INTERACTIONS}),
n AS (SELECT item_id, sqrt(sum(weight::DOUBLE * weight)) AS n FROM x GROUP BY 1),
d AS (SELECT l.item_id AS a, r.item_id AS b, sum(l.weight::DOUBLE * r.weight) AS dot
      FROM x l JOIN x r ON l.user_id = r.user_id AND l.item_id <> r.item_id GROUP BY 1, 2),
s AS (SELECT a AS item_id, b AS neighbour_id, round(dot / (na.n * nb.n), 9) AS similarity
      FROM d JOIN n na ON na.item_id = a JOIN n nb ON nb.item_id = b)
SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY similarity DESC, neighbour_id)::INT AS rank
               FROM s) WHERE rank <= 10
"""
