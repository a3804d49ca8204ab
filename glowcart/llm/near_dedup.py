"""Groups of near-duplicate documents by circulant MinHash and exact Jaccard verification.

A document is the set of its word shingles. One permutation places each shingle on a ring; a second one
orders the places. Signature coordinate k is the least order among the shingles' places after the
second permutation is shifted by k, so two permutations give all coordinates, and a shingle's orders
under all shifts lie side by side in memory. Bands of coordinates propose candidates, and a link counts
only if the full sets agree.

Documents with equal sets are linked as such, and one of them stands for all. In each bucket of equal
bands every document is first compared with one centre, which joins most of a large group at a linear
cost. Then those pairs of a bucket are compared that are not connected yet. Large buckets do so in blocks,
by counts of each set's shingles in fixed bins: they bound how much two sets can share, so that only
pairs that may reach the similarity leave the block to have their full sets compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from glowcart.functions.plan import broadcast_if_bounded
from glowcart.llm.components import connected_components
from glowcart.llm.text_batches import use_text_batches
from glowcart.session import cut_lineage

# A pair at a similarity of 0.8 shares one of 32 bands of 6 coordinates with probability 0.99994.
BANDS, BAND_ROWS = 32, 6
RING_BITS = 20
# Buckets of more than SMALL_BUCKET documents are compared in blocks of about BLOCK, by counts in BINS bins.
SMALL_BUCKET, BLOCK, BINS = 64, 512, 256
# Odd constants: one weight for each word of a shingle, by powers; and a final mix.
WORD_WEIGHT, MIX = 0x9E3779B97F4A7C15, np.uint64(0xD6E8FEB86659FD93)


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct runs of ``size`` words; a shorter text is one run.

    Words are parted by ASCII white space, and A-Z count as a-z.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    n = max(1, len(words) - size + 1)
    total = np.full(n, min(size, len(words)), np.uint64)
    for i in range(min(size, len(words))):
        total = total * np.uint64(WORD_WEIGHT) + hashes[i:i + n]
        total ^= total >> np.uint64(29)
    return np.unique(total)


@lru_cache(maxsize=1)
def _orders() -> np.ndarray:
    """The second permutation, repeated at its end so that every shift is a plain slice."""
    order = np.random.default_rng(20).permutation(1 << RING_BITS).astype(np.uint32)
    return np.lib.stride_tricks.sliding_window_view(np.concatenate([order, order[:BANDS * BAND_ROWS]]), BANDS * BAND_ROWS)


def band_hashes(shingles: np.ndarray) -> np.ndarray:
    """A hash for each band of the signature of a set that isn't empty."""
    places = ((shingles * MIX) >> np.uint64(64 - RING_BITS)).astype(np.int64)
    signature = np.min([_orders()[places[i:i + 2048]].min(axis=0) for i in range(0, len(places), 2048)], axis=0)
    bands = np.arange(1, BANDS + 1, dtype=np.uint64)
    for column in signature.reshape(BANDS, BAND_ROWS).astype(np.uint64).T:
        bands = (bands ^ column) * np.uint64(WORD_WEIGHT)
        bands ^= bands >> np.uint64(31)
    return bands.view(np.int64)


def _sketches(docs: DataFrame, size: int) -> DataFrame:
    """(id, n, same, bands): set size, a digest of the set, band hashes; the last two null if it is empty."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(t.as_py(), size) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(map(len, sets), pa.int64()),
                pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
                pa.array([band_hashes(s) if len(s) else None for s in sets], pa.list_(pa.int64()))],
                names=["id", "n", "same", "bands"])
    return docs.mapInArrow(sketch, "id long, n long, same binary, bands array<long>")


def _bin_counts(docs: DataFrame, size: int) -> DataFrame:
    """(id, counts): how many of a document's shingles fall into each bin, as 32-bit numbers."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bins = [(shingle_set(t.as_py(), size) % np.uint64(BINS)).astype(np.int64) for t in batch.column(1)]
            counts = [np.bincount(b, minlength=BINS).astype(np.uint32).tobytes() for b in bins]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.binary())], names=["id", "counts"])
    return docs.mapInArrow(count, "id long, counts binary").dropDuplicates(["id"])


def _block_pairs(parts: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Pairs (a, b) of different parts in a bucket that may be similar enough, without a row for each pair.

    Only documents outside a bucket's largest part ask; they meet all of the bucket. Both sides are dealt
    into blocks, so a task holds at most about two blocks of fixed-size counts, however large the bucket.
    """
    def compare(cell: pd.DataFrame) -> pd.DataFrame:
        counts = np.frombuffer(b"".join(cell["counts"]), np.uint32).reshape(-1, BINS)
        ids, n, part, asks = (cell[c].to_numpy() for c in ("id", "n", "part", "asks"))
        there, found = np.flatnonzero(~asks), []
        members = counts[there]
        for i in np.flatnonzero(asks):
            shared = np.minimum(members, counts[i]).sum(axis=1, dtype=np.int64)
            near = there[(100 * shared >= percent * (n[there] + n[i] - shared)) & (part[there] != part[i])]
            found.append(np.stack([np.minimum(ids[near], ids[i]), np.maximum(ids[near], ids[i])], axis=1))
        return pd.DataFrame(np.concatenate(found) if found else np.zeros((0, 2), np.int64), columns=["a", "b"])

    bucket = ["band", "value"]
    largest = (parts.groupBy(*bucket, "part").agg(F.count("*").alias("c")).groupBy(*bucket)
               .agg(F.max(F.struct("c", "part")).alias("largest"), F.sum("c").alias("c")))
    largest = cut_lineage(largest.select(
        *bucket, F.col("largest.part").alias("main"), F.ceil(F.col("c") / BLOCK).cast("int").alias("blocks"),
        F.ceil((F.col("c") - F.col("largest.c")) / BLOCK).cast("int").alias("ask_blocks")))
    rows = parts.join(broadcast_if_bounded(largest, largest.count()), bucket)
    dealt = lambda blocks: F.pmod(F.xxhash64("id"), F.col(blocks)).cast("int")
    each = lambda blocks: F.explode(F.sequence(F.lit(0), F.col(blocks) - 1))
    columns = [*bucket, "id", "n", "part"]
    members = rows.select(*columns, F.lit(False).alias("asks"), dealt("blocks").alias("block"), each("ask_blocks").alias("ask_block"))
    asking = rows.where("part != main").select(
        *columns, F.lit(True).alias("asks"), each("blocks").alias("block"), dealt("ask_blocks").alias("ask_block"))
    ids = cut_lineage(parts.select("id").distinct())
    counts = _bin_counts(docs.join(broadcast_if_bounded(ids, ids.count()), "id", "left_semi"), size)
    return (members.union(asking).join(counts, "id").groupBy(*bucket, "block", "ask_block")
            .applyInPandas(compare, "a long, b long").distinct())


def _confirmed(pairs: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Those of the pairs (a, b) whose full sets have a Jaccard similarity of ``percent`` or more."""
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingle_set(t.as_py(), size).view(np.int64) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int64()))], names=["id", "members"])
    pairs = cut_lineage(pairs)
    ids = pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct()
    wanted = docs.join(broadcast_if_bounded(ids, 2 * pairs.count()), "id", "left_semi")
    full = cut_lineage(wanted.mapInArrow(sets, "id long, members array<long>").dropDuplicates(["id"]))
    both = (pairs.join(full.select(F.col("id").alias("a"), F.col("members").alias("x")), "a")
            .join(full.select(F.col("id").alias("b"), F.col("members").alias("y")), "b"))
    shared = F.size(F.array_intersect("x", "y"))
    return both.where(100 * shared >= percent * (F.size("x") + F.size("y") - shared)).select("a", "b")


def _alike(pairs: DataFrame, percent: int) -> DataFrame:
    """Pairs whose set sizes allow the similarity; each once."""
    least, most = F.least("n_a", "n_b"), F.greatest("n_a", "n_b")
    return pairs.where((F.col("a") != F.col("b")) & (100 * least >= percent * most)).select("a", "b").distinct()


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """(key, n_shingles, component_id, kept) for each document.

    Documents are linked if the sets of their ``size``-word shingles have a Jaccard similarity of at
    least ``percent`` / 100. ``component_id`` is the least key that links lead to, and ``kept`` marks the
    document that has it. Null, empty and blank texts have no shingles and no links. Rows that repeat
    a key are one document if their texts agree, and each get its result. A null key has no links
    and is kept. Keys are whole numbers; other columns are ignored.
    """
    docs = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    sketches = cut_lineage(_sketches(docs, size))
    usable = sketches.where(F.col("same").isNotNull() & F.col("id").isNotNull())
    # One document stands for all with the same set; groups of one need no entry.
    stands = usable.groupBy("same").agg(F.min("id").alias("stand"), F.count("*").alias("copies")).where("copies > 1")
    member_of = cut_lineage(usable.join(stands, "same", "left").select("id", "n", F.coalesce("stand", "id").alias("stand")))
    copies = member_of.where("id != stand").select(F.col("id").alias("a"), F.col("stand").alias("b"))

    rows = (usable.join(copies.select(F.col("a").alias("id")), "id", "left_anti")
            .select("id", "n", F.posexplode("bands").alias("band", "value")))
    shared = rows.groupBy("band", "value").agg(F.min(F.struct("id", "n")).alias("centre"), F.count("*").alias("c")).where("c > 1")
    buckets = cut_lineage(rows.join(shared.drop("c"), ["band", "value"]))
    stars = buckets.select(F.col("centre.id").alias("a"), F.col("centre.n").alias("n_a"), F.col("id").alias("b"), F.col("n").alias("n_b"))
    links = cut_lineage(_confirmed(_alike(stars, percent), docs, size, percent))
    joined = connected_components(links).withColumnsRenamed({"node": "id", "component": "part"})

    parts = buckets.join(joined, "id", "left").withColumn("part", F.coalesce("part", "id"))
    mixed = (parts.groupBy("band", "value").agg(F.min("part").alias("p"), F.max("part").alias("q"), F.count("*").alias("c"))
             .where("p != q").select("band", "value", "c"))
    parts = cut_lineage(parts.select("band", "value", "id", "n", "part").join(mixed, ["band", "value"]))
    small = parts.where(F.col("c") <= SMALL_BUCKET).drop("c")
    others = small.withColumnsRenamed({"id": "b", "n": "n_b", "part": "part_b"})
    rest = _alike(small.withColumnsRenamed({"id": "a", "n": "n_a"}).join(others, ["band", "value"])
                  .where("a < b and part != part_b"), percent)
    large = _block_pairs(parts.where(F.col("c") > SMALL_BUCKET).drop("c"), docs, size, percent)
    more = _confirmed(rest.union(large).distinct(), docs, size, percent)
    whole = connected_components(links.union(more).union(copies)).withColumnsRenamed({"node": "id"})
    component = F.coalesce("component", "id")
    return (sketches.select("id", "n").join(whole, "id", "left")
            .select(F.col("id").alias(key), F.col("n").alias("n_shingles"), component.alias("component_id"),
                    F.coalesce(F.col("id") == component, F.lit(True)).alias("kept")))


def document_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate groups of all documents by four-word shingles, and which document of each to keep."""
    return near_duplicates(use_text_batches(spark).read.parquet(f"{tables}/documents.parquet"), size=4)
