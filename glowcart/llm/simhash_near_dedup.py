"""Groups of near-duplicate documents by SimHash and a hierarchical index in Gray order.

A fingerprint has one bit for each bit place of the shingles' hashes: 1 if more than half of the hashes have a
1 there. Fingerprints that differ in a few bits mark near duplicates.

The index is a tree of masked bit patterns. Its upper nodes hold fingerprints that share a quarter of the bits:
with at most three differing bits, two fingerprints share at least one of four quarters, and so a node. A node
with too many members is parted again, by quarters of the bits that are still free, so no node grows without
bound. Spark deals these nodes to its tasks. Within a task the members lie in Gray order, which puts
fingerprints with much in common side by side, and consecutive ones are gathered under lower nodes that hold the
bits all of them share. A search adds up the differences on its way down and leaves out a whole node as soon as
there are too many.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from glowcart.functions.plan import broadcast_if_bounded
from glowcart.llm.components import connected_components
from glowcart.llm.text_batches import use_text_batches
from glowcart.session import cut_lineage

SHINGLE_SEED = 42
# Upper nodes of more members are parted again, while more than LEAST_FREE bits are free; a node with fewer holds
# at most 2^LEAST_FREE fingerprints.
NODE_MEMBERS, LEAST_FREE = 1 << 13, 15
# Lower nodes gather FAN fingerprints or nodes. ASKING fingerprints search the tree at once, which bounds memory.
FAN, ASKING = 8, 1 << 8


def simhash(text: bytes | None, size: int = 3) -> int:
    """The 64-bit fingerprint of a text's runs of ``size`` words, repeats included, A-Z counting as a-z.

    A text of fewer words is one run; a text without words has fingerprint 0.
    """
    words = (text or b"").lower().split()   # ASCII white space, as these are bytes
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    size = min(size, len(words))
    spans = zip(starts[:len(words) - size + 1].tolist(), ends[size - 1:].tolist())
    hashes = np.array([xxh64_intdigest(joined[a:b], SHINGLE_SEED) for a, b in spans], "<u8")
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[i:i + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def with_simhash(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 3) -> DataFrame:
    """(id, fingerprint) for each row, the fingerprint's bits as a signed long."""
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([simhash(t.as_py(), size) for t in batch.column(1)], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found)], names=["id", "fingerprint"])
    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).cast("binary").alias("text"))
    return rows.mapInArrow(mark, "id long, fingerprint long")


def gray_rank(fingerprints: np.ndarray) -> np.ndarray:
    """Place of each fingerprint in the order in which neighbours differ in one bit."""
    rank = fingerprints.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def _lower_nodes(fingerprints: np.ndarray, nodes: np.ndarray) -> list[tuple[np.ndarray, ...]]:
    """The tree from the fingerprints up: (pattern, shared bits, first upper node, last upper node) of each level."""
    level = (fingerprints, np.full(len(fingerprints), ~np.uint64(0)), nodes, nodes)
    levels = [level]
    while len(level[0]) > FAN:
        pattern, shared, first, last = level
        cuts = np.arange(0, len(pattern), FAN)
        differs = np.bitwise_or.reduceat(pattern ^ np.repeat(pattern[cuts], np.diff(cuts, append=len(pattern))), cuts)
        shared = np.bitwise_and.reduceat(shared, cuts) & ~differs
        level = (pattern[cuts] & shared, shared, first[cuts], last[np.append(cuts[1:], len(last)) - 1])
        levels.append(level)
    return levels


def _close_pairs(levels: list[tuple[np.ndarray, ...]], asking: np.ndarray, bits: int) -> np.ndarray:
    """Pairs (a, b) of places, ``a`` asking and below ``b``, of the same upper node and at most ``bits`` bits apart."""
    fingerprints, _, nodes, _ = levels[0]
    top = len(levels[-1][0])
    ask, at = np.repeat(asking, top), np.tile(np.arange(top), len(asking))
    apart, above = np.zeros(len(ask), np.int64), np.zeros(len(ask), np.uint64)
    for depth in range(len(levels) - 1, -1, -1):
        pattern, shared, first, last = levels[depth]
        # Bits that the nodes above share were compared there.
        apart = apart + np.bitwise_count((fingerprints[ask] ^ pattern[at]) & shared[at] & ~above)
        near = (apart <= bits) & (first[at] <= nodes[ask]) & (last[at] >= nodes[ask]) & ((at + 1) * FAN ** depth > ask + 1)
        ask, at, apart = ask[near], at[near], apart[near]
        if depth:
            above = np.repeat(shared[at], FAN)
            ask, apart, at = np.repeat(ask, FAN), np.repeat(apart, FAN), (at[:, None] * FAN + np.arange(FAN)).ravel()
            there = at < len(levels[depth - 1][0])
            ask, at, apart, above = ask[there], at[there], apart[there], above[there]
    return np.stack([ask, at], axis=1)


def _join_up(root: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """``root`` leads each place to the least one it is linked to; take in more pairs."""
    while len(pairs := pairs[root[pairs[:, 0]] != root[pairs[:, 1]]]):
        a, b = root[pairs[:, 0]], root[pairs[:, 1]]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root != root[root]).any():
            root = root[root]
    return root


def linked_places(fingerprints: np.ndarray, nodes: np.ndarray, bits: int) -> np.ndarray:
    """For each fingerprint the least place that links lead to. Links join fingerprints of the same of the
    ``nodes`` that differ in at most ``bits`` bits. Nodes rise, and the members of each are in Gray order."""
    levels, root = _lower_nodes(fingerprints, nodes), np.arange(len(nodes))
    for start in range(0, len(nodes), ASKING):
        root = _join_up(root, _close_pairs(levels, np.arange(start, min(start + ASKING, len(nodes))), bits))
    return root


def _node_links(members: DataFrame, bits: int) -> DataFrame:
    """Links (a, b) of fingerprints that keep together what is linked within an upper node: one a member at most."""
    def links(node: np.ndarray, fingerprint: np.ndarray) -> pa.RecordBatch:
        order = np.lexsort((gray_rank(fingerprint.view(np.uint64)), node))
        node, fingerprint = node[order], fingerprint[order]
        root = linked_places(fingerprint.view(np.uint64), node, bits)
        linked = np.flatnonzero(root != np.arange(len(node)))
        return pa.RecordBatch.from_arrays([pa.array(fingerprint[root[linked]]), pa.array(fingerprint[linked])], names=["a", "b"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size = [], 0
        for batch in batches:
            if not batch.num_rows:
                continue
            parts.append([column.to_numpy() for column in batch.columns])
            size += batch.num_rows
            if size >= NODE_MEMBERS:
                node, fingerprint = map(np.concatenate, zip(*parts))
                whole = int(np.searchsorted(node, node[-1]))   # the last node may go on in the next batch
                yield links(node[:whole], fingerprint[:whole])
                parts, size = [[node[whole:], fingerprint[whole:]]], size - whole
        if size:
            yield links(*map(np.concatenate, zip(*parts)))

    return members.repartition("node").sortWithinPartitions("node").select("node", "fingerprint").mapInArrow(search, "a long, b long")


def _parted(mask: int, parts: int) -> list[int]:
    """Masks that hold the bits of ``mask`` and one of ``parts`` equal parts of the others."""
    free = [b for b in range(64) if not mask >> b & 1]
    return [mask | sum(1 << b for b in part.tolist()) for part in np.array_split(free, parts)]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def close_links(fingerprints: DataFrame, bits: int = 3) -> DataFrame:
    """Links (a, b) that connect all distinct ``fingerprint`` values at most ``bits`` bits apart, directly or by way of others.

    Of ``bits`` + 1 parts of the free bits two such fingerprints share one, whatever bits they share already.
    """
    spark = fingerprints.sparkSession
    rows, masks, links = fingerprints.withColumn("mask", F.lit(0).cast("long")), [0], None
    while True:
        parted = [(mask, wider) for mask in masks for wider in _parted(mask, bits + 1)]
        masks = [wider for _, wider in parted]
        wider = spark.createDataFrame([(_signed(m), _signed(w)) for m, w in parted], "mask long, wider long")
        # Masks are few: (bits + 1) to the power of the partings so far.
        rows = rows.join(F.broadcast(wider), "mask").select("fingerprint", F.col("wider").alias("mask"))
        rows = rows.withColumn("node", F.xxhash64("mask", F.col("fingerprint").bitwiseAND(F.col("mask"))))
        last = min(64 - m.bit_count() for m in masks) <= LEAST_FREE
        large = None if last else cut_lineage(rows.groupBy("node").count().where(F.col("count") > NODE_MEMBERS).select("node"))
        n_large = 0 if last else large.count()
        large = large and broadcast_if_bounded(large, n_large)
        found = _node_links(rows.join(large, "node", "left_anti") if n_large else rows, bits)
        links = found if links is None else links.union(found)
        if not n_large:
            return links
        rows = cut_lineage(rows.join(large, "node", "left_semi").select("fingerprint", "mask"))


def near_duplicates_by_simhash(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 3, bits: int = 3) -> DataFrame:
    """(key, fingerprint, component_id) for each row, the fingerprint as 16 hexadecimal digits.

    Documents are linked if the fingerprints of their runs of ``size`` words differ in at most ``bits`` bits.
    ``component_id`` is the least key that links lead to, its own included. Null, empty and blank texts have the
    fingerprint 0 and are linked like others. Repeated rows each get the same result. A row with a null key
    gets the least key among its links too, or null. Keys are whole numbers; other columns are ignored.
    """
    marked = cut_lineage(with_simhash(docs, key, text, size))
    distinct = cut_lineage(marked.groupBy("fingerprint").agg(F.min("id").alias("least")))
    joined = connected_components(close_links(distinct.select("fingerprint"), bits)).withColumnRenamed("node", "fingerprint")
    joined = joined.join(distinct, "fingerprint")
    named = joined.groupBy("component").agg(F.min("least").alias("component_id"))
    named = joined.join(named, "component").select("fingerprint", "component_id")
    # Written out, so that a fingerprint with very many documents can be split over tasks in the join.
    named = cut_lineage(distinct.join(named, "fingerprint", "left").select("fingerprint", F.coalesce("component_id", "least").alias("component_id")))
    return marked.join(named, "fingerprint").select(
        F.col("id").alias(key), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_simhash_groups(spark: SparkSession, tables: str) -> DataFrame:
    """SimHash fingerprints of all documents and the groups that near-equal fingerprints make."""
    return near_duplicates_by_simhash(use_text_batches(spark).read.parquet(f"{tables}/documents.parquet"))
