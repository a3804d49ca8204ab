"""SimHash fingerprints and groups against comparing every pair, over small rows made up for the test."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from glowcart.llm import simhash_near_dedup as simhash
from glowcart.llm.components import connected_components


def least_linked(fingerprints: list[int], bits: int = 3) -> list[int]:
    """For each fingerprint, the least place that links lead to."""
    place = list(range(len(fingerprints)))
    for _ in fingerprints:
        before = place.copy()
        for i, x in enumerate(fingerprints):
            near = [place[j] for j, y in enumerate(fingerprints) if (x ^ y).bit_count() <= bits]
            place[i] = min(near)
        if place == before:
            return place
    return place


def scattered(seed: int, centres: int, spread: int) -> list[int]:
    rng = np.random.default_rng(seed)
    found = set()
    for _ in range(centres):
        centre = int.from_bytes(rng.bytes(8), "little")
        for _ in range(int(rng.integers(1, 12))):
            flips = rng.integers(0, 64, int(rng.integers(0, spread)))
            found.add(centre ^ int(np.bitwise_xor.reduce(np.uint64(1) << flips.astype(np.uint64)) if len(flips) else 0))
    return sorted(found)


@pytest.mark.parametrize("node_members", [1 << 13, 5])
def test_links_keep_together_what_any_pair_of_fingerprints_links(spark, monkeypatch, node_members):
    monkeypatch.setattr(simhash, "NODE_MEMBERS", node_members)   # with few members, nodes are parted again and again
    values = scattered(1, 25, 6)
    table = spark.createDataFrame([(np.uint64(v).astype(np.int64).item(),) for v in values], "fingerprint long")
    joined = {r.node: r.component for r in connected_components(simhash.close_links(table)).collect()}
    signed = [np.uint64(v).astype(np.int64).item() for v in values]
    mine, theirs = [joined.get(v, v) for v in signed], least_linked(values)
    assert len(set(zip(mine, theirs))) == len(set(mine)) == len(set(theirs))


def test_lower_nodes_lose_no_link():
    values = np.array(scattered(2, 60, 7), np.uint64)
    values = values[np.argsort(simhash.gray_rank(values))]
    got = simhash.linked_places(values, np.zeros(len(values), np.int64), 3)
    assert got.tolist() == least_linked([int(v) for v in values])


def test_documents_with_odd_texts(spark):
    base = [f"w{i}" for i in range(400)]
    texts = [None, "", "  ", "one two", "ONE two", "one two three", " ".join(base), " ".join(base), " ".join([*base[:-1], "other"]),
             "é漢 " * 3000, "quite another text of its own kind"]

    def fingerprint(text: str | None) -> int:
        words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
        shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    want = list(map(fingerprint, texts))
    docs = spark.createDataFrame([*enumerate(texts), (3, texts[3])], "doc_id long, text string").withColumns(
        {"fingerprint": F.lit("clash"), "id": F.lit(1), "node": F.lit(1)})
    rows = simhash.near_duplicates_by_simhash(docs).collect()
    got = {r.doc_id: r for r in rows}
    assert len(rows) == len(texts) + 1
    assert [got[i].fingerprint for i in range(len(texts))] == [f"{f:016x}" for f in want]
    assert [got[i].component_id for i in range(len(texts))] == least_linked(want)
    assert simhash.near_duplicates_by_simhash(docs.limit(0)).count() == 0
    unnamed = spark.createDataFrame([(None, "a b c"), (4, "a b c"), (None, "d")], "doc_id long, text string")
    assert sorted(str(r.component_id) for r in simhash.near_duplicates_by_simhash(unnamed).collect()) == ["4", "4", "None"]
