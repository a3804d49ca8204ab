"""Byte-level BPE encoding and decoding with merges found through segment trees.

A text is cut into pieces by the vocabulary's split pattern, and each piece is merged on its own. Over
a piece's byte positions lies a segment tree; a leaf holds the rank of the pair that starts there, and
every node the least rank below it, the leftmost first. The root names the next merge. A merge changes
the leaves of the merged part and its live neighbours only, so it costs a logarithmic number of node
updates. Pieces of similar length are merged together, one merge each per step, in numpy arrays.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from glowcart.llm.text_batches import use_text_batches

# Splits a text into the pieces that the rank files were made for.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Pieces whose ids a worker remembers, and tree leaves it fills at once: both bound its memory.
MAX_REMEMBERED = 150_000
MAX_LEAVES = 1 << 18
NONE = np.iinfo(np.int64).max


class ByteBpe:
    """Encoder and decoder for a file of base64 tokens with their ranks, which are also their ids."""

    def __init__(self, path: str, pattern: str = SPLIT_PATTERN):
        with open(path, "rb") as f:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.pieces = regex.compile(pattern)
        self.known: dict[str, tuple[int, ...]] = {}
        self.byte_ids = np.array([self.ranks[bytes([b])] for b in range(256)])
        pairs = sorted((self._key(self.ranks[t[:n]], self.ranks[t[n:]]), rank) for t, rank in self.ranks.items()
                       for n in range(1, len(t)) if t[:n] in self.ranks and t[n:] in self.ranks)
        self.pair_keys, self.pair_ranks = np.array(pairs + [(NONE, NONE)]).T.copy()

    @staticmethod
    def _key(left, right):
        return left * (1 << 31) + right

    def _leaf(self, left: np.ndarray, right: np.ndarray, at: np.ndarray, width: int) -> np.ndarray:
        """Leaf values of the pairs (left, right) that start at ``at``; an id of -1 is no part."""
        keys = self._key(left, right)
        found = np.searchsorted(self.pair_keys, keys)
        known = (self.pair_keys[found] == keys) & (left >= 0) & (right >= 0)
        return np.where(known, self.pair_ranks[found] * width + at, NONE)

    def _merge(self, pieces: list[bytes], width: int) -> list[tuple[int, ...]]:
        """Ids of pieces of at most ``width`` bytes, a power of two."""
        n, lengths = len(pieces), np.fromiter(map(len, pieces), np.int64, len(pieces))
        # Parts lie at columns 1 to width; columns 0 and width + 1 stand for no part.
        row = width + 2
        ids = np.full((n, row), -1)
        raw = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), np.uint8).reshape(n, width)
        inside = np.arange(width) < lengths[:, None]
        ids[:, 1:-1] = np.where(inside, self.byte_ids[raw], -1)
        after = np.tile(np.arange(1, row + 1), n)
        before = np.tile(np.arange(-1, row - 1), n)
        tree = np.full((n, 2 * width), NONE)
        tree[:, width:] = self._leaf(ids[:, 1:-1], ids[:, 2:], np.arange(width), width)
        half = width
        while half > 1:
            tree[:, half // 2:half] = np.minimum(tree[:, half:2 * half:2], tree[:, half + 1:2 * half:2])
            half //= 2
        ids, tree, rows = ids.ravel(), tree.ravel(), np.arange(n)
        while True:
            top = tree[rows * 2 * width + 1]
            rows, top = rows[top < NONE], top[top < NONE]
            if not len(rows):
                break
            at = rows * row
            here = top % width + 1
            gone = after[at + here]
            right, left = after[at + gone], before[at + here]
            ids[at + here], ids[at + gone] = top // width, -1
            after[at + here], before[at + right] = right, here
            # Three leaves change: the merged part's, its left neighbour's, and that of the part now gone.
            spots = np.stack([here, np.maximum(left, 1), gone])
            mine = ids[at + here]
            with_left = np.where(left > 0, self._leaf(ids[at + left], mine, left - 1, width), 0)
            values = np.stack([self._leaf(mine, ids[at + right], here - 1, width), with_left, np.full(len(rows), NONE)])
            values[1] = np.where(left > 0, values[1], values[0])  # without a left neighbour its spot is ``here``
            node, base = spots - 1 + width, rows * 2 * width
            tree[base + node] = values
            while width > 1 and node[0, 0] > 1:
                node = node >> 1
                tree[base + node] = np.minimum(tree[base + 2 * node], tree[base + 2 * node + 1])
        ids = ids.reshape(n, row)
        live = ids >= 0
        ends = live.sum(axis=1).cumsum().tolist()
        flat = ids[live].tolist()
        return [tuple(flat[a:b]) for a, b in zip([0, *ends], ends)]

    def encode_pieces(self, pieces: Iterable[str]) -> dict[str, tuple[int, ...]]:
        """Ids by piece. A piece that is a token itself is that token."""
        done, by_width = {}, {}
        for piece in pieces:
            raw = piece.encode("utf-8", "replace")
            if raw in self.ranks:
                done[piece] = (self.ranks[raw],)
            else:
                by_width.setdefault(1 << (len(raw) - 1).bit_length(), []).append((piece, raw))
        for width, members in by_width.items():
            block = max(1, MAX_LEAVES // width)
            for i in range(0, len(members), block):
                names, raws = zip(*members[i:i + block])
                done.update(zip(names, self._merge(raws, width)))
        return done

    def encode_batch(self, texts: list[str]) -> list[np.ndarray]:
        cut = [self.pieces.findall(t) for t in texts]
        if len(self.known) > MAX_REMEMBERED:
            self.known = {}
        self.known |= self.encode_pieces(set(chain.from_iterable(cut)).difference(self.known))
        ids = self.known.__getitem__
        return [np.fromiter(chain.from_iterable(map(ids, pieces)), np.int32) for pieces in cut]

    def decode(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


@lru_cache(maxsize=2)
def _codec(ranks: str, pattern: str) -> ByteBpe:
    return ByteBpe(ranks, pattern)


def _slices(texts: pd.Series, chars: int = 1 << 21) -> Iterable[list[str]]:
    """Consecutive texts of about ``chars`` characters together, so that a batch's pieces fit in memory."""
    part, size = [], 0
    for text in texts:
        part.append(text)
        size += len(text)
        if size >= chars:
            yield part
            part, size = [], 0
    yield part


def encode(text: Column, ranks: str, pattern: str = SPLIT_PATTERN) -> Column:
    """Token ids (``array<int>``) of a text column. Null and empty texts have no ids.

    ``ranks`` is the path of the rank file, which every executor can read. Special tokens are not
    recognised: their strings are ordinary text.
    """
    @F.pandas_udf("array<int>")
    def ids(texts: pd.Series) -> pd.Series:
        codec = _codec(ranks, pattern)
        return pd.Series([x for part in _slices(texts) for x in codec.encode_batch(part)], dtype=object)

    return ids(F.coalesce(text, F.lit("")))


def decode(ids: Column, ranks: str, pattern: str = SPLIT_PATTERN) -> Column:
    """The bytes that token ids stand for. Null and empty lists have no bytes; unknown ids fail."""
    @F.pandas_udf("binary")
    def joined(lists: pd.Series) -> pd.Series:
        codec = _codec(ranks, pattern)
        return pd.Series([codec.decode(x.tolist()) for x in lists], dtype=object)

    return joined(F.coalesce(ids, F.array().cast("array<int>")))


def _rank_file(path: str | None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def encode_documents(docs: DataFrame, ranks: str | None = None, text: str = "text") -> DataFrame:
    """Add ``token_ids`` and ``n_tokens`` to documents; columns of the same names are replaced."""
    encoded = docs.withColumn("token_ids", encode(F.col(text), _rank_file(ranks)))
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("long"))


def document_token_digests(spark: SparkSession, tables: str, ranks: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to.

    Two runs, or two encoders, agree if the digests do, without storing or comparing the ids.
    """
    docs = use_text_batches(spark).read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    encoded = encode_documents(docs, ranks).withColumn("decoded", decode(F.col("token_ids"), _rank_file(ranks)))
    return encoded.select(
        "doc_id", "n_tokens", F.sha2(F.array_join("token_ids", " "), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded"), 256).alias("decoded_sha256"))
