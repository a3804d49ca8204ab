"""Which tokens of one tokenizer answer to which of another, over whole texts.

Each text is encoded by both tokenizers, and each token ends at a place in the text's bytes. The two rising
sequences of ends are merged. The merge is cut into pieces of equal work: a piece begins where a diagonal of
the grid of both sequences crosses the merge's path, which a binary search finds without merging. So pieces are
independent of each other, and a long text is no slower than many short ones. Each piece reports the places where
both tokenizers end a token. Put together in order, these cut both token sequences into groups that
cover the same bytes, whichever pieces a group runs through.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from glowcart.functions.plan import broadcast_if_bounded
from glowcart.llm.byte_bpe import SPLIT_PATTERN
from glowcart.llm.text_batches import use_text_batches
from glowcart.session import cut_lineage

PIECE = 64                  # ends that a piece merges
CHARS_AT_ONCE = 1 << 20     # of texts merged together; a longer text is merged by itself
# The faster encoder takes quadratic time on a stretch without a break, so texts with long ones go to the other.
UNBROKEN = 1000
PAIRS_SCHEMA = "array<struct<a: int, b: int, n: int>>"


def _byte_letters() -> dict[str, int]:
    """The printable characters that byte-level vocabularies write for bytes: printable bytes stand for
    themselves, the others for characters from 256 on, in order."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteLevelTokens:
    """Token ids and lengths in bytes by a ``tokenizers`` file for byte-level BPE."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            model = json.load(f)["model"]
        letters, vocabulary = _byte_letters(), model["vocab"]
        written = {i: bytes(map(letters.__getitem__, token)) for token, i in vocabulary.items() if all(c in letters for c in token)}
        self.lengths = np.array([len(written.get(i, b"")) for i in range(max(vocabulary.values()) + 1)])
        self.library = Tokenizer.from_file(path)
        self.library.encode_special_tokens = True
        merges = [vocabulary["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
        # Ids in the order of the merges are ranks.
        ranks = {written[i]: i for i in [*(i for i, w in written.items() if len(w) == 1), *merges]}
        self.fast = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}) if merges == sorted(merges) else None

    def encode(self, text: str) -> np.ndarray:
        parts = (text[i:i + UNBROKEN] for i in range(0, len(text) - UNBROKEN, UNBROKEN))
        if self.fast and all(" " in part and not part.isspace() for part in parts):
            return self.fast.encode_to_numpy(text, disallowed_special=()).astype(np.int64)
        return np.array(self.library.encode(text, add_special_tokens=False).ids, np.int64)


class PieceTokens:
    """Token ids and lengths in bytes by a ``sentencepiece`` model, which puts a space before each text."""

    def __init__(self, path: str):
        self.library = sentencepiece.SentencePieceProcessor(model_file=path)
        n = self.library.vocab_size()
        self.written = [bytes([int(p[3:5], 16)]) if self.library.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in enumerate(map(self.library.id_to_piece, range(n)))]
        self.lengths = np.array(list(map(len, self.written)))

    def encode(self, text: str) -> list[int]:
        return self.library.encode(text, num_threads=1)


@lru_cache(maxsize=2)
def _tokenizers(byte_level: str, pieces: str) -> tuple[ByteLevelTokens, PieceTokens]:
    return ByteLevelTokens(byte_level), PieceTokens(pieces)


def common_ends(a: np.ndarray, b: np.ndarray, piece: int = PIECE) -> tuple[np.ndarray, np.ndarray]:
    """Places (i, j) with a[i] == b[j] in two strictly rising sequences, in order.

    Piece k merges the ends from diagonal k * ``piece`` on; all pieces take their steps side by side.
    """
    diagonal = np.arange(0, len(a) + len(b), piece)
    low, high = np.maximum(0, diagonal - len(b)), np.minimum(diagonal, len(a))
    a, b = np.append(a, np.iinfo(np.int64).max), np.append(b, np.iinfo(np.int64).max)
    # The path takes a before b where they are equal: find the first i with a[i] > b[diagonal - i - 1].
    while (low < high).any():
        middle = (low + high) // 2
        taken = (low < high) & (a[middle] <= b[np.maximum(diagonal - middle - 1, 0)])
        low, high = np.where(taken, middle + 1, low), np.where(taken | (low >= high), high, middle)
    i, j = low, diagonal - low
    found = np.empty((piece, len(diagonal)), np.int64)
    other = found.copy()
    for step in range(piece):
        x, y = a[i], b[j]
        found[step] = np.where((x == y) & (i < len(a) - 1), i, -1)
        other[step] = j
        first = x <= y
        i, j = np.minimum(i + first, len(a) - 1), np.minimum(j + ~first, len(b) - 1)
    # Pieces stand side by side; in order, each follows the one before.
    found, other = found.T, other.T
    return found[found >= 0], other[found >= 0]


def _written(ids: np.ndarray, last: np.ndarray, end: str, vocabulary: int) -> np.ndarray:
    """Decimal ids as texts, each with a comma after it, or with ``end`` where it is the ``last`` of its group."""
    plain, ending = _decimals(",", vocabulary), _decimals(end, vocabulary)
    out = plain[ids]
    out[last] = ending[ids[last]]
    return out


@lru_cache(maxsize=4)
def _decimals(after: str, n: int) -> np.ndarray:
    return np.array([f"{i}{after}" for i in range(n)], object)


class Aligned:
    """Several texts' tokens end to end, and where both sequences end a token together."""

    def __init__(self, texts: list[str | None], first: ByteLevelTokens, second: PieceTokens):
        self.first, self.second, none = first, second, np.zeros(0, np.int64)
        ids = [], []
        for text in texts:
            a, b = none, none
            if text:
                spaced, pieces = f" {text}", second.encode(text)
                raw = spaced.encode("utf-8", "replace")
                # A text that either tokenizer changes has no tokens. Byte-level tokens can only leave bytes out.
                if b"".join(map(second.written.__getitem__, pieces)) == raw:
                    a, b = first.encode(spaced), np.array(pieces, np.int64)
                    if first.lengths[a].sum() != len(raw):
                        a, b = none, none
            ids[0].append(a)
            ids[1].append(b)
        self.a, self.b = map(np.concatenate, ids)
        self.cut_a, self.cut_b = (np.concatenate([[0], np.cumsum(list(map(len, part)))]) for part in ids)
        self.at_a, self.at_b = common_ends(np.cumsum(first.lengths[self.a]), np.cumsum(second.lengths[self.b]))
        self.cut_links = np.searchsorted(self.at_a, self.cut_a)

    def groups(self) -> list[str]:
        """Each text's groups: ids joined by commas, both sides by a bar, groups by a semicolon."""
        out = np.empty(len(self.a) + len(self.b), object)
        # A token of ``a`` stands behind the ``b`` of all groups before, one of ``b`` behind the ``a`` of its own too.
        ends_a, ends_b = np.concatenate([[0], self.at_a + 1]), np.concatenate([[0], self.at_b + 1])
        out[np.arange(len(self.a)) + np.repeat(ends_b[:-1], np.diff(ends_a))] = _written(self.a, self.at_a, "|", len(self.first.lengths))
        out[np.arange(len(self.b)) + np.repeat(ends_a[1:], np.diff(ends_b))] = _written(self.b, self.at_b, ";", len(self.second.lengths))
        flat, cuts = out.tolist(), (self.cut_a + self.cut_b).tolist()
        return ["".join(flat[p:q])[:-1] for p, q in zip(cuts, cuts[1:])]

    def pairs(self) -> pa.Array:
        """The linked ids of each text with their counts."""
        owner = np.repeat(np.arange(len(self.cut_links) - 1), np.diff(self.cut_links))
        keys, n = np.unique((owner << 40) | (self.a[self.at_a] << 20) | self.b[self.at_b], return_counts=True)
        parts = [keys >> 20 & 0xFFFFF, keys & 0xFFFFF, n]
        offsets = np.searchsorted(keys >> 40, np.arange(len(self.cut_links)))
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays([pa.array(p, pa.int32()) for p in parts], ["a", "b", "n"]))


def _parts(texts: pa.Array) -> Iterator[list[str | None]]:
    """Consecutive texts of about ``CHARS_AT_ONCE`` characters together."""
    part, size = [], 0
    for text in texts:
        part.append(text.as_py())
        size += len(part[-1] or "")
        if size >= CHARS_AT_ONCE:
            yield part
            part, size = [], 0
    if part:
        yield part


def align(docs: DataFrame, byte_level: str, pieces: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_a, n_b, n_groups, groups, pairs) for each row.

    ``byte_level`` and ``pieces`` are the paths of a ``tokenizers`` file for byte-level BPE (A) and of a
    ``sentencepiece`` model (B), which every executor can read. A encodes a space and the text, B adds the
    space itself. Strings of special tokens are plain text. Places where tokens of both end cut them
    into ``groups``, written as ``a1,a2|b1;a3|b2,b3``. ``pairs`` counts the ids (a, b) whose tokens end
    together. Null and empty texts, and those that a tokenizer doesn't give back as they were, have no tokens:
    zeros, an empty string and an empty list. Repeated rows and null keys each get their own result; other columns
    are ignored. ``key`` may have any simple type.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = _tokenizers(byte_level, pieces)
        for batch in batches:
            done = 0
            for part in _parts(batch.column(1)):
                found = Aligned(part, *both)
                counts = [pa.array(np.diff(cuts), pa.int64()) for cuts in (found.cut_a, found.cut_b, found.cut_links)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(done, len(part)), *counts, pa.array(found.groups(), pa.string()), found.pairs()],
                    names=["id", "n_a", "n_b", "n_groups", "groups", "pairs"])
                done += len(part)

    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    schema = f"id {kind}, n_a long, n_b long, n_groups long, groups string, pairs {PAIRS_SCHEMA}"
    return rows.mapInArrow(encode, schema).withColumnRenamed("id", key)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """(a, b, count, best): how often ids are linked in all texts, and whether no other a is linked with b more often."""
    counted = aligned.select(F.inline("pairs")).groupBy("a", "b").agg(F.sum("n").alias("count"))
    return counted.withColumn("best", F.col("count") == F.max("count").over(Window.partitionBy("b")))


def with_link_scores(aligned: DataFrame) -> DataFrame:
    """Replace ``pairs`` of :func:`align`'s rows by n_links, n_best and count_sum.

    These are the text's links, those among them whose ids are the best pair of their ``b`` in all texts, and the
    sum over its links of how often their ids are linked in all texts.
    """
    aligned = cut_lineage(aligned.withColumn("_row", F.monotonically_increasing_id()))
    counts = cut_lineage(pair_counts(aligned))
    links = aligned.select("_row", F.inline("pairs")).join(broadcast_if_bounded(counts, counts.count()), ["a", "b"])
    sums = links.groupBy("_row").agg(F.sum("n").alias("n_links"), F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"),
                                     F.sum(F.col("n") * F.col("count")).alias("count_sum"))
    zero = {name: F.coalesce(name, F.lit(0)).cast("long") for name in ("n_links", "n_best", "count_sum")}
    return aligned.drop("pairs").join(sums, "_row", "left").withColumns(zero).drop("_row")


def document_alignments(spark: SparkSession, tables: str, byte_level: str | None = None, pieces: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers answer to each other in each document, and how common its links are."""
    folder = os.environ.get("TOKENIZER_DIR", "")
    aligned = align(use_text_batches(spark).read.parquet(f"{tables}/documents.parquet"), byte_level or os.path.join(folder, "byte_bpe_50k.json"),
                    pieces or os.path.join(folder, "piece_bpe_32k.model"))
    digest = F.when(F.col("groups") != "", F.sha2("groups", 256)).otherwise("")
    return with_link_scores(aligned.withColumn("groups_sha256", digest).drop("groups")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
