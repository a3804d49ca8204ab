"""Order-independent document fingerprints that change by addition.

A fingerprint is the sum, over a document's paragraphs, of one wide vector hashed from each. Sums are
taken modulo powers of two, so paragraphs can be added to or removed from a stored fingerprint without
the rest of the text, and equal collections of paragraphs have equal fingerprints in any order.

The first lanes are hashed from the whole paragraph, and tell different texts apart. The others count
the paragraph's short byte windows with random signs; paragraphs that share most of their text have
similar counts, so two fingerprints also say how much text their documents share.
"""

from __future__ import annotations

import base64
import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from glowcart.llm.text_batches import use_text_batches

EQUALITY_LANES = 4     # of 64 bits
LIKENESS_LANES = 128   # of 32 bits
WINDOW_BYTES = 8
# Odd constants that mix a window's bytes (64-bit golden ratio and a prime).
MIX_1, MIX_2 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def sum_paragraphs(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The equality and the likeness lanes of a text. Empty lines are no paragraphs."""
    raw = text.encode("utf-8", "replace")
    equality = np.zeros(EQUALITY_LANES, np.uint64)
    digests = b"".join(hashlib.blake2b(p, digest_size=8 * EQUALITY_LANES).digest() for p in raw.split(b"\n") if p)
    if digests:
        equality = np.frombuffer(digests, "<u8").reshape(-1, EQUALITY_LANES).sum(axis=0, dtype=np.uint64)
    # Zeros between paragraphs keep each window within one of them.
    spaced = raw.replace(b"\n", b"\0" * WINDOW_BYTES) + b"\0" * WINDOW_BYTES
    n = len(spaced) - WINDOW_BYTES
    windows = np.ndarray((n,), "<u8", spaced, strides=(1,))[np.frombuffer(spaced, np.uint8, n) != 0]
    mixed = windows * MIX_1
    mixed = (mixed ^ (mixed >> np.uint64(32))) * MIX_2
    bins = np.bincount((mixed >> np.uint64(56)).astype(np.int64), minlength=2 * LIKENESS_LANES)
    return equality, (bins[1::2] - bins[::2]).astype(np.uint32)


def pack(equality: np.ndarray, likeness: np.ndarray) -> str:
    return base64.b64encode(equality.astype("<u8").tobytes() + likeness.astype("<u4").tobytes()).decode()


def unpack(fingerprint: str) -> tuple[np.ndarray, np.ndarray]:
    raw = base64.b64decode(fingerprint)
    return np.frombuffer(raw, "<u8", EQUALITY_LANES), np.frombuffer(raw, "<u4", offset=8 * EQUALITY_LANES)


def shared_share(a: str, b: str) -> float:
    """About the share of text, by byte windows, that two documents have in common: 1 if equal."""
    if a == b:
        return 1.0
    x, y = (unpack(f)[1].astype(np.int32).astype(np.float64) for f in (a, b))
    size = x @ x + y @ y
    return float(min(1.0, max(0.0, 2 * (x @ y) / size))) if size else 0.0


@F.pandas_udf(StringType())
def _fingerprint(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: pack(*sum_paragraphs(t)))


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text column. Null and empty texts share the fingerprint of no paragraphs."""
    return _fingerprint(F.coalesce(text, F.lit("")))


@F.pandas_udf(DoubleType())
def likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    """How alike two fingerprints' documents are, from 0 to 1."""
    return pd.Series([shared_share(x, y) for x, y in zip(a, b)], dtype="float64")


def _changed(sign: int):
    @F.pandas_udf(StringType())
    def change(fingerprints: pd.Series, texts: pd.Series) -> pd.Series:
        def one(stored: str, text: str) -> str:
            (e, s), (de, ds) = unpack(stored), sum_paragraphs(text)
            return pack(e + de, s + ds) if sign > 0 else pack(e - de, s - ds)
        return pd.Series([one(f, t) for f, t in zip(fingerprints, texts)], dtype=object)
    return lambda stored, text: change(stored, F.coalesce(text, F.lit("")))


# Take (fingerprint column, text column): the fingerprint after the text's paragraphs come in or go.
add_paragraphs = _changed(1)
remove_paragraphs = _changed(-1)


def with_next_text(docs: DataFrame, key: str, text: str, into: str) -> DataFrame:
    """(key, text, next text) of each document, in descending key order; the first follows the last.

    Keys are cut into ranges of about equal size, each sorted by itself. The first document of the
    range below joins each range as a guest, so no range needs to see another. Repeated keys follow
    each other in text order.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(key).alias("k"), F.coalesce(F.col(text), F.lit("")).alias("t"))
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / ranges for i in range(1, ranges)] or [0.5]
    cuts = docs.agg(F.percentile_approx("k", shares, 10_000).alias("cuts")).first()["cuts"] or []
    cuts = F.array(*[F.lit(c) for c in sorted(set(cuts))]).cast("array<bigint>")
    ranged = docs.withColumn("part", F.size(F.filter(cuts, lambda c: c < F.col("k"))))
    tops = [(r["part"], r["top"]) for r in ranged.groupBy("part").agg(F.max("k").alias("top")).orderBy("part").collect()]
    if not tops:
        return docs.select(F.col("k").alias(key), F.col("t").alias(text), F.col("t").alias(into))
    host = {tops[i - 1][1]: tops[i][0] for i in range(1, len(tops))} | {tops[-1][1]: tops[0][0]}
    hosts = F.create_map(*[F.lit(x) for pair in host.items() for x in pair])
    guests = (docs.where(F.col("k").isin(*host)).groupBy("k").agg(F.min("t").alias("t"))
              .withColumn("part", hosts[F.col("k")]).withColumn("guest", F.lit(True)))
    order = Window.partitionBy("part").orderBy("guest", F.desc("k"), "t")
    following = (ranged.withColumn("guest", F.lit(False)).unionByName(guests)
                 .withColumn("next", F.lead("t").over(order)).where(~F.col("guest")))
    return following.select(F.col("k").alias(key), F.col("t").alias(text), F.col("next").alias(into))


def fingerprints_after_edit(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprints of all documents before and after a large edit, and how well likeness tells the
    edited text from an unrelated one. The edit replaces the last third of a text by the beginning of
    the next document."""
    docs = with_next_text(use_text_batches(spark).read.parquet(f"{tables}/documents.parquet"), "doc_id", "text", "next_text")
    n, third = F.length("text"), F.floor(F.length("text") / 3).cast("int")
    edited = docs.withColumns({
        "n_chars": n.cast("long"),
        "edited": F.concat(F.expr("substring(text, 1, length(text) - int(floor(length(text) / 3)))"),
                           F.substring(F.col("next_text"), F.lit(1), third))})
    marked = edited.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
                           fingerprint(F.col("text")).alias("fingerprint"),
                           fingerprint(F.col("edited")).alias("edited_fingerprint"),
                           fingerprint(F.col("next_text")).alias("next_fingerprint"))
    return marked.select("doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
                         likeness("fingerprint", "edited_fingerprint").alias("near_edited"),
                         likeness("fingerprint", "next_fingerprint").alias("near_next"))
