"""Documents that hold benchmark passages, found by spaced seeds and verified with substitutions.

A seed is the hash of a few words at fixed offsets from a start; the words between them are ignored. The
offsets are chosen so that no passage is missed: the places of a run of words are dealt to classes in turn, and
with few replaced words some classes stay whole. A seed reads four words of the classes that are left, for each
choice of classes that the replaced words can spoil. For runs of 13 words with two replaced ones, this takes
one set of offsets, moved along the text.

Equal seeds of a document and a benchmark item name an alignment of the two, under which their words are
compared. A document is contaminated if nearly all words agree over a long enough run, or over the whole item.

Everything runs as DataFrame expressions and joins.
"""

from __future__ import annotations

import math
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from glowcart.functions.plan import broadcast_if_bounded
from glowcart.session import cut_lineage

# Words that a seed reads, if as many are sure to be left.
SEED_WORDS = 4


def words(text: Column) -> Column:
    """Lower-case runs of letters and digits; none for a null text."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def let(value: Column, then) -> Column:
    """``then(value)``, with the value computed once per row, also where lambdas use it for each element."""
    return F.get(F.transform(F.array(value), then), F.lit(0))


def seed_offsets(run: int, replaced: int) -> set[tuple[int, ...]]:
    """Offsets of the words that seeds read, so that one finds any ``run`` words of which ``replaced`` differ."""
    reads = min(SEED_WORDS, run - replaced)
    for classes in range(replaced + 1, run + 1):
        left = [[i for i in range(run) if i % classes in kept] for kept in combinations(range(classes), classes - replaced)]
        if min(map(len, left)) >= reads:
            break
    return {tuple(i - places[0] for i in places[:reads]) for places in left}


def _seeds(texts: DataFrame, key: str, offsets: list[tuple[int, ...]]) -> DataFrame:
    """(key, at, seed): the seeds of every start from which all offsets lie within the text."""
    def seeds(hashes: Column) -> Column:
        def read(places: tuple[int, ...]) -> Column:
            starts = F.when(F.size(hashes) > places[-1], F.sequence(F.lit(0), F.size(hashes) - 1 - places[-1]))
            return F.transform(starts, lambda at: F.struct(at.alias("at"), F.xxhash64(
                F.lit(",".join(map(str, places))), *[F.get(hashes, at + o) for o in places]).alias("seed")))
        return F.array_compact(F.array(*map(read, offsets)))
    every = let(F.transform("words", lambda w: F.xxhash64(w)), seeds)
    return texts.select(key, F.explode(every).alias("seeds")).select(key, F.inline("seeds"))


def _agreement(words: Column, item: Column, begin: Column, run: Column) -> Column:
    """(equal, start) of the run of ``run`` item words of which most equal the document's words."""
    equal = F.transform(item, lambda w, i: F.coalesce((F.get(words, begin + i) == w).cast("int"), F.lit(0)))

    def best(flags: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(flags) - run)
        return F.array_max(F.transform(starts, lambda s: F.struct(
            F.aggregate(F.slice(flags, s + 1, run), F.lit(0), lambda total, e: total + e).alias("equal"),
            (-s - begin).alias("back"))))
    return let(equal, best)


def contaminated(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
                 item: str = "item_id", run_words: int = 13, agreement: float = 0.8, least_words: int = 1) -> DataFrame:
    """(key, item, n_words, n_equal, start) for each document and benchmark item that it holds.

    A document holds an item if, under one alignment, at least ``agreement`` of the words agree in a run of
    ``run_words`` words, or of the whole item if that is shorter; ``start`` is the run's first word in the
    document. An item of one to four words must thus occur as it is. Items and documents without words, items of
    fewer than ``least_words`` words and rows with a null key match nothing. Rows that repeat a key give one
    result. Other columns are ignored.
    """
    items = cut_lineage(benchmark.select(F.col(item).alias("item"), words(F.col(text)).alias("words"))
                        .where(F.col("item").isNotNull() & (F.size("words") >= max(1, least_words))).distinct())
    docs = docs.select(F.col(key).alias("doc"), words(F.col(text)).alias("words")).where(F.col("doc").isNotNull())
    # At most one length for each run up to ``run_words``.
    runs = [r[0] for r in items.select(F.least(F.size("words"), F.lit(run_words))).distinct().collect()]
    offsets = sorted(set().union(*[seed_offsets(n, n - math.ceil(n * agreement)) for n in runs]))
    if not offsets:
        offsets = [(0,)]
    item_seeds = cut_lineage(_seeds(items, "item", offsets).withColumnRenamed("at", "item_at"))
    hits = _seeds(docs, "doc", offsets).join(broadcast_if_bounded(item_seeds, item_seeds.count()), "seed")
    # The alignment: at which of the document's words the item would begin.
    aligned = cut_lineage(hits.select("doc", "item", (F.col("at") - F.col("item_at")).alias("begin")).distinct())
    # Written out, so that both word lists are plain columns and not split anew for each comparison.
    both = cut_lineage(docs.join(broadcast_if_bounded(aligned, aligned.count()), "doc")
                       .join(items.withColumnRenamed("words", "item_words"), "item"))
    run = F.least(F.size("item_words"), F.lit(run_words))
    best = _agreement(F.col("words"), F.col("item_words"), F.col("begin"), run)
    found = both.select("doc", "item", run.alias("run"), best.alias("best"))
    found = found.where(F.col("best.equal") >= F.ceil(F.col("run") * agreement))
    return found.groupBy("doc", "item").agg(F.max(F.struct("best.equal", "run", "best.back")).alias("b")).select(
        F.col("doc").alias(key), F.col("item").alias(item), F.col("b.run").alias("n_words"),
        F.col("b.equal").alias("n_equal"), (-F.col("b.back")).alias("start"))


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Every document that holds a passage of the benchmark, with the passage and the words that agree."""
    return contaminated(spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/benchmark.parquet"))
