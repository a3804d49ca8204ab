"""Stretches of a text that repeat the same words over and over, found through Lyndon words.

Every maximal repetition with at least two periods contains a Lyndon word of the length of its period: the
longest one that starts at its place, under one order of the words or under the opposite order. Both sets of
longest Lyndon words come from the grouping phase of Baier's suffix sorter. Each is then extended to both
sides as far as the text agrees with itself one period on, which gives the repetitions, called runs.

Words that are too rare to be part of any run cut a text into stretches first. The stretches of many texts
are grouped together, parted by marks that sort before all words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Words that are grouped together at once; a longer text is grouped by itself. This bounds a worker's memory.
WORDS_AT_ONCE = 1 << 18
RUNS_SCHEMA = "array<struct<start: long, length: long, period: long>>"


def lyndon_lengths(symbols: np.ndarray) -> np.ndarray:
    """Length of the longest Lyndon word at each place of a sequence of numbers that begins and ends with 0.

    Suffixes are grouped by what they begin with, at first their first symbol. From the highest group
    down, all members of a group are final: each has its longest Lyndon word. Members that follow each
    other are taken over by the nearest place before them that is still open. It moves to a new group
    directly above its old one, and higher the more members it took over. Zeros stay open, with length 0.
    """
    n = len(symbols)
    before, after = list(range(-1, n - 1)), list(range(1, n + 1))
    order = np.argsort(symbols, kind="stable")
    heads = np.flatnonzero(np.diff(symbols[order], prepend=-1))
    members = [part.tolist() for part in np.split(order, heads[1:])]
    group = np.empty(n, np.int64)
    group[order] = np.repeat(np.arange(len(heads)), np.diff(heads, append=n))
    group = group.tolist()
    below, above = list(range(-1, len(members) - 1)), list(range(1, len(members) + 1))
    lengths = [0] * n
    now = len(members) - 1
    while now > 0:
        taken: dict[tuple[int, int], list[int]] = {}
        for first in members[now]:
            if group[first] != now or group[before[first]] == now:
                continue   # moved on to another group, or not the first of members in a row
            keeper, at, count = before[first], first, 0
            while group[at] == now:
                follower = after[at]
                lengths[at] = follower - at
                at, count = follower, count + 1
            after[keeper], before[at] = at, keeper
            if group[keeper]:
                taken.setdefault((group[keeper], -count), []).append(keeper)
        members[now] = []
        for (old, _), keepers in sorted(taken.items()):
            new = len(members)
            members.append(keepers)
            for keeper in keepers:
                group[keeper] = new
            upper = above[old]
            below.append(old)
            above.append(upper)
            above[old] = new
            below[upper] = new   # ``upper`` is a group, as the one at hand lies above all open ones
        now = below[now]
    return np.array(lengths)


def _names(symbols: np.ndarray) -> list[np.ndarray]:
    """Numbers for the stretches of 1, 2, 4, ... symbols at each place: equal numbers, equal stretches.

    Ends at the length from which on no two stretches are equal.
    """
    levels = [np.unique(symbols, return_inverse=True)[1].astype(np.int32)]
    while len(levels[-1]) > (step := 1 << (len(levels) - 1)) and levels[-1].max() + 1 < len(levels[-1]):
        last = levels[-1].astype(np.int64)
        levels.append(np.unique(last[:-step] * len(last) + last[step:], return_inverse=True)[1].astype(np.int32))
    return levels


def _agreement(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray, forward: bool) -> np.ndarray:
    """How many symbols agree from places ``a`` and ``b`` on, forwards or backwards, both ends included."""
    total = np.zeros(len(a), np.int64)
    for k in range(len(levels) - 1, -1, -1):
        step, names = 1 << k, levels[k]
        shift = total if forward else 1 - step - total
        x, y = a + shift, b + shift
        inside = (np.minimum(x, y) >= 0) & (np.maximum(x, y) < len(names))
        total += step * (inside & (names[np.where(inside, x, 0)] == names[np.where(inside, y, 0)]))
    return total


def runs_of(symbols: np.ndarray) -> np.ndarray:
    """All runs of at least two periods as rows (start, length, period), in that order.

    ``symbols`` are numbers from 1; each 0 is a mark that no run crosses.
    """
    marked = np.concatenate([[0], symbols, [0]]).astype(np.int64)
    found = []
    # Marks agree with nothing, so each has a number of its own here.
    levels = _names(np.where(marked == 0, -np.arange(1, len(marked) + 1), marked))
    for order in (marked, np.where(marked == 0, 0, marked.max() + 1 - marked)):
        period = lyndon_lengths(order)
        at = np.flatnonzero(period)
        period = period[at]
        right = _agreement(levels, at, at + period, True)
        left = _agreement(levels, at - 1, at + period - 1, False)
        whole = right + left >= period
        found.append(np.stack([at - left - 1, left + right + period, period], axis=1)[whole])
    return np.unique(np.concatenate(found), axis=0)


def _stretches(words: np.ndarray, text: np.ndarray, periods: int, length: int) -> np.ndarray:
    """Places of the words that can lie in a run: in stretches of ``length`` or more in which each word occurs
    ``periods`` times or more. ``text`` numbers the text of each word.

    Cutting goes on while it takes away at least an eighth, as each cut can make more words rare.
    """
    places = np.arange(len(words))
    while len(places):
        joined = np.concatenate([[False], (np.diff(places) == 1) & (np.diff(text[places]) == 0)])
        stretch = np.cumsum(~joined)
        _, key, times = np.unique(stretch * (words.max() + 1) + words[places], return_inverse=True, return_counts=True)
        keep = (times[key] >= periods) & (np.bincount(stretch)[stretch] >= length)
        places = places[keep]
        if 8 * len(places) > 7 * len(keep):
            break
    return places


def runs_of_texts(texts: list[list[bytes]], periods: int, length: int) -> list[np.ndarray]:
    """For each text, given as words, its runs of ``periods`` periods and ``length`` words or more."""
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    flat = np.empty(int(sizes.sum()), object)
    flat[:] = [word for words in texts for word in words]
    numbers = pd.factorize(flat)[0].astype(np.int64)
    starts = np.concatenate([[0], np.cumsum(sizes)])
    places = _stretches(numbers, np.repeat(np.arange(len(texts)), sizes), periods, length)
    if not len(places):
        return [np.zeros((0, 3), np.int64)] * len(texts)
    owner = np.searchsorted(starts, places, "right") - 1
    # A mark stands before each stretch; ``origin`` leads from marked places back to words.
    opens = np.flatnonzero(np.concatenate([[True], (np.diff(places) != 1) | (np.diff(owner) != 0)]))
    symbols, origin = np.insert(numbers[places] + 1, opens, 0), np.insert(places, opens, -1)
    runs = runs_of(symbols)
    runs = runs[runs[:, 1] >= np.maximum(length, periods * runs[:, 2])]
    runs[:, 0] = origin[runs[:, 0]]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    cuts = np.searchsorted(runs[:, 0], starts)
    return [runs[a:b] - [start, 0, 0] for a, b, start in zip(cuts, cuts[1:], starts)]


def _collapsed(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words left when each run keeps only its first period."""
    keep = np.ones(len(words), bool)
    for start, length, period in runs:
        keep[start + period:start + length] = False
    return b" ".join(words if keep.all() else [words[i] for i in np.flatnonzero(keep)])


def _parts(texts: Iterable[bytes | None]) -> Iterator[list[list[bytes]]]:
    """Consecutive texts as words, about ``WORDS_AT_ONCE`` of them together."""
    part, size = [], 0
    for text in texts:
        words = (text or b"").split()   # ASCII white space, as these are bytes
        if part and size + len(words) > WORDS_AT_ONCE:
            yield part
            part, size = [], 0
        part.append(words)
        size += len(words)
    if part:
        yield part


def find_runs(docs: DataFrame, key: str = "doc_id", text: str = "text", periods: int = 4, length: int = 6) -> DataFrame:
    """(key, n_words, runs, collapsed) for each row.

    Words are parted by ASCII white space and numbered from 0. A run is a longest possible stretch of words
    that repeats with a smallest period, has at least ``periods`` periods (2 at least) and ``length`` words.
    ``runs`` lists (start, length, period) by start, then period; ``collapsed`` is the text, words joined by
    one space, without the words that follow a run's first period. Null, empty and blank texts have no words, no
    runs and an empty ``collapsed``. Repeated rows and null keys each get their own result; other columns are
    ignored. ``key`` may have any simple type.
    """
    if periods < 2:
        raise ValueError("a run has at least two periods")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for part in _parts(t.as_py() for t in batch.column(1)):
                runs = runs_of_texts(part, periods, length)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(done, len(part)), pa.array(map(len, part), pa.int64()),
                    pa.array([[{"start": s, "length": n, "period": p} for s, n, p in r.tolist()] for r in runs],
                             pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))),
                    pa.array([_collapsed(w, r) for w, r in zip(part, runs)], pa.binary()).cast(pa.string())],
                    names=["id", "n_words", "runs", "collapsed"])
                done += len(part)

    rows = docs.select(F.col(key).alias("id"), F.col(text).cast("binary").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(search, f"id {kind}, n_words long, runs {RUNS_SCHEMA}, collapsed string").withColumnRenamed("id", key)


def repetition_report(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's longest run, and digests of all its runs and of the text that is left without repetition.

    Of the longest runs the first counts, then the one with the smallest period. Without runs its four
    columns are null, and ``runs_sha256`` is the digest of no text.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", *[r[c].cast("string") for c in ("start", "length", "period")]))
    text_of_runs = F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    return find_runs(docs, key, text).withColumn("_top", longest).select(
        key, F.size("runs").cast("long").alias("n_runs"), (-F.col("_top.start")).alias("start"), F.col("_top.length").alias("length"),
        (-F.col("_top.period")).alias("period"), F.expr("1000 * _top.length div -_top.period").alias("exponent_milli"),
        F.sha2(text_of_runs, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
