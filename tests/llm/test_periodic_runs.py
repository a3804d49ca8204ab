"""Runs of repeated words against a search of all periods, over small random texts."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from glowcart.llm import periodic_runs


def all_runs(words: list, periods: int, length: int) -> list[tuple[int, int, int]]:
    found = []
    for period in range(1, len(words) // periods + 1):
        start = 0
        for i in range(len(words) - period + 1):
            if i + period == len(words) or words[i] != words[i + period]:
                size = i + period - start
                part = words[start:start + size]
                smaller = any(part[q:] == part[:-q] for q in range(1, period))
                if size >= max(length, periods * period) and not smaller:
                    found.append((start, size, period))
                start = i + 1
    return sorted(found)


@pytest.mark.parametrize("periods,length", [(2, 2), (3, 6), (4, 6)])
def test_runs_equal_a_search_of_all_periods(periods, length):
    rng = random.Random(periods)
    for _ in range(300):
        letters = "abcd"[:rng.randint(1, 4)].encode()
        texts = []
        for _ in range(rng.randint(1, 4)):
            root = [rng.choice(letters) for _ in range(rng.randint(1, 6))]
            noise = [[rng.choice(letters) for _ in range(rng.randint(0, 12))] for _ in range(2)]
            texts.append([bytes([c]) for c in noise[0] + (root * 8)[:rng.randint(0, 8 * len(root))] + noise[1]])
        got = periodic_runs.runs_of_texts(texts, periods, length)
        assert [list(map(tuple, r.tolist())) for r in got] == [all_runs(t, periods, length) for t in texts]


def test_lyndon_lengths_equal_the_definition():
    rng = random.Random(3)
    for _ in range(200):
        word = [rng.randint(1, 3) for _ in range(rng.randint(1, 14))]
        lyndon = lambda w: all(w < w[k:] for k in range(1, len(w)))
        want = [max(n for n in range(1, len(word) - i + 1) if lyndon(word[i:i + n])) for i in range(len(word))]
        assert periodic_runs.lyndon_lengths(periodic_runs.np.array([0, *word, 0])).tolist() == [0, *want, 0]


def test_odd_texts_and_clashing_columns(spark):
    texts = {1: None, 2: "", 3: " \n\t", 4: "no no no no no no", 5: "Say it say it say it say it", 6: "a\xa0b " * 2000 + "end", 7: "x " * 5}
    docs = spark.createDataFrame([*texts.items(), (4, texts[4]), (None, texts[4])], "doc_id long, text string")
    rows = periodic_runs.find_runs(docs.withColumns({"runs": F.lit("clash"), "id": F.lit(7)}), periods=4).collect()
    got = {r.doc_id: (r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in rows}
    one = (6, [(0, 6, 1)], "no")
    assert len(rows) == 9 and got == {1: (0, [], ""), 2: (0, [], ""), 3: (0, [], ""), 4: one, None: one, 5: (8, [], texts[5]),
                                      6: (2001, [(0, 2000, 1)], "a\xa0b end"), 7: (5, [], "x x x x x")}
    report = {r.doc_id: r for r in periodic_runs.repetition_report(docs).collect()}
    assert (report[4].n_runs, report[4].start, report[4].length, report[4].period, report[4].exponent_milli) == (1, 0, 6, 1, 6000)
    assert report[1].n_runs == 0 and report[1].start is None and report[1].runs_sha256 == report[1].collapsed_sha256
    assert periodic_runs.repetition_report(docs.limit(0)).count() == 0
