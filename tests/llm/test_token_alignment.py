"""Aligned tokens against the libraries' tokens compared one by one."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from glowcart.llm import token_alignment

TOKENIZERS = os.environ.get("TOKENIZER_DIR")
# Invented texts, some deliberately malformed.
TEXTS = [None, "", " ", "it's <|endoftext|> or <s> text", "héé 漢字 😀 naïve", "a" * 3000, "word  and\n\n\tspace " * 900, "same text here", "same text here",
         "odd \x00 ​﻿ marks", "▁ is a piece's space"]


@pytest.mark.parametrize("piece", [1, 3, 64])
def test_common_ends_are_found_in_pieces_of_any_size(piece):
    for seed in range(60):
        rng = np.random.default_rng(seed)
        a, b = (np.unique(rng.integers(0, 200, rng.integers(0, 150))) for _ in range(2))
        _, i, j = np.intersect1d(a, b, return_indices=True)
        found = token_alignment.common_ends(a, b, piece)
        assert found[0].tolist() == i.tolist() and found[1].tolist() == j.tolist()


@pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR is not set")
def test_alignment_equals_the_libraries_tokens(spark):
    paths = os.path.join(TOKENIZERS, "byte_bpe_50k.json"), os.path.join(TOKENIZERS, "piece_bpe_32k.model")
    first, second = Tokenizer.from_file(paths[0]), SentencePieceProcessor(model_file=paths[1])
    first.encode_special_tokens = True
    letters = token_alignment._byte_letters()

    def ends(parts: list[bytes]) -> dict[int, int]:
        return {sum(map(len, parts[:i + 1])): i for i in range(len(parts))}

    def plain(text: str | None):
        if not text or len(text) > 5000:   # the long text is compared by its counts below
            return None
        a, b = first.encode(f" {text}", add_special_tokens=False).ids, second.encode(text)
        written_a = [bytes(letters[c] for c in first.id_to_token(i)) for i in a]
        written_b = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, map(second.id_to_piece, b))]
        if not b"".join(written_a) == b"".join(written_b) == f" {text}".encode():
            return None
        ends_a, ends_b = ends(written_a), ends(written_b)
        links = [(ends_a[e], ends_b[e]) for e in ends_a if e in ends_b]
        cuts = zip([(-1, -1), *links], links)
        groups = ";".join(",".join(map(str, a[p + 1:q + 1])) + "|" + ",".join(map(str, b[r + 1:s + 1])) for (p, r), (q, s) in cuts)
        return len(a), len(b), groups, [(a[i], b[j]) for i, j in links]
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").withColumns({"groups": F.lit("clash"), "n_a": F.lit(1), "id": F.lit(2)})
    aligned = token_alignment.align(docs, *paths)
    rows = {r.doc_id: r for r in aligned.collect()}
    total, want = Counter(), {i: plain(t) for i, t in enumerate(TEXTS)}
    for row in rows.values():
        for pair in row.pairs:
            total[pair.a, pair.b] += pair.n
    for i, found in want.items():
        if found:
            assert (rows[i].n_a, rows[i].n_b, rows[i].groups, rows[i].n_groups) == (*found[:3], len(found[3]))
            assert {(p.a, p.b): p.n for p in rows[i].pairs} == Counter(found[3])
        elif len(TEXTS[i] or "") <= 5000:
            assert (rows[i].n_a, rows[i].n_b, rows[i].n_groups, rows[i].groups, rows[i].pairs) == (0, 0, 0, "", [])
    assert want[3] and want[4] and want[5] and want[10] is None
    long = next(i for i, t in enumerate(TEXTS) if len(t or "") > 5000)
    assert rows[long].n_a == len(first.encode(f" {TEXTS[long]}", add_special_tokens=False).ids) and rows[long].n_b == len(second.encode(TEXTS[long]))
    scored = {r.doc_id: r for r in token_alignment.with_link_scores(aligned).collect()}
    for i, row in rows.items():
        highest = lambda b: max(n for (_, other), n in total.items() if other == b)
        assert scored[i].n_links == sum(p.n for p in row.pairs) == row.n_groups
        assert scored[i].n_best == sum(p.n for p in row.pairs if total[p.a, p.b] == highest(p.b))
        assert scored[i].count_sum == sum(p.n * total[p.a, p.b] for p in row.pairs)
    assert token_alignment.with_link_scores(token_alignment.align(docs.limit(0), *paths)).count() == 0
