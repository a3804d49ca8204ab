"""Token counts from a compiled finite-state tokenizer.

A byte-level BPE tokenizer (splitting rules, merges and special strings) is compiled into one
deterministic transducer over characters. A transition carries the change in the number of tokens
that the text read so far would have if it ended there, so a text's count is the sum along its path.

States are built on demand. What a state must remember about the unfinished piece is finite: for each
cut after which the remaining bytes could still grow into a vocabulary token, the token before the cut
and the number of tokens up to it. BPE allows this because a sequence of tokens is the encoding of
its bytes exactly if each adjacent pair is the encoding of its own bytes.

Long texts are read in chunks. A chunk's state map says, for every state it may be entered in, where
it ends and what it adds. Reading always restarts where white space follows other text, so a map only
needs the characters before the chunk's first restart, and the fixed rest. Maps compose
associatively; a text's count comes from a prefix scan over the maps of its chunks.
"""

from __future__ import annotations

import json
import math
import os
import re
import unicodedata
from functools import cached_property, lru_cache
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glowcart.llm.text_batches import use_text_batches

CHUNK_CHARS = 1 << 16
# A worker starts its transition table anew beyond this many entries, so memory stays bounded.
MAX_TRANSITIONS = 400_000
MAX_STRETCHES = 400_000

# Suffixes that the tokenizer splits off as pieces of their own when a piece starts with the apostrophe.
CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
# Unicode's White_Space property, which the splitting rules mean by white space.
WHITE_SPACE = frozenset("\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009"
                        "\u200a\u2028\u2029\u202f\u205f\u3000")
_S = "".join(sorted(WHITE_SPACE))
# Reading restarts where white space follows other text; a stretch lies between two restarts.
RESTART = re.compile(f"(?<=[^{_S}])[{_S}]")
STRETCH = re.compile(f"[{_S}]*[^{_S}]+|[{_S}]+")


def _byte_alphabet() -> dict[str, int]:
    """The printable stand-in for each byte in byte-level vocabulary files, by stand-in."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {**{chr(b): b for b in plain}, **{chr(256 + i): b for i, b in enumerate(rest)}}


class Vocabulary:
    """Tokens by their bytes, merge priorities, and which byte strings begin a token."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        if spec["model"]["type"] != "BPE" or "ByteLevel" not in json.dumps(spec["pre_tokenizer"]):
            raise ValueError(f"{path} is not a byte-level BPE tokenizer")
        alphabet = _byte_alphabet()
        to_bytes = lambda text: bytes(alphabet[c] for c in text)
        self.special = [t["content"] for t in spec.get("added_tokens", [])]
        self.tokens = frozenset(to_bytes(t) for t in spec["model"]["vocab"] if t not in self.special)
        pairs = (m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"])
        self.merges = {(to_bytes(a), to_bytes(b)): i for i, (a, b) in enumerate(pairs)}
        self.halves = {a + b: (a, b, i) for (a, b), i in self.merges.items()}
        self.prefixes = frozenset(t[:n] for t in self.tokens for n in range(1, len(t)))

    @lru_cache(maxsize=200_000)
    def edge(self, token: bytes, side: int) -> list[tuple[bytes, float]]:
        """The parts that lay at the token's left (0) or right (1) end while it was merged, newest
        first, each with the rank of the merge that ended it."""
        parts = [(token, math.inf)]
        while token in self.halves:
            *half, rank = self.halves[token]
            token = half[side]
            parts.append((token, rank))
        return parts

    @lru_cache(maxsize=200_000)
    def stays_split(self, left: bytes, right: bytes) -> bool:
        """Whether the two tokens are the encoding of their joined bytes: no merge across their border
        comes before the merges that end the parts next to it."""
        before, after = self.edge(left, 1), self.edge(right, 0)
        i = j = 0
        while True:
            (a, a_ends), (b, b_ends) = before[i], after[j]
            across = self.merges.get((a, b), math.inf)
            if across < a_ends and across <= b_ends and across < math.inf:
                return False
            a_made = before[i + 1][1] if i + 1 < len(before) else -1
            b_made = after[j + 1][1] if j + 1 < len(after) else -1
            if a_made == b_made == -1:
                return True
            i, j = (i + 1, j) if a_made > b_made else (i, j + 1)


START = ((b"", b"", 0),)


def read_byte(vocabulary: Vocabulary, cuts: tuple, byte: int) -> tuple[tuple, int]:
    """The cuts to remember after one more byte of a piece, and the change in its token count.

    Each cut holds the bytes after it, the token before it, and the tokens up to it less those of
    the whole piece so far.
    """
    kept, change, byte = [], None, bytes((byte,))
    for tail, before, count in cuts:
        tail += byte
        if change is None and tail in vocabulary.tokens and (not before or vocabulary.stays_split(before, tail)):
            change, last = count + 1, tail
        if tail in vocabulary.prefixes:
            kept.append((tail, before, count))
    return (*((t, b, c - change) for t, b, c in kept), (b"", last, 0)), change


def kind(char: str) -> str:
    """S: white space, L: letter, N: number, O: anything else."""
    return "S" if char in WHITE_SPACE else (k if (k := unicodedata.category(char)[0]) in "LN" else "O")


class State(NamedTuple):
    """What was read since the last point at which reading can restart.

    run: the kind of the unfinished piece; cuts: its bytes; held: the last white space character or
    the start of a possible contraction, which may yet belong to another piece; base: for a held
    character, the piece's cuts without it and the change in count when it is taken back.
    """

    run: str = ""
    cuts: tuple = START
    held: str = ""
    base: tuple = START
    back: int = 0


class CountingTransducer:
    """The compiled tokenizer: ``table[state][character]`` is (next state, change in token count)."""

    def __init__(self, path: str):
        self.vocabulary = Vocabulary(path)
        self.reset()

    def reset(self) -> None:
        self.numbers, self.states, self.table, self.size = {State(): 0}, [State()], [{}], 0

    def _piece(self, cuts: tuple, text: str) -> tuple[tuple, int]:
        total = 0
        for byte in text.encode("utf-8", "replace"):
            cuts, change = read_byte(self.vocabulary, cuts, byte)
            total += change
        return cuts, total

    def _next(self, s: State, char: str) -> tuple[State, int]:
        k = kind(char)
        if k == "S":
            # The last white space character is held: text after it takes it out of the run.
            cuts = s.cuts if s.run == "S" else START
            after, change = self._piece(cuts, char)
            return State("S", after, char, cuts, -change), change
        if s.run == "S":
            if s.held == " ":  # joins the piece that starts here
                space, n = self._piece(START, " ")
                cuts, change = self._piece(space, char)
                return State(k, cuts), s.back + n + change
            n = 0 if s.base == START else self._piece(START, s.held)[1] + s.back
            s = State()
            after, change = self._next(s, char)
            return after, n + change
        if s.held:  # an apostrophe, and maybe a letter, at the start of a piece
            if (word := s.held + char) in CONTRACTIONS:
                return State(), self._piece(START, word)[1] + s.back
            if len(s.held) == 1 and any(c.startswith(word) for c in CONTRACTIONS):
                cuts, change = self._piece(START, char)
                return State("L", cuts, word, START, s.back - change), change
        if k == s.run:
            cuts, change = self._piece(s.cuts, char)
            return State(k, cuts), change
        cuts, change = self._piece(START, char)
        return (State("O", cuts, "'", START, -change) if char == "'" else State(k, cuts)), change

    def _compile(self, number: int, char: str) -> tuple[int, int]:
        state, change = self._next(self.states[number], char)
        to = self.numbers.setdefault(state, len(self.states))
        if to == len(self.states):
            self.states.append(state)
            self.table.append({})
        self.size += 1
        self.table[number][char] = to, change
        return to, change

    def read(self, text: str, state: State = State()) -> tuple[State, int]:
        """Where reading ``text`` from ``state`` ends, and the tokens it adds."""
        if self.size > MAX_TRANSITIONS:
            self.reset()
        if state not in self.numbers:
            self.numbers[state] = len(self.states)
            self.states.append(state)
            self.table.append({})
        at, total, table = self.numbers[state], 0, self.table
        for char in text:
            try:
                at, change = table[at][char]
            except KeyError:
                at, change = self._compile(at, char)
            total += change
        return self.states[at], total

    @cached_property
    def stretch_counts(self) -> dict[str, int]:
        return {}

    def count_stretches(self, text: str) -> int:
        """Tokens of a text that is read from the start; each distinct stretch is read once."""
        stretches, known = STRETCH.findall(text), self.stretch_counts
        if len(known) > MAX_STRETCHES:
            known.clear()
        for new in set(stretches).difference(known):
            known[new] = self.read(new)[1]
        return sum(map(known.__getitem__, stretches))


class ChunkMap(NamedTuple):
    """A chunk's state map: entered in any state, read ``head``; if it has a restart, then the rest
    adds ``count`` and ends in ``end`` whatever came before."""

    head: str
    count: int = 0
    end: State | None = None


def map_chunk(machine: CountingTransducer, chunk: str) -> ChunkMap:
    restart = RESTART.search(chunk)
    if not restart:
        return ChunkMap(chunk)
    first = restart.start()
    last = next((i for i in range(len(chunk) - 1, first, -1)
                 if chunk[i] in WHITE_SPACE and chunk[i - 1] not in WHITE_SPACE), first)
    end, open_count = machine.read(chunk[last:])
    return ChunkMap(chunk[:first], machine.count_stretches(chunk[first:last]) + open_count, end)


def compose(machine: CountingTransducer, a: ChunkMap, b: ChunkMap) -> ChunkMap:
    """The state map of chunk ``a`` followed by chunk ``b``."""
    if a.end is None:
        return ChunkMap(a.head + b.head, b.count, b.end)
    end, added = machine.read(b.head, a.end)
    return ChunkMap(a.head, a.count + added + b.count, end if b.end is None else b.end)


def prefix_scan(machine: CountingTransducer, maps: list[ChunkMap]) -> list[ChunkMap]:
    """For each chunk the state map of the text up to its end, in a logarithmic number of passes."""
    step = 1
    while step < len(maps):
        maps = [m if i < step else compose(machine, maps[i - step], m) for i, m in enumerate(maps)]
        step *= 2
    return maps


def count_text(machine: CountingTransducer, text: str, chunk_chars: int = CHUNK_CHARS) -> int:
    """Tokens of one text. Special strings count one each and part the text around them."""
    special = machine.vocabulary.special
    parts = re.split("|".join(map(re.escape, special)), text) if any(s in text for s in special) else [text]
    total = len(parts) - 1
    for part in parts:
        if len(part) <= chunk_chars:
            total += machine.count_stretches(part)
            continue
        maps = [map_chunk(machine, part[i:i + chunk_chars]) for i in range(0, len(part), chunk_chars)]
        whole = prefix_scan(machine, maps)[-1]
        total += machine.read(whole.head)[1] if whole.end is None else compose(machine, ChunkMap("", 0, State()), whole).count
    return total


@lru_cache(maxsize=1)
def _machine(path: str) -> CountingTransducer:
    return CountingTransducer(path)


def count_tokens(docs: DataFrame, vocabulary: str, text: str = "text", limit: int = 512) -> DataFrame:
    """Add ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) to each row.

    ``vocabulary`` is the path of a byte-level BPE ``.json`` file that every executor can read. No
    begin, end or padding tokens are counted, and nothing is truncated. Null and empty texts have
    0 bytes and 0 tokens. Repeated rows stay; columns of the same names are replaced.
    """
    @F.pandas_udf("long")
    def tokens(texts: pd.Series) -> pd.Series:
        machine = _machine(vocabulary)
        return pd.Series([count_text(machine, t) for t in texts], dtype="int64")

    whole = F.coalesce(F.col(text), F.lit(""))
    counted = docs.withColumn("n_tokens", tokens(whole))
    return counted.withColumns({"n_bytes": F.octet_length(whole).cast("long"), "over_limit": F.col("n_tokens") > limit})


def document_token_counts(spark: SparkSession, tables: str, vocabulary: str | None = None) -> DataFrame:
    """Token counts of every document, for sizing batches and finding documents over a context limit."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = use_text_batches(spark).read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    return count_tokens(docs, vocabulary).select("doc_id", "n_bytes", "n_tokens", "over_limit")
