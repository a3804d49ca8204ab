"""Toxic spans and document scores from a linear-chain conditional random field.

Only documents are labelled, so the labels are first carried to their words. Beginnings of words that
are found far more often in toxic than in clean documents are evidence, graded by how much more
often. In a toxic document each word with evidence is labelled toxic, all other words are clean.

The field has one weight for each grade of evidence and one that ties neighbouring words together. They
are fitted by pseudo-likelihood, whose sufficient statistics are a small table of counts summed over
all training documents. Forward-backward marginals give each word's probability; runs of words without
evidence are crossed by powers of one 2 x 2 matrix. A document's score grows with the number of toxic
words to expect in it and with their share.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glowcart.llm.samples import drawn
from glowcart.llm.text_batches import use_text_batches

WORD = re.compile(r"[^\W_]+")
BEGINNINGS = range(3, 9)
# Evidence: found this many times as often (log odds) in toxic documents, in grades one apart.
LEAST_EVIDENCE, GRADES = 3.0, 4
MAX_REMEMBERED = 150_000


def beginnings(word: str) -> list[str]:
    """The word's first 3 to 8 letters each, and the whole word marked as such."""
    return [word[:n] for n in BEGINNINGS if len(word) >= n] + [word + "$"]


@dataclass
class ToxicityModel:
    evidence: dict[str, float] = field(default_factory=dict)
    weights: tuple[float, ...] = (-12.0,) * (GRADES + 1)   # by grade; grade 0 is no evidence
    tie: float = 0.0
    scale: tuple[float, ...] = (0.0, 0.0, 0.0)   # of a document's score, see ``measures``

    def __post_init__(self):
        self.known: dict[str, int] = {}

    def grade(self, word: str) -> int:
        """0 without evidence, else 1 to GRADES."""
        strongest = max((self.evidence.get(b, 0.0) for b in beginnings(word)), default=0.0)
        return min(GRADES, int(strongest - LEAST_EVIDENCE) + 1) if strongest >= LEAST_EVIDENCE else 0

    def grades(self, words: list[str]) -> list[tuple[int, int]]:
        """(position, grade) of the words with evidence."""
        if len(self.known) > MAX_REMEMBERED:
            self.known.clear()
        for new in set(words).difference(self.known):
            self.known[new] = self.grade(new)
        return [(i, g) for i, g in enumerate(map(self.known.__getitem__, words)) if g]

    def _step(self, grade: int) -> np.ndarray:
        """Potentials from the state of one word (row) to that of the next (column), of this grade."""
        w = self.weights[grade]
        return np.array([[1.0, math.exp(w)], [1.0, math.exp(w + self.tie)]])

    def marginals(self, found: list[tuple[int, int]], n_words: int) -> list[float]:
        """The probability of being toxic, for each word with evidence."""
        gap = lru_cache(None)(lambda n: np.linalg.matrix_power(self._step(0), n))
        ahead, last, vector = [], -1, np.array([1.0, 0.0])   # before the first word there is none toxic
        for at, grade in found:
            vector = vector @ gap(at - last - 1) @ self._step(grade)
            vector /= vector.sum()
            ahead.append(vector)
            last = at
        out, back, after = [], gap(n_words - last - 1) @ np.ones(2), None
        for (at, grade), forward in zip(reversed(found), reversed(ahead)):
            if after is not None:
                back = gap(after[0] - at - 1) @ self._step(after[1]) @ back
            back = back / back.sum()
            both = forward * back
            out.append(float(both[1] / both.sum()))
            after = at, grade
        return out[::-1]

    def tag(self, text: str) -> tuple[float, list[tuple[int, int, float]]]:
        """The document's score, and (start, end, probability) of its likely toxic words."""
        lower = text.lower()
        words = WORD.findall(lower)
        found = self.grades(words)
        if not found:
            return 0.0, []
        p = self.marginals(found, len(words))
        likely = {at: x for (at, _), x in zip(found, p) if x >= 0.5}
        places = WORD.finditer(text if len(lower) == len(text) else lower)
        spans = [(m.start(), m.end(), likely[i]) for i, m in enumerate(places) if i in likely] if likely else []
        return 1 / (1 + math.exp(-min(30, max(-30, np.dot(self.scale, measures(p, len(words))))))), spans


def measures(marginals: list[float], n_words: int) -> tuple[float, float, float]:
    """What a document's score depends on: the toxic words to expect in it, and their share of all."""
    expected = max(sum(marginals), 1e-6)
    return 1.0, math.log(expected), math.log(expected / n_words)


def _document_counts(labelled: DataFrame) -> DataFrame:
    """(beginning, toxic and clean documents that hold it)."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen = (Counter(), Counter())
            for text, toxic in zip(batch["text"], batch["toxic"]):
                seen[int(toxic)].update({b for w in set(WORD.findall(text.lower())) for b in beginnings(w)})
            keys = list(seen[0] | seen[1])
            yield pd.DataFrame({"beginning": keys, "n_toxic": [seen[1][k] for k in keys],
                                "n_clean": [seen[0][k] for k in keys]})
    return (labelled.mapInPandas(count, "beginning string, n_toxic long, n_clean long")
            .groupBy("beginning").agg(F.sum("n_toxic").alias("n_toxic"), F.sum("n_clean").alias("n_clean")))


def _neighbour_counts(labelled: DataFrame, model: ToxicityModel) -> np.ndarray:
    """Words by grade, toxic neighbours (0 to 2) and own label."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            table = np.zeros((GRADES + 1, 3, 2), np.int64)
            for text, toxic in zip(batch["text"], batch["toxic"]):
                words = WORD.findall(text.lower())
                grade, label = np.zeros(len(words), np.int64), np.zeros(len(words) + 2, np.int64)
                for at, g in model.grades(words):
                    grade[at], label[at + 1] = g, int(toxic)
                np.add.at(table, (grade, label[:-2] + label[2:], label[1:-1]), 1)
            g, n, y = np.indices(table.shape).reshape(3, -1)
            yield pd.DataFrame({"grade": g, "near": n, "label": y, "n": table.ravel()})
    counted = labelled.mapInPandas(count, "grade int, near int, label int, n long").groupBy("grade", "near", "label")
    table = np.zeros((GRADES + 1, 3, 2))
    for row in counted.agg(F.sum("n").alias("n")).collect():   # one row for each cell of the table
        table[row["grade"], row["near"], row["label"]] = row["n"]
    return table


def _document_measures(labelled: DataFrame, model: ToxicityModel) -> pd.DataFrame:
    """Label and measures of each training document with evidence; their number is bounded by ``train``."""
    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, toxic in zip(batch["text"], batch["toxic"]):
                words = WORD.findall(text.lower())
                if found := model.grades(words):
                    rows.append((toxic, *measures(model.marginals(found, len(words)), len(words))))
            yield pd.DataFrame(rows, columns=["toxic", "one", "expected", "share"])
    return labelled.mapInPandas(measure, "toxic int, one double, expected double, share double").toPandas()


def fit_logistic(rows: np.ndarray, yes: np.ndarray, no: np.ndarray, pull: float) -> tuple[float, ...]:
    """Weights of greatest likelihood for counted outcomes, drawn to zero by ``pull``; Newton's method."""
    at = np.zeros(rows.shape[1])
    for _ in range(200):
        p = 1 / (1 + np.exp(-np.clip(rows @ at, -30, 30)))
        slope = rows.T @ (yes - (yes + no) * p) - pull * at
        bend = (rows * ((yes + no) * p * (1 - p))[:, None]).T @ rows + pull * np.eye(len(at))
        move = np.linalg.solve(bend, slope)
        at += np.clip(move, -2, 2)
        if np.abs(move).max() < 1e-6:
            break
    return tuple(at.tolist())


def train(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000, max_evidence: int = 50_000) -> ToxicityModel:
    """Fit the model on documents (doc_id, text) and labels (doc_id, toxic).

    At most about ``max_rows`` labelled documents are used, drawn evenly by a hash of their ids, and the
    ``max_evidence`` most telling beginnings are kept; both bound the model's size and cost. Without
    any toxic label the model scores every text 0. Of repeated ids the greatest label counts.
    """
    labels = labels.where(F.col("toxic").isNotNull()).groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    n, n_toxic = labels.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not n_toxic:
        return ToxicityModel()
    labels = labels.where(drawn(F.col("doc_id"), n, max_rows))
    sizes = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    if not sizes.get(1):
        raise ValueError("no toxic document was drawn; raise max_rows")
    text = F.coalesce("text", F.lit("")).alias("text")
    labelled = docs.select("doc_id", text).join(F.broadcast(labels), "doc_id").select("text", "toxic")
    toxic, clean = F.col("n_toxic"), F.col("n_clean")
    odds = F.log((toxic + 0.5) / (sizes[1] + 1)) - F.log((clean + 0.5) / (sizes.get(0, 0) + 1))
    telling = (_document_counts(labelled).where(toxic >= max(3, 0.01 * sizes[1])).withColumn("odds", odds)
               .where(F.col("odds") >= LEAST_EVIDENCE).orderBy(F.desc("odds"), "beginning").limit(max_evidence))
    evidence = {r["beginning"]: r["odds"] for r in telling.collect()}
    cells = np.array([[*(g == k for k in range(GRADES + 1)), n] for g in range(GRADES + 1) for n in range(3)], float)
    no, yes = _neighbour_counts(labelled, ToxicityModel(evidence)).reshape(-1, 2).T
    *weights, tie = fit_logistic(cells, yes, no, pull=0.01)
    measured = _document_measures(labelled, ToxicityModel(evidence, tuple(weights), tie))
    toxic = measured.pop("toxic").to_numpy(float)
    return ToxicityModel(evidence, tuple(weights), tie, fit_logistic(measured.to_numpy(float), toxic, 1 - toxic, pull=0.1))


def tag_documents(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Add ``toxic_score`` (0 to 1) and ``toxic_spans`` (character offsets and probability) to each row.

    Null and empty texts score 0 and have no spans. Columns of the same names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.evidence, model.weights, model.tie, model.scale))

    @F.pandas_udf("score double, spans array<struct<start: int, end: int, p: double>>")
    def tag(texts: pd.Series) -> pd.DataFrame:
        model = _model(shared)
        scores, spans = zip(*map(model.tag, texts)) if len(texts) else ((), ())
        spans = [[{"start": a, "end": b, "p": p} for a, b, p in found] for found in spans]
        return pd.DataFrame({"score": np.array(scores, float), "spans": pd.Series(spans, dtype=object)})

    tagged = docs.withColumn("toxic_score", tag(F.coalesce(F.col(text), F.lit(""))))
    return tagged.withColumns({"toxic_score": F.col("toxic_score.score"), "toxic_spans": F.col("toxic_score.spans")})


@lru_cache(maxsize=1)
def _model(shared) -> ToxicityModel:
    return ToxicityModel(*shared.value)


def document_toxicity(spark: SparkSession, tables: str, reject_at: float = 0.7) -> DataFrame:
    """Toxicity of every document, from a model that never saw the third of labels held out to test it."""
    docs = use_text_batches(spark).read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labels = spark.read.parquet(f"{tables}/labels.parquet").select("doc_id", "toxic").where(~held_out)
    tagged = tag_documents(docs, train(docs, labels))
    return tagged.select("doc_id", held_out.alias("held_out"), F.col("toxic_score").alias("score"),
                         (F.col("toxic_score") >= reject_at).cast("int").alias("predicted"), "toxic_spans")
