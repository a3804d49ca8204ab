"""Language identification that weighs a text against what its page and host say.

Four pieces of evidence are combined by Bayes' rule: how likely the text is in each language, which
language the markup declares, the address suffix, and which languages the host publishes. What a
declaration or a suffix is worth is learned from the corpus itself, by counting how often it goes with each
language by text alone. Host shares are smoothed towards the host's domain, and those towards all
records, so that a host with few pages says little and a host with many says much.

A text may also be in none of the known languages, or in no language at all. Such texts are told by a
background in which all byte triples are equally likely: a known language makes its own texts far likelier
than that, and other texts less likely, as most of their triples are rare in it.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from glowcart.functions.plan import broadcast_if_bounded, literal_array
from glowcart.llm.samples import drawn
from glowcart.llm.text_batches import use_text_batches
from glowcart.llm.url_filter import split_address
from glowcart.session import cut_lineage

BUCKETS = 1 << 14
# A text counts as at most this many independent byte triples: neighbouring ones overlap, and without a
# limit a long text would silence all other evidence.
TEXT_WEIGHT = 40.0
# The share of texts expected to be in no known language. It is fixed, so that neither a wrong declaration nor
# a large host can argue a foreign text into a known language; a text of a few letters needs more than oddness.
UNKNOWN_SHARE = 0.001
SMOOTHING = 5.0        # records that the wider group's shares count as
NOT_LETTERS = re.compile(r"[\W\d_]+")


@dataclass
class TextModel:
    languages: list[str]
    log_p: np.ndarray   # [BUCKETS, language]

    def score(self, text: str) -> list[float] | None:
        """Log likelihood by language and, last, of the background, less the greatest; null without letters."""
        found = triples(text)
        if not len(found) or not self.languages:
            return None
        total = np.append(self.log_p[found].mean(axis=0), -np.log(BUCKETS)) * min(len(found), TEXT_WEIGHT)
        return (total - total.max()).tolist()


def triples(text: str) -> np.ndarray:
    """Buckets of the byte triples of a text's letters, in lower case, with one space between words."""
    letters = NOT_LETTERS.sub(" ", text).strip()
    if not letters:
        return np.zeros(0, np.int64)
    raw = np.frombuffer(f" {letters.lower()} ".encode("utf-8", "replace"), np.uint8).astype(np.int64)
    return ((raw[:-2] * 961 + raw[1:-1] * 31 + raw[2:]) * 40503 >> 4) % BUCKETS


def train_text_model(labelled: DataFrame, text: str = "text", lang: str = "lang", rows_per_language: int = 2_000) -> TextModel:
    """Fit byte-triple frequencies for each language on at most about ``rows_per_language`` labelled rows of it,
    drawn evenly by a hash of their text. Rows without a text or a label, or labelled ``und``, are left out."""
    labelled = labelled.select(F.col(text).alias("text"), F.lower(F.trim(lang)).alias("lang")).where("text != '' and lang not in ('', 'und')")
    sizes = cut_lineage(labelled.groupBy("lang").agg(F.count("*").alias("rows")))
    n_languages = sizes.count()

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, texts in batch.groupby("lang")["text"]:
                n = np.bincount(np.concatenate([triples(t) for t in texts]), minlength=BUCKETS)
                yield pd.DataFrame({"lang": name, "bucket": np.flatnonzero(n), "n": n[n > 0]})

    sample = labelled.join(broadcast_if_bounded(sizes, n_languages), "lang").where(drawn(F.col("text"), F.col("rows"), rows_per_language))
    counts = (sample.select("text", "lang").mapInPandas(count, "lang string, bucket int, n long")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())   # BUCKETS rows a language at most
    languages = sorted(counts["lang"].unique())
    if n_languages and not languages and not labelled.where(F.col("text").rlike(r"\p{L}")).isEmpty():
        raise ValueError("no labelled text was drawn; raise rows_per_language")
    table = np.full((BUCKETS, len(languages)), 0.5)
    table[counts["bucket"], [languages.index(x) for x in counts["lang"]]] += counts["n"]
    return TextModel(languages, np.log(table / table.sum(axis=0)).astype(np.float32))


def _shares(counts: list[Column], wider: Column, n_languages: int) -> Column:
    """Smoothed language shares from counts, drawn towards the ``wider`` group's shares."""
    total = sum(counts[1:], counts[0]) + SMOOTHING
    return F.array(*[(counts[i] + SMOOTHING * F.get(wider, F.lit(i))) / total for i in range(n_languages)])


def identify(records: DataFrame, model: TextModel, key: str, text: str, declared: str, suffix: str, host: str,
             domain: str) -> DataFrame:
    """(key, language, probability, text_language) for each record.

    The other names are columns of text: what the markup declares, the address suffix, the host and its
    domain. Null evidence counts as a value of its own. A text without letters has language ``und``
    with probability 1, whatever is declared. So is, with its probability, a text that the background explains
    better than every trained language. Repeated rows each get a result. Without a trained language
    everything is ``und``.
    """
    names, n = [*model.languages, "und"], len(model.languages)
    shared = records.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("array<double>")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.score(t) for t in texts], dtype=object)

    clean = lambda name: F.lower(F.trim(F.coalesce(F.col(name).cast("string"), F.lit(""))))
    scored = cut_lineage(records.select(
        F.col(key).alias("id"), score(F.coalesce(F.col(text), F.lit(""))).alias("text_score"), F.substring(clean(declared), 1, 2).alias("declared"),
        clean(suffix).alias("suffix"), clean(host).alias("host"), clean(domain).alias("domain")))
    best = lambda scores: F.array_position(scores, F.array_max(scores))
    known = scored.where(F.col("text_score").isNotNull()).withColumn("best", best(F.col("text_score"))).where(F.col("best") <= n)
    counts = [F.count(F.when(F.col("best") == i + 1, 1)).cast("double") for i in range(n)]
    if not n:
        return scored.select(F.col("id").alias(key), F.lit("und").alias("language"), F.lit(1.0).alias("probability"), F.lit(None).cast("string").alias("text_language"))
    even = literal_array([1.0 / n] * n, "double")
    overall = known.agg(_shares(counts, even, n).alias("overall"))
    groups = {}
    for name, by in (("declared_p", ["declared"]), ("suffix_p", ["suffix"]), ("domain_p", ["domain"]), ("host_p", ["domain", "host"])):
        groups[name] = known.groupBy(*by).agg(*[c.alias(f"n{i}") for i, c in enumerate(counts)])
    sums = [F.col(f"n{i}") for i in range(n)]
    domains = groups["domain_p"].join(F.broadcast(overall)).select("domain", _shares(sums, F.col("overall"), n).alias("domain_p"))
    hosts = groups["host_p"].join(domains, "domain").select("domain", "host", _shares(sums, F.col("domain_p"), n).alias("host_p"))
    fused = scored.join(F.broadcast(overall)).join(hosts, ["domain", "host"], "left")
    for name, by in (("declared_p", "declared"), ("suffix_p", "suffix")):
        table = groups[name].join(F.broadcast(overall)).select(by, _shares(sums, F.col("overall"), n).alias(name))
        fused = fused.join(table, by, "left")

    def evidence(i: int) -> Column:
        at = lambda name: F.get(F.coalesce(name, "overall"), F.lit(i))
        # P(value | language) is P(language | value) / P(language), but for a constant.
        return F.log(at("host_p")) + F.log(at("declared_p")) + F.log(at("suffix_p")) - 2 * F.log(F.get("overall", F.lit(i)))
    summed = lambda logs, top: F.aggregate(F.transform(logs, lambda s: F.exp(s - F.col(top))), F.lit(0.0), lambda a, b: a + b)
    fused = fused.select("id", "text_score", F.array(*map(evidence, range(n))).alias("prior")).withColumn("top", F.array_max("prior"))
    # The other evidence only shares out among the known languages what the unknown leave.
    fused = fused.withColumn("all", F.col("top") + F.log(summed("prior", "top")) - math.log(1 - UNKNOWN_SHARE))
    scores = [F.get("text_score", F.lit(i)) + F.get("prior", F.lit(i)) - F.col("all") for i in range(n)]
    scores.append(F.get("text_score", F.lit(n)) + math.log(UNKNOWN_SHARE))
    fused = fused.select("id", "text_score", F.array(*scores).alias("scores")).withColumn("top", F.array_max("scores"))
    total = summed("scores", "top")
    name = lambda scores: F.get(literal_array(names, "string"), (best(scores) - 1).cast("int"))
    return fused.select(F.col("id").alias(key), F.coalesce(name(F.col("scores")), F.lit("und")).alias("language"),
                        F.coalesce(1 / total, F.lit(1.0)).alias("probability"), name(F.col("text_score")).alias("text_language"))


def page_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every page, from its text, its markup, its address and its host."""
    pages = use_text_batches(spark).read.parquet(f"{tables}/pages.parquet").select("page_id", "url", "html")
    host, _ = split_address(F.col("url"))
    pages = pages.select(
        "page_id", host.alias("host"), F.regexp_extract("html", r"(?i)<html[^>]*\blang\s*=\s*[\"']?([a-z]+)", 1).alias("declared"),
        F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1>|<[^>]*>|&[a-z]+;", " ").alias("text"))
    pages = pages.withColumns({"suffix": F.regexp_extract("host", r"([^.]*)$", 1), "domain": F.regexp_extract("host", r"([^.]*\.[^.]*)$", 1)})
    model = train_text_model(spark.read.parquet(f"{tables}/documents.parquet"))
    return identify(pages, model, "page_id", "text", "declared", "suffix", "host", "domain")
