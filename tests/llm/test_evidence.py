"""What corpus operators conclude from few labels, small shares and replaced words, over rows made up for the test."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from glowcart.llm import decontamination, url_filter
from glowcart.llm.samples import drawn


def test_samples_of_very_large_tables_are_not_empty(spark):
    rows = 50_000_000_000
    # Of 50 billion rows, 4,000 are drawn: one in 12.5 million. Keys are searched whose hash lies that low.
    share = spark.range(1).select(drawn(F.lit(1).cast("long"), F.lit(rows), rows).alias("all"), drawn(F.lit(1).cast("long"), F.lit(rows), 0).alias("none")).first()
    assert share.all and not share.none
    keys = spark.range(40_000_000)
    n = keys.where(drawn(F.col("id"), F.lit(rows), 4_000 * 100)).count()
    assert 200 <= n <= 440   # 320 expected


def test_labels_carry_to_addresses_without_a_rule(spark):
    # Hosts of invented names: one section of each is blocked by a rule, others are allowed.
    urls = [f"https://h{h}.example.com/{section}/{i}" for h in range(6) for section in ("en", "de", "fr") for i in range(12)]
    urls += ["https://new.example.org/x/1", None, "no address"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("purity", F.lit("clash"))
    rules = [("block" if s == "en" else "allow", f"h{h}.example.com/{s}/{i}") for h in range(6) for s in ("en", "de", "fr") for i in (1, 2, 3, 4)]
    judged = {r.url: r for r in url_filter.judge_addresses(pages, rules=rules).collect()}
    hidden = [u for u in urls if u and "/x/" not in u and "://" in u and judged[u].rule is None]
    assert len(hidden) > 80
    assert all((judged[u].verdict == "block") == ("/en/" in u) for u in hidden)
    assert len({round(judged[u].purity, 3) for u in hidden}) > 1
    assert judged[None].verdict == judged["no address"].verdict == judged["https://new.example.org/x/1"].verdict == "allow"


def holds(words, item, run_words=13, agreement=0.8):
    """Whether a text holds an item, by trying every alignment and every run."""
    run = min(len(item), run_words)
    for begin in range(-len(item) + 1, len(words)):
        equal = [0 <= begin + i < len(words) and words[begin + i] == w for i, w in enumerate(item)]
        if any(sum(equal[s:s + run]) >= math.ceil(run * agreement) for s in range(len(item) - run + 1)):
            return True
    return False


def test_leaks_equal_a_search_of_all_alignments(spark):
    draw = random.Random(5)
    items = [[f"i{n}w{draw.randrange(50)}" for _ in range(n)] for n in range(1, 21)] + [["same"] * 6]
    docs = []
    for item in items:
        for replaced in range(5):
            for _ in range(4):
                words = list(item)
                for place in draw.sample(range(len(words)), min(replaced, len(words))):
                    words[place] = "other"
                docs.append([f"a{draw.randrange(9)}" for _ in range(draw.randrange(4))] + words + ["tail"] * draw.randrange(3))
    docs += [items[19][3:17], items[15][:12], ["same"] * 4, []]
    texts = spark.createDataFrame([(i, " ".join(d)) for i, d in enumerate(docs)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(d)) for i, d in enumerate(items)] + [(99, None), (98, " ")], "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in decontamination.contaminated(texts, benchmark).collect()}
    want = {(d, i) for d, words in enumerate(docs) for i, item in enumerate(items) if holds(words, item)}
    assert got == want
