"""Each corpus operator against a plain computation over small rows made up for the test.

The rows include nulls, empty and very long texts, repeated rows, ties and columns with clashing names.
"""

from __future__ import annotations

import hashlib
import os

import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from glowcart.llm import byte_bpe, components, decontamination, fingerprints, language_id, near_dedup
from glowcart.llm import quotation, token_count, toxicity, url_filter, warc

TOKENIZERS = os.environ.get("TOKENIZER_DIR")
needs_tokenizers = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR is not set")
# Invented texts, some deliberately malformed.
TEXTS = [None, "", " ", "\n\n", "it's we'll 'tis !'s 'x", "  two  spaces ", "héé ççà 漢字 😀", "a" * 900, "<|endoftext|> in text",
         "word " * 9000, "\xa0odd\x1c　space", "same text here again", "same text here again"]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").withColumns(
        {"n_tokens": F.lit("clash"), "id": F.lit(7), "words": F.lit(None).cast("string")})


@needs_tokenizers
def test_encoding_equals_the_library_and_decodes_back(docs):
    path = os.path.join(TOKENIZERS, "byte_bpe_50k.tiktoken")
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.ByteBpe(path).ranks, special_tokens={})
    encoded = byte_bpe.encode_documents(docs, path).withColumn("back", byte_bpe.decode(F.col("token_ids"), path))
    for row in encoded.collect():
        text = TEXTS[row.doc_id] or ""
        assert row.token_ids == library.encode_ordinary(text) and bytes(row.back).decode() == text
        assert row.n_tokens == len(row.token_ids)


@needs_tokenizers
def test_token_counts_equal_the_library_for_any_chunk_size(docs):
    path = os.path.join(TOKENIZERS, "byte_bpe_50k.json")
    library, machine = Tokenizer.from_file(path), token_count.CountingTransducer(path)
    want = [len(library.encode(t or "", add_special_tokens=False).ids) for t in TEXTS]
    assert {r.doc_id: r.n_tokens for r in token_count.count_tokens(docs, path).collect()} == dict(enumerate(want))
    for text, n in zip(TEXTS[:9], want):
        assert all(token_count.count_text(machine, text or "", size) == n for size in (1, 2, 7))


@pytest.mark.parametrize("small_bucket, block", [(near_dedup.SMALL_BUCKET, near_dedup.BLOCK), (1, 2)])
def test_near_duplicates_equal_brute_force(spark, monkeypatch, small_bucket, block):
    monkeypatch.setattr(near_dedup, "SMALL_BUCKET", small_bucket)
    monkeypatch.setattr(near_dedup, "BLOCK", block)
    base = [f"w{i}" for i in range(60)]
    texts = [None, "", "one two", "One TWO", *[" ".join(base[:60 - i] + [f"x{i}y{j}" for j in range(i)]) for i in range(0, 12, 2)]]
    texts += [" ".join(base), "quite another text of its own kind"]
    sets = [{tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if (w := (t or "").lower().split()) else set() for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and 100 * len(x & y) >= 80 * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
    found = near_dedup.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    rows = {r.doc_id: r for r in found.collect()}
    assert [rows[i].component_id for i in range(len(texts))] == group
    assert [rows[i].n_shingles for i in range(len(texts))] == list(map(len, sets))
    assert near_dedup.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_a_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 120)] + [(5, 5), (None, 3)]
    found = components.connected_components(spark.createDataFrame(links, "a long, b long"))
    assert {r.node: r.component for r in found.collect()} == {i: 0 for i in range(31)} | {i: 100 for i in range(100, 120)}


def test_leaks_are_found_despite_replaced_words_and_clean_documents_left(spark):
    passage = [f"b{i}" for i in range(20)]
    changed = [*passage[:9], "other", *passage[10:]]
    texts = [None, "", "clean text " * 50, "before " + " ".join(passage) + " after", "x " * 4000 + ", ".join(changed).upper()]
    benchmark = spark.createDataFrame([(1, " ".join(passage)), (2, None), (3, ""), (4, "clean text")], "item_id long, text string")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    # Items of two words count unless they are left out.
    for least_words, short in ((6, set()), (1, {(2, 4)})):
        found = decontamination.contaminated(docs, benchmark, least_words=least_words)
        assert {(r.doc_id, r.item_id) for r in found.collect()} == {(3, 1), (4, 1)} | short


def test_fingerprints_add_up_in_any_order(spark):
    row = spark.createDataFrame([("a b c\nd e f", "d e f\na b c", "d e f", None)], "x string, y string, part string, nothing string")
    whole, turned = fingerprints.fingerprint(F.col("x")), fingerprints.fingerprint(F.col("y"))
    less = fingerprints.remove_paragraphs(whole, F.col("part"))
    got = row.select(whole, turned, fingerprints.add_paragraphs(less, F.col("part")), less,
                     fingerprints.fingerprint(F.lit("a b c")), fingerprints.fingerprint(F.col("nothing")), fingerprints.fingerprint(F.lit(""))).first()
    assert got[0] == got[1] == got[2] != got[3] == got[4] and got[5] == got[6]


def test_next_text_follows_descending_keys_and_wraps(spark, docs):
    rows = {r.doc_id: r.following for r in fingerprints.with_next_text(docs, "doc_id", "text", "following").collect()}
    assert rows == {i: TEXTS[i - 1] or "" for i in range(len(TEXTS))}


def test_toxic_words_are_tagged_where_they_stand(spark):
    # Made-up insults, so that the test needs no real ones.
    rows = [(i, f"plain words number {i} " * 5 + ("you zorgle fleep " if i % 3 == 0 else "you friend "), int(i % 3 == 0)) for i in range(60)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(table, table)
    tagged = toxicity.tag_documents(spark.createDataFrame([(1, "hello zorgle"), (2, "hello friend"), (3, None)], "doc_id long, text string"), model)
    got = {r.doc_id: r for r in tagged.collect()}
    assert got[1].toxic_score > 0.7 and [(s.start, s.end) for s in got[1].toxic_spans] == [(6, 12)]
    assert got[2].toxic_score < 0.5 and got[3].toxic_score == 0
    assert toxicity.train(table, table.where("toxic = 0")).tag("zorgle")[0] == 0


def test_rules_and_addresses(spark):
    urls = [None, "no address", "http://WWW.Example.com/en/1?q", "http://a.example.com/en/1", "https://x.net/es/2#top", "http://x.net", "http://x.org/a/b"]
    got = {r.url: r for r in url_filter.judge_addresses(spark.createDataFrame([(u,) for u in urls], "url string")).collect()}
    assert [(got[u].host, got[u].path, got[u].rule) for u in urls] == [
        ("", "", None), ("", "", None), ("www.example.com", "/en/1", "www.example.com/en/"), ("a.example.com", "/en/1", "example.com/en/"),
        ("x.net", "/es/2", "net/es/"), ("x.net", "", None), ("x.org", "/a/b", None)]
    assert [got[u].verdict for u in urls[2:5]] == ["allow", "block", "block"]


def test_archives_read_back_whole_and_are_reproducible(spark, scratch):
    pages = [(1, "http://a/ b", None), (2, None, "x" * 99), (3, "u", "é" * 500), (4, "u", "é" * 500), (5, "u", "x" * 99), (6, "u", "WARC/1.1\r\n\r\n" * 9)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    first = warc.write_archives(table, f"{scratch}/a", file_bytes=500)
    again = warc.write_archives(table.repartition(5), f"{scratch}/b", file_bytes=500)
    assert first.count() > 1 and sorted(first.collect()) == sorted(again.collect())
    got = {r.id: r for r in warc.read_archives(spark, f"{scratch}/a").collect()}
    for key, _, html in pages:
        raw = (html or "").encode()
        assert (got[key].payload_bytes, got[key].payload_digest) == (len(raw), hashlib.sha256(raw).hexdigest())
        assert (got[key].record_type, got[key].refers_to) == (("revisit", 3) if key == 4 else ("response", None))


def test_archive_shards_hold_equal_bytes_whatever_the_ids(spark, scratch):
    """One outlying id doesn't put the other records into one shard, and records without an id are spread."""
    ids = [*range(300), 2**62, *[None] * 60]
    table = spark.createDataFrame([(k, f"u{n}", f"{n:05d}" * 40) for n, k in enumerate(ids)], "page_id long, url string, html string")
    sizes = table.select(F.col("page_id").alias("id"), F.length("html").alias("size"))
    assert warc.shard_starts(sizes, 10_000) == warc.shard_starts(sizes.repartition(7), 10_000) == [50, 100, 150, 200, 250, 2**62]
    manifest = warc.write_archives(table, scratch + "/w", shard_bytes=10_000)
    assert manifest.count() == 7 and manifest.agg(F.max("records")).first()[0] < 80
    assert warc.read_archives(spark, scratch + "/w").count() == len(ids)


def test_language_evidence(spark):
    rows = [("the cat and the dog of the house", "en")] * 20 + [("der hund und die katze in dem haus", "de")] * 20
    model = language_id.train_text_model(spark.createDataFrame(rows, "text string, lang string"))
    records = [(1, "the dog and the cat", "en"), (2, "die katze und der hund", None), (3, "123 !!", "en"), (4, None, None)]
    table = spark.createDataFrame(records, "id long, text string, declared string").withColumn("host", F.lit("h"))
    found = language_id.identify(table, model, "id", "text", "declared", "host", "host", "host")
    assert {r.id: r.language for r in found.collect()} == {1: "en", 2: "de", 3: "und", 4: "und"}


def test_texts_in_no_known_language_are_undetermined(spark):
    rows = [("the cat and the dog of the house", "en")] * 2000 + [("der hund und die katze in dem haus", "de")] * 2000
    model = language_id.train_text_model(spark.createDataFrame(rows, "text string, lang string"))
    # The fourth text is random letters made up for the test.
    texts = ["Все люди рождаются свободными и равными", "人人生而自由在尊严和权利上一律平等", "Kaikki ihmiset syntyvät vapaina ja tasavertaisina",
             "xq zvkw pjqh wzxk vvbq jkxz qqpw", "the dog and the cat", *["the cat of the house"] * 50]
    table = spark.createDataFrame(list(enumerate(texts)), "id long, text string").withColumns({"declared": F.lit("en"), "host": F.lit("h")})
    got = {r.id: r for r in language_id.identify(table, model, "id", "text", "declared", "host", "host", "host").collect()}
    assert [got[i].language for i in range(6)] == ["und"] * 4 + ["en"] * 2
    assert all(r.probability > 0.9 for r in got.values())


def test_replies_are_linked_by_what_they_quote(spark):
    # Made-up chat turns.
    turns = [(1, 0, "first line\nsecond line"), (1, 1, "> Second  line\nmy answer"), (1, 2, "> > second line\n> my answer\nand mine"),
             (1, 3, "> nobody wrote this\nalone"), (2, 0, "> second line\nother talk"), (2, 1, None), (None, 0, "no talk")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, text string").withColumn("role", F.lit("user"))
    got = {(r.conv_id, r.turn): (r.thread, r.reply_to, r.text) for r in quotation.reply_ordered(table).collect()}
    assert got == {(1, 0): (0, None, "first line\nsecond line"), (1, 1): (0, 0, "my answer"), (1, 2): (0, 1, "and mine"),
                   (1, 3): (3, None, "alone"), (2, 0): (0, None, "other talk"), (2, 1): (1, None, ""), (None, 0): (0, None, "no talk")}


@pytest.mark.parametrize("written", [False, True])
def test_stages_judge_rows_whose_ids_are_null_or_repeated(spark, scratch, written):
    passage, copied = " ".join(f"b{i}" for i in range(20)), " ".join(f"c{i}" for i in range(20))
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    plain = "the cat and the dog of the house"
    rows = [(None, "123 !!"), (None, plain), (7, "456"), (7, "again the house and the cat"), (None, passage), (8, passage), (8, "the dog of the cat"),
            (None, copied), (9, copied), (9, copied), (5, copied)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"lang": F.lit("en"), "source": F.lit("h")})
    if written:
        docs.repartition(3).write.parquet(f"{scratch}/documents.parquet")
        docs = spark.read.parquet(f"{scratch}/documents.parquet")

    def left(stage):
        kept = stage(spark, docs, scratch)
        assert kept.columns == docs.columns
        return sorted(((r.doc_id, r.text) for r in kept.collect()), key=str)
    less = lambda *gone: sorted((r for i, r in enumerate(rows) if i not in gone), key=str)
    assert left(corpus_pipeline.keep_known_languages) == less(0, 2)
    assert left(corpus_pipeline.drop_benchmark_leaks) == less(4, 5)
    assert left(corpus_pipeline.drop_near_duplicates) == less(4, 7, 8, 9)
