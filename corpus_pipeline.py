"""From raw documents to token ids for training: identify, filter, deduplicate, decontaminate and encode.

Each stage takes (spark, documents, folder of tables) and returns what it keeps. Stages are run one after the
other, each on the written result of the one before, so a lost executor costs at most part of a stage.

What a stage finds is matched to rows by their places in the files, as ids may be null or repeated.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glowcart.functions.plan import broadcast_if_bounded
from glowcart.llm import byte_bpe, decontamination, language_id, near_dedup, toxicity
from glowcart.llm.text_batches import use_text_batches
from glowcart.session import cut_lineage


ROW = "_row"
FILE_ROWS = 1 << 40     # more than a file can have


def _with_row_keys(docs: DataFrame) -> DataFrame:
    """Add ``ROW``, a whole number of its own for each row, made of the file's number and the row's place in it.

    It is the same whenever the rows are read again, without a second copy of the texts. Rows that don't
    come from files are written out first.
    """
    place = {"_file": F.col("_metadata.file_path"), "_place": F.col("_metadata.row_index")}
    try:
        placed = docs.withColumns(place)
    except AnalysisException:
        placed = cut_lineage(docs).withColumns(place)
    files = placed.select("_file").distinct().coalesce(1).withColumn("_number", F.monotonically_increasing_id())
    return (placed.join(F.broadcast(cut_lineage(files)), "_file")
            .select(*docs.columns, (F.col("_number") * FILE_ROWS + F.col("_place")).alias(ROW)))


def _without(rows: DataFrame, rejected: DataFrame) -> DataFrame:
    """Documents whose row isn't among the rejected, without the row keys."""
    rejected = cut_lineage(rejected.select(ROW).distinct())
    return rows.join(broadcast_if_bounded(rejected, rejected.count()), ROW, "left_anti").drop(ROW)


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents without letters, and those that no known language explains. ``source`` is the host."""
    use_text_batches(spark)
    model = language_id.train_text_model(docs)
    rows = _with_row_keys(docs)
    records = rows.select(ROW, "text", "lang", "source", F.lit(None).cast("string").alias("suffix"), F.lit(None).cast("string").alias("domain"))
    found = language_id.identify(records, model, ROW, "text", "lang", "suffix", "source", "domain")
    return _without(rows, found.where("language = 'und' or probability < 0.5"))


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.7 or more."""
    use_text_batches(spark)
    model = toxicity.train(docs, spark.read.parquet(f"{tables}/labels.parquet"))
    return toxicity.tag_documents(docs, model).where("toxic_score < 0.7").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its runs of five words: that with the least id."""
    use_text_batches(spark)
    rows = _with_row_keys(docs)
    others = cut_lineage(near_dedup.near_duplicates(rows, ROW).where("not kept").select(ROW, "component_id"))
    members = others.union(others.select(F.col("component_id").alias(ROW), "component_id").distinct())
    # Row keys follow the files' layout, so the one to keep is chosen by id; null ids come last.
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", ROW)
    first = members.join(rows.select(ROW, "doc_id"), ROW).groupBy("component_id").agg(F.min(order).alias("first"))
    return _without(rows, members.join(first.select(f"first.{ROW}"), ROW, "left_anti"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    rows = _with_row_keys(docs)
    return _without(rows, decontamination.contaminated(rows, spark.read.parquet(f"{tables}/benchmark.parquet"), ROW))


def encode(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Add the token ids that training reads."""
    use_text_batches(spark)
    return byte_bpe.encode_documents(docs)


STAGES = [
    ("language identification", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("token encoding", encode),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = cut_lineage(stage(spark, docs, tables))
    return STAGES[-1][1](spark, docs, tables)
