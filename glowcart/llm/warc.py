"""Web archives (WARC) written in deterministic shards and read back.

Records are sorted by key and cut into shards of equal bytes, so the same pages
give the same files whatever the number of executors. A shard starts a new file once the compressed size
reaches a limit. Headers, record ids and digests are made anew. A payload that an earlier record
already holds is written once; the others are short revisit records.

A task writes under a temporary name and renames the finished file. The manifest lists the files of
successful tasks, and readers open no others, so lost or repeated tasks leave nothing that is read.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from glowcart.functions.plan import broadcast_if_bounded
from glowcart.llm.text_batches import use_text_batches
from glowcart.session import cut_lineage, scratch_path

# Smaller payloads are always written whole; a revisit record would not be shorter.
LEAST_SHARED_BYTES = 100
# Tasks that read archives; each takes several files if there are more.
MOST_READERS = 20_000
HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\n\r\n"


def plan_records(pages: DataFrame, key: str, url: str, html: str) -> DataFrame:
    """(id, url, size, digest, refers_to, payload): revisits name the least key with the same payload, and carry none."""
    payload = F.coalesce(F.col(html), F.lit("")).cast("binary")
    pages = pages.select(F.col(key).cast("long").alias("id"), F.coalesce(F.col(url), F.lit("")).alias("url"), payload.alias("payload"))
    pages = pages.withColumns({"size": F.octet_length("payload").cast("long"), "digest": F.sha2("payload", 256)})
    firsts = cut_lineage(pages.where(F.col("size") >= LEAST_SHARED_BYTES).groupBy("digest")
                         .agg(F.min("id").alias("first"), F.count("*").alias("c")).where("c > 1").drop("c"))
    records = pages.join(broadcast_if_bounded(firsts, firsts.count()), "digest", "left")
    records = records.withColumn("refers_to", F.when(F.col("id") != F.col("first"), F.col("first")))
    return records.select("id", "url", "size", "digest", "refers_to", F.when(F.col("refers_to").isNull(), F.col("payload")).alias("payload"))


def shard_starts(sizes: DataFrame, shard_bytes: int) -> list[int]:
    """The least id of every shard but the first, when records in id order are cut into shards of about ``shard_bytes``.

    ``sizes`` has (id, size). Bytes are summed up in id order: within sorted partitions, then over the
    partitions' totals. The cuts depend on the records alone, not on how Spark spreads them, and an outlying id changes
    nothing. Only the cuts reach the driver, 8 bytes for every ``shard_bytes`` of the archive.
    """
    per_id = cut_lineage(sizes.where(F.col("id").isNotNull()).groupBy("id").agg(F.sum("size").alias("size"))
                         .repartitionByRange("id").withColumn("part", F.spark_partition_id()))
    parts = per_id.groupBy("part").agg(F.sum("size").alias("held"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)   # one row per partition
    before = parts.select("part", F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("before"))
    so_far = F.sum("size").over(Window.partitionBy("part").orderBy("id")) - F.col("size") + F.col("before")
    shards = (per_id.join(before, "part").withColumn("shard", F.floor(so_far / shard_bytes))
              .groupBy("shard").agg(F.min("id").alias("start")))
    return sorted(r.start for r in shards.collect())[1:]


def _sharded(records: DataFrame, shard_bytes: int) -> tuple[DataFrame, int]:
    """Each record with its shard, a range of ids, and the number of shards. Records without an id are spread over all shards by their digest."""
    starts = np.array(shard_starts(records.select("id", F.octet_length("payload").alias("size")).fillna(0, "size"), shard_bytes), dtype="int64")

    @F.pandas_udf("int")
    def place(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(starts, ids.to_numpy(dtype="int64"), side="right"))

    spread = F.pmod(F.xxhash64("digest"), F.lit(len(starts) + 1)).cast("int")
    shard = F.when(F.col("id").isNull(), spread).otherwise(place(F.coalesce("id", F.lit(0))))
    return records.withColumn("shard", shard), len(starts) + 1


def record_bytes(row, date: str) -> bytes:
    """One record as an uncompressed WARC/1.1 record."""
    payload = b"" if row.payload is None else bytes(row.payload)
    revisit = row.refers_to is not None
    block = HTTP_HEADER.encode() + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": f"<urn:record:{row.id}>", "WARC-Date": date,
        "WARC-Target-URI": "".join(row.url.split()), "WARC-Payload-Digest": f"sha256:{row.digest}",
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}", "X-Payload-Length": str(row.size),
        "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    if revisit:
        fields |= {"WARC-Refers-To": f"<urn:record:{row.refers_to}>",
                   "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return head.encode("utf-8", "replace") + block + b"\r\n\r\n"


class ShardFile:
    """One archive file under a temporary name; ``close`` gives it its name and returns its manifest row."""

    def __init__(self, store: fs.FileSystem, folder: str, name: str):
        self.store, self.name, self.path = store, name, f"{folder}/{name}"
        self.temporary = f"{folder}/_{name}.{uuid.uuid4().hex}"
        self.out, self.size, self.records, self.digest = store.open_output_stream(self.temporary, compression=None), 0, 0, hashlib.sha256()

    def add(self, record: bytes, level: int) -> None:
        member = gzip.compress(record, level, mtime=0)
        self.out.write(member)
        self.digest.update(member)
        self.size, self.records = self.size + len(member), self.records + 1

    def close(self) -> dict:
        self.out.close()
        if self.store.get_file_info(self.path).type == fs.FileType.NotFound:
            self.store.move(self.temporary, self.path)
        else:   # an earlier attempt of this task wrote the same file
            self.store.delete_file(self.temporary)
        return {"file": self.name, "records": self.records, "bytes": self.size, "sha256": self.digest.hexdigest()}


def write_archives(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", html: str = "html",
                   shard_bytes: int = 256 << 20, file_bytes: int = 64 << 20, level: int = 3,
                   date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write a record for each page into a fresh ``folder`` and return its manifest.

    Null pages are empty payloads. Rows that repeat a key are records of their own. ``folder`` is any
    location that pyarrow's file systems and Spark both reach; other columns are ignored.
    """
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else f"file://{folder}")
        store.create_dir(root, recursive=True)
        out, shard, number, done = None, None, 0, []
        for batch in batches:
            for row in batch.itertuples(index=False):
                if out and (row.shard != shard or out.size >= file_bytes):
                    done.append(out.close())
                    out = None
                if row.shard != shard:
                    shard, number = row.shard, 0
                if out is None:
                    out = ShardFile(store, root, f"records-{shard:06d}-{number:04d}.warc.gz")
                    number += 1
                out.add(record_bytes(row, date), level)
        yield pd.DataFrame(done + ([out.close()] if out else []), columns=["file", "records", "bytes", "sha256"])

    records, shards = _sharded(plan_records(pages, key, url, html), shard_bytes)
    ordered = records.repartition(shards, "shard").sortWithinPartitions("shard", "id", "url", "digest")
    # As text, since pandas would turn ids beside nulls into floating-point numbers.
    ordered = ordered.withColumns({c: F.col(c).cast("string") for c in ("id", "refers_to")})
    manifest = ordered.mapInPandas(write, "file string, records long, bytes long, sha256 string")
    return cut_lineage(manifest, f"{folder}/manifest")


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """(header fields, payload) of each record of an uncompressed stream."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no record starts with {line[:40]!r}")
        fields = {}
        while line := stream.readline().rstrip(b"\r\n"):
            name, _, value = line.decode("utf-8").partition(": ")
            fields[name] = value
        block = stream.read(int(fields["Content-Length"]))
        stream.read(4)
        yield fields, block.partition(b"\r\n\r\n")[2]


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """(id, url, record_type, payload_bytes, payload_digest, refers_to, payload) of the files in the manifest.

    Digests of payloads are computed from what was read, and a record that differs from its header
    fails. Revisits have no payload; their size and digest are those of the payload they stand for.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else f"file://{folder}")
        number = lambda urn: int(urn.strip("<>").rpartition(":")[2]) if urn and not urn.endswith(":None>") else None
        for batch in batches:
            for name in batch["file"]:
                rows, size = [], 0
                with store.open_input_file(f"{root}/{name}") as raw, gzip.GzipFile(fileobj=raw) as stream:
                    for fields, payload in parse_records(stream):
                        revisit, stated = fields["WARC-Type"] == "revisit", fields["WARC-Payload-Digest"].partition(":")[2]
                        digest = stated if revisit else hashlib.sha256(payload).hexdigest()
                        if digest != stated:
                            raise ValueError(f"{name}: the payload of {fields['WARC-Record-ID']} is damaged")
                        rows.append((number(fields["WARC-Record-ID"]), fields["WARC-Target-URI"], fields["WARC-Type"],
                                     int(fields["X-Payload-Length"]) if revisit else len(payload), digest,
                                     number(fields.get("WARC-Refers-To")), None if revisit else payload))
                        size += len(payload)
                        if size > 16 << 20:
                            yield _frame(rows)
                            rows, size = [], 0
                yield _frame(rows)

    # File names are so short that Spark would otherwise merge them all into one task.
    files = spark.read.parquet(f"{folder}/manifest").select("file")
    files = files.repartitionByRange(max(1, min(files.count(), MOST_READERS)), "file")
    return files.mapInPandas(read, "id long, url string, record_type string, payload_bytes long, payload_digest string, "
                                   "refers_to long, payload binary")


def _frame(rows: list[tuple]) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=["id", "url", "record_type", "payload_bytes", "payload_digest", "refers_to", "payload"])
    return frame.astype({"id": "Int64", "refers_to": "Int64"})


def archived_pages(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """Archive all pages and list the records as read back: what is stored whole and what refers to it."""
    folder = folder or scratch_path(spark, "archives")
    write_archives(use_text_batches(spark).read.parquet(f"{tables}/pages.parquet"), folder)
    return read_archives(spark, folder).select(
        F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")
