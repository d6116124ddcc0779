"""Token ids of documents in length-delimited binary record files, with an offset index for shuffled reads.

A shard file is a row of records. Each record is, in little-endian order:
the payload's length (8 bytes), the masked checksum of those 8 bytes (4), the
payload, and the payload's masked checksum (4). The payload holds the token
ids as unsigned integers of 2 or 4 bytes, whichever the vocabulary needs. The
index is a Parquet table with a row for each record, so a reader can fetch
any document, in any order, with one ranged read.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salvage.llm.encoding import SharedTokenizer

HEAD, TAIL = struct.Struct("<QI"), struct.Struct("<I")
INDEX = "doc_id long, shard string, position long, first_id long, n_ids long, width int"


def masked(data: bytes) -> int:
    """CRC-32, rotated and shifted so that a checksum stored inside checked data does not weaken the check."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def framed_size(payload: int) -> int:
    return HEAD.size + payload + TAIL.size


def frame(payload: bytes) -> bytes:
    length = struct.pack("<Q", len(payload))
    return length + TAIL.pack(masked(length)) + payload + TAIL.pack(masked(payload))


def unframe(data: memoryview, at: int) -> bytes:
    """The payload of the record that begins at ``at``; fails if a checksum differs."""
    length, check = HEAD.unpack_from(data, at)
    if masked(bytes(data[at:at + 8])) != check:
        raise ValueError(f"damaged record length at byte {at}")
    begin = at + HEAD.size
    payload = bytes(data[begin:begin + length])
    if len(payload) != length or masked(payload) != TAIL.unpack_from(data, begin + length)[0]:
        raise ValueError(f"damaged record at byte {at}")
    return payload


def write_records(docs: DataFrame, tokenizer: SharedTokenizer, folder: str, end_id: int, vocabulary: int) -> DataFrame:
    """Write the ids of every text, ``end_id`` appended, in ascending ``doc_id`` order; returns the offset index.

    Each task writes one shard under a new name, and the index names only the
    shards of tasks that were committed: a task that runs again after an
    executor is lost leaves an unnamed file at worst. ``folder`` must be
    reachable from every executor. A null text counts as empty; rows with a
    null ``doc_id`` come first; repeated rows give repeated records.
    """
    width = 2 if max(vocabulary, end_id + 1) <= 1 << 16 else 4
    end = np.array([end_id], f"<u{width}").tobytes()

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, name, position, ids = None, f"shard-{uuid.uuid4().hex}.rec", 0, 0
        try:
            with tokenizer.encoder() as encoder:
                for batch in batches:
                    store, path = fs.FileSystem.from_uri(folder)
                    out = out or store.open_output_stream(f"{path}/{name}")
                    rows = []
                    for doc_id, found in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1).to_pylist())):
                        payload = (found if width == 4 else np.frombuffer(found, "<u4").astype("<u2").tobytes()) + end
                        record, n = frame(payload), len(payload) // width
                        out.write(record)
                        rows.append((doc_id, name, position, ids, n, width))
                        position, ids = position + len(record), ids + n
                    yield _batch(rows, INDEX_SCHEMA)
        finally:
            if out:
                out.close()

    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(write, INDEX).write.parquet(f"{folder}/index")
    return docs.sparkSession.read.parquet(f"{folder}/index")


INDEX_SCHEMA = pa.schema([("doc_id", pa.int64()), ("shard", pa.string()), ("position", pa.int64()), ("first_id", pa.int64()), ("n_ids", pa.int64()), ("width", pa.int32())])
READ_SCHEMA = pa.schema([("doc_id", pa.int64()), ("shard", pa.string()), ("first_id", pa.int64()), ("n_tokens", pa.int64()), ("ids_crc32", pa.int64())])


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def read_ids(folder: str, shard: str, position: int, width: int, size: int) -> np.ndarray:
    """The ids of one document: a single ranged read by its index row; ``size`` is its ``n_ids``."""
    store, path = fs.FileSystem.from_uri(folder)
    with store.open_input_file(f"{path}/{shard}") as file:
        data = file.read_at(framed_size(size * width), position)
    return np.frombuffer(unframe(memoryview(data), 0), f"<u{width}").astype("<u4")


def summarize_records(spark: SparkSession, folder: str) -> DataFrame:
    """What the files hold, read back through the index with every checksum verified.

    One row per record: ``doc_id``, ``start`` (ids of all records before it),
    ``n_tokens`` and ``ids_crc32`` (of the ids as 32-bit integers).
    """
    index = spark.read.parquet(f"{folder}/index")

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        opened, file = None, None
        for batch in batches:
            rows = []
            for r in batch.to_pylist():
                if r["shard"] != opened:
                    if file:
                        file.close()
                    opened, file = r["shard"], store.open_input_file(f"{path}/{r['shard']}")
                data = file.read_at(framed_size(r["n_ids"] * r["width"]), r["position"])
                ids = np.frombuffer(unframe(memoryview(data), 0), f"<u{r['width']}").astype("<u4")
                rows.append((r["doc_id"], r["shard"], r["first_id"], len(ids), zlib.crc32(ids.tobytes())))
            yield _batch(rows, READ_SCHEMA)
        if file:
            file.close()

    records = index.mapInArrow(read, "doc_id long, shard string, first_id long, n_tokens long, ids_crc32 long")
    # One row per shard: a few thousand even for a very large corpus.
    shards = index.groupBy("shard").agg(F.min("doc_id").alias("first_doc"), F.sum("n_ids").alias("ids"))
    before = Window.orderBy(F.asc_nulls_first("first_doc"), "shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = shards.select("shard", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("shard_start"))
    return records.join(starts, "shard").select("doc_id", (F.col("shard_start") + F.col("first_id")).alias("start"), "n_tokens", "ids_crc32")
