"""Write a corpus as compressed token-id files in id order, and read it back.

Each row of a written folder is a chunk of whole documents: their ids and
lengths, and one block-coded payload (see ``range_coder``).  The files are
Parquet, so Spark commits them safely and any store that Spark reads will do.

- Documents lie in ascending id order over all files; null ids come first and
  repeated ids keep all their rows.
- A null or empty text is a document of the end id alone.
- An empty table gives an empty folder that reads back as no rows.
- Other columns of the input are ignored, whatever their names.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from riskbeam import workspace
from riskbeam.llm import common, range_coder, tokens

#: A chunk is closed once it has so many ids; it bounds a worker's memory.
CHUNK_IDS = 1 << 22
TEXTS_AT_ONCE = 1000
END_ID = 1

CHUNK_SCHEMA = "part int, chunk int, n_ids long, doc_ids array<long>, lengths array<long>, payload binary"


def _chunks(batches: Iterator[pa.RecordBatch], tokenizer: str, end_id: int) -> Iterator[pa.RecordBatch]:
    part, chunk = TaskContext.get().partitionId(), 0
    encode = tokens.encoder(tokenizer).encode
    end = np.array([end_id], "<u4").tobytes()
    names, coded, size = [], [], 0

    def closed() -> pa.RecordBatch:
        lengths = [len(d) // 4 for d in coded]
        payload = range_coder.encode(np.frombuffer(b"".join(coded), "<u4"))
        return pa.RecordBatch.from_arrays(
            [pa.array([part], pa.int32()), pa.array([chunk], pa.int32()), pa.array([sum(lengths)], pa.int64()),
             pa.array([names], pa.list_(pa.int64())), pa.array([lengths], pa.list_(pa.int64())), pa.array([payload], pa.binary())],
            names=["part", "chunk", "n_ids", "doc_ids", "lengths", "payload"],
        )

    for batch in batches:
        for i in range(0, batch.num_rows, TEXTS_AT_ONCE):
            some = batch.slice(i, TEXTS_AT_ONCE)
            for name, ids in zip(some.column(0).to_pylist(), encode(some.column(1).to_pylist())):
                names.append(name)
                coded.append(ids + end)
                size += len(ids) // 4 + 1
                if size >= CHUNK_IDS:
                    yield closed()
                    names, coded, size, chunk = [], [], 0, chunk + 1
    if names:
        yield closed()


def write_tokens(docs: DataFrame, path: str, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", end_id: int = END_ID) -> None:
    """Encode every text, append ``end_id`` to each document and write all ids under ``path`` in id order."""
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id")
    ordered.mapInArrow(lambda batches: _chunks(batches, tokenizer, end_id), CHUNK_SCHEMA).write.parquet(path)


def map_documents(spark: SparkSession, path: str, fields: dict[str, pa.DataType], make: Callable[[np.ndarray], tuple], schema: str) -> DataFrame:
    """Decode every document of a folder and keep what ``make`` returns for its ids.

    Returns ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens`` and the fields that ``schema`` declares.
    """

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                part, chunk, doc_ids, lengths, payload = (batch.column(c)[row].as_py() for c in range(5))
                ids = range_coder.decode(payload)
                ends = np.cumsum(np.array(lengths, np.int64))
                made = list(zip(*(make(ids[e - n : e]) for e, n in zip(ends, lengths))))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part] * len(ends), pa.int32()), pa.array([chunk] * len(ends), pa.int32()), pa.array(doc_ids, pa.int64()),
                     pa.array(ends - lengths), pa.array(lengths, pa.int64()), *(pa.array(v, t) for v, t in zip(made, fields.values()))],
                    names=["part", "chunk", "doc_id", "start", "n_tokens", *fields],
                )

    chunks = spark.read.schema(CHUNK_SCHEMA).parquet(path)
    docs = chunks.select("part", "chunk", "doc_ids", "lengths", "payload").mapInArrow(
        decoded, f"part int, chunk int, doc_id long, start long, n_tokens long, {schema}")
    earlier = Window.partitionBy("part").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    parts = common.partition_offsets(chunks.withColumnRenamed("part", "_part"), before_part=F.sum("n_ids"))
    offsets = (
        chunks.select("part", "chunk", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)).alias("in_part"))
        .join(parts.withColumnRenamed("_part", "part"), "part")
        .select("part", "chunk", (F.col("in_part") + F.col("before_part")).alias("offset"))
    )
    return docs.join(offsets, ["part", "chunk"]).select("doc_id", (F.col("start") + F.col("offset")).alias("start"), "n_tokens", *fields)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a folder with its ids: ``doc_id``, ``start``, ``n_tokens`` and the array ``ids``."""
    return map_documents(spark, path, {"ids": pa.list_(pa.int64())}, lambda ids: (ids.tolist(),), "ids array<long>")


def token_file_digest(spark: SparkSession, root: str) -> DataFrame:
    """Write the whole document table as token files, read them back, and give place, length and CRC-32 of each document."""
    path = workspace.fresh_folder(spark, "token-files")
    write_tokens(common.documents(spark, root, "doc_id", "text"), path, tokens.default_tokenizer())
    return map_documents(spark, path, {"ids_crc32": pa.int64()}, lambda ids: (zlib.crc32(ids.astype("<u4").tobytes()),), "ids_crc32 long")
