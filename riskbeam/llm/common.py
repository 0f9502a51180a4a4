"""Pieces that several operators share: stored intermediate tables, running totals and hashed words."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from riskbeam import workspace
from riskbeam.sources.tables import table_path

ROW_BITS = 33
SHINGLE_WORDS = 5
#: Texts are hashed in groups of at most so many bytes, which bounds a worker's memory; a longer text is a group of its own.
GROUP_BYTES = 1 << 19


def documents(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """The document table of a folder, with only the named columns when any are given."""
    df = spark.read.parquet(table_path(root, "documents"))
    return df.select(*columns) if columns else df


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write a frame to a new folder in the shared checkpoint folder and read it back.

    Later jobs then start from files that every executor can reach, so losing
    an executor never replays the work behind them.
    """
    return written(df, workspace.fresh_folder(df.sparkSession, job))


def written(df: DataFrame, path: str) -> DataFrame:
    """Write a frame to a folder and read it back."""
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def in_order(df: DataFrame, order: list[Column], job: str) -> DataFrame:
    """Sort a frame over all partitions, store it, and keep each row's partition ``_part`` and place ``_row`` in it."""
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id())
    at = F.col("_at")
    return (
        stored(ranged, job)
        .withColumn("_part", F.shiftright(at, ROW_BITS))
        .withColumn("_row", at.bitwiseAND(F.lit((1 << ROW_BITS) - 1)))
        .drop("_at")
    )


def partition_offsets(df: DataFrame, **totals: Column) -> DataFrame:
    """For each ``_part`` of an ordered frame, the totals over all partitions before it.

    One row per partition, so the single window task sees as many rows as there are partitions.
    """
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sums = df.groupBy("_part").agg(*[total.alias(name) for name, total in totals.items()])
    return sums.select("_part", *[F.coalesce(F.sum(name).over(before), F.lit(0)).alias(name) for name in totals])


def with_running_total(ordered: DataFrame, size: str, name: str) -> DataFrame:
    """Add to a frame from ``in_order`` the sum of ``size`` over all rows before each row."""
    inside = Window.partitionBy("_part").orderBy("_row").rowsBetween(Window.unboundedPreceding, -1)
    offsets = partition_offsets(ordered, _offset=F.sum(size))
    return (
        ordered.withColumn(name, F.coalesce(F.sum(size).over(inside), F.lit(0)))
        .join(offsets, "_part")
        .withColumn(name, F.col(name) + F.coalesce("_offset", F.lit(0)))
        .drop("_offset")
    )


@dataclass
class Words:
    """The words of a batch of texts, in order, as 64-bit hashes."""

    hashes: np.ndarray
    counts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @property
    def firsts(self) -> np.ndarray:
        """Index of each text's first word."""
        return np.cumsum(self.counts) - self.counts


_BASE = 0x9E3779B97F4A7C15
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE = np.where(_SPACE, 0, np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64) | 1).astype(np.uint64)


def mix(h: np.ndarray, seed: int = 0) -> np.ndarray:
    """Spread the bits of 64-bit hashes; each seed gives another function."""
    h = h ^ np.uint64((seed * 0xD1342543DE82EF95 + 0x2545F4914F6CDD1D) & 0xFFFFFFFFFFFFFFFF)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (h ^ (h >> np.uint64(29))) * np.uint64(_BASE)


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a batch of texts, and where each text begins and ends in them; a null text is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def hash_words(texts: pa.Array) -> Words:
    """Split texts at ASCII white space and hash every word.

    ``starts`` and ``ends`` are byte positions in the word's own text.  Works
    on the column's buffer, without a Python object per word.
    """
    data, offsets = text_buffers(texts)
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(none.astype(np.uint64), np.zeros(len(texts), np.int64), none, none)
    space = _SPACE[data]
    fresh = np.ones(len(data), bool)
    fresh[1:] = space[:-1]
    begins = offsets[:-1][offsets[:-1] < offsets[1:]]
    fresh[begins] = True
    starts = np.flatnonzero(fresh & ~space)
    if not len(starts):
        none = np.zeros(0, np.int64)
        return Words(none.astype(np.uint64), np.zeros(len(texts), np.int64), none, none)
    last = np.zeros(len(data), bool)
    last[:-1] = fresh[1:] & ~space[:-1] | space[1:] & ~space[:-1]
    last[-1] = not space[-1]
    ends = np.flatnonzero(last) + 1
    place = np.arange(len(data), dtype=np.int64)
    place -= np.repeat(starts, np.diff(np.append(starts, len(data)))) if starts[0] == 0 else np.concatenate(
        [place[: starts[0]], np.repeat(starts, np.diff(np.append(starts, len(data))))])
    longest = int((ends - starts).max())
    place[space] = 0
    powers = np.cumprod(np.full(longest, _BASE, np.uint64))
    hashes = mix(np.add.reduceat(_BYTE[data] * powers[place], starts))
    per_text = np.searchsorted(starts, offsets)
    owner = np.repeat(offsets[:-1], np.diff(per_text))
    return Words(hashes, np.diff(per_text), starts - owner, ends - owner)


def shingles(words: Words, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words and their count per text.

    A text of fewer words has one shingle, of all its words; a text without words has none.
    """
    n = words.counts
    counts = np.where(n > 0, np.maximum(n - size + 1, 1), 0)
    texts = np.repeat(np.arange(len(n)), n)
    at = np.arange(len(words.hashes)) + (size - 1) * texts
    padded = np.zeros(len(words.hashes) + (size - 1) * len(n) + size, np.uint64)
    padded[at] = words.hashes
    total = np.zeros(len(padded) - size, np.uint64)
    for j in range(size):
        total = total * np.uint64(_BASE) + padded[j : j + len(total)]
    place = np.arange(len(words.hashes)) - np.repeat(words.firsts, n)
    return mix(total[at[place < np.repeat(counts, n)]]), counts


def text_groups(texts: pa.Array, most: int = GROUP_BYTES) -> Iterator[pa.Array]:
    """Cut a batch of texts into runs of at most ``most`` bytes.

    After the last one, memory that Arrow keeps for reuse goes back to the
    system, as a worker lives on between steps beside Spark's own heap.
    """
    _, offsets = text_buffers(texts)
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most, "right")) - 1)
        yield texts.slice(at, end - at)
        at = end
    pa.default_memory_pool().release_unused()


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Regroup batches that are sorted by ``key`` so that no key is split between two tables."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key)
        if keys[0] != keys[-1]:
            begins = int(np.searchsorted(keys.to_numpy(), keys[-1].as_py()))
            yield pa.Table.from_batches([*held, batch.slice(0, begins)])
            held, batch = [], batch.slice(begins)
        elif held and held[-1].column(key)[0] != keys[0]:
            yield pa.Table.from_batches(held)
            held = []
        held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


def matrix(column: pa.ChunkedArray | pa.Array, kind: str) -> np.ndarray:
    """A binary column whose values are equally long arrays of ``kind``, as one matrix."""
    rows = column.to_pylist()
    return np.frombuffer(b"".join(rows), kind).reshape(len(rows), -1)
