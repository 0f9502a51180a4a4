"""Score texts with a two-word language model whose pair counts lie in a log-frequency Bloom filter.

A pair of words seen ``c`` times is entered once for each of its count's levels
``1 .. 1 + log(c)``, in steps of ``STEP``.  Its count is read back by probing for level 1,
2 and so on until a probe misses.  Pair counts are smoothed towards the frequency of the
single word (a Dirichlet prior worth ``PRIOR`` tokens), so every text has a probability.

The model grows with the corpus.  It is made of buckets of words and the pairs that end in
them.  Workers get it by broadcast, in parts of at most ``PART_BYTES``.  Each part scores its
own words, as the logarithm of a text's probability is a sum over words, and the parts' sums are added up.
Pairs of very frequent words are spread over all buckets by both words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskbeam.llm import common

#: Texts are counted in groups of at most so many bytes; larger groups send fewer counts on.
GROUP_BYTES = 1 << 21
#: Factor between the counts of two levels.
STEP = 1.5
#: Bits set for each level; a probe for a level that was not entered hits with a chance of 1 in 2 ** BITS.
BITS = 7
#: Tokens that the single word's frequency counts for beside the pairs seen.
PRIOR = 500.0
#: Most bytes of the model that are broadcast at once.
PART_BYTES = 64 << 20
#: Bytes of training text for each bucket of the model.
BUCKET_BYTES = 8 << 20
#: Words with more occurrences than this have their pairs spread over all buckets.
FREQUENT = 1 << 18
#: Hash of the token that ends each text, and stands before its first word.
END = np.uint64(0x5EED0F7E87E4D001)

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


@dataclass
class Model:
    """Buckets of the model (``bucket``, ``words``, ``counts``, ``filter``) and totals over the training tokens."""

    table: DataFrame
    buckets: int
    tokens: int
    types: int
    frequent: dict[int, int]


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all tokens of some texts in lower case, hashes of each with the token before, and tokens per text."""
    data, offsets = common.text_buffers(texts)
    lowered = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(np.ascontiguousarray(offsets)), pa.py_buffer(_LOWER[data]))
    words = common.hash_words(lowered)
    tokens = np.full(len(words.hashes) + len(texts), END)
    tokens[np.arange(len(words.hashes)) + np.repeat(np.arange(len(texts)), words.counts)] = words.hashes
    before = np.append(END, tokens[:-1]) if len(tokens) else tokens
    return tokens, common.mix(tokens ^ common.mix(before, 1), 2), words.counts + 1


def _bucket(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Buckets are ranges of hashes, so words sorted by hash are sorted by bucket."""
    return ((hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)


def _pair_buckets(tokens: np.ndarray, pairs: np.ndarray, buckets: int, frequent: np.ndarray) -> np.ndarray:
    spread = np.isin(tokens, frequent)
    return _bucket(np.where(spread, pairs, tokens), buckets)


def _summed(keys: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, each with the sum of its counts."""
    if counts is None:
        return np.unique(keys, return_counts=True)
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.add.reduceat(counts, first) if len(keys) else counts


COUNTED = "bucket long, keys binary, counts binary"


def _packed(buckets: np.ndarray, keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    """One row for each bucket of some counted keys, which are sorted by bucket."""
    found, starts = np.unique(buckets, return_index=True)
    spans = list(zip(starts, [*starts[1:], len(keys)]))
    return pa.record_batch([pa.array(found), pa.array([keys[a:b].tobytes() for a, b in spans], pa.binary()),
                            pa.array([counts[a:b].astype("<u4").tobytes() for a, b in spans], pa.binary())], ["bucket", "keys", "counts"])


def _unpacked(table: pa.Table, kind: str) -> tuple[np.ndarray, np.ndarray]:
    return (np.frombuffer(b"".join(table["keys"].to_pylist()), kind),
            np.frombuffer(b"".join(table["counts"].to_pylist()), "<u4").astype(np.int64))


def _by_bucket(counted: DataFrame) -> DataFrame:
    return counted.repartition("bucket").sortWithinPartitions("bucket")


def _word_counts(texts: DataFrame, buckets: int) -> DataFrame:
    """Exact counts of all words: in each bucket ``keys`` and ``counts``, and the frequent ones apart."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in common.text_groups(batch.column(0), GROUP_BYTES):
                keys, counts = _summed(_tokens(group)[0])
                yield _packed(_bucket(keys, buckets), keys, counts)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in common.whole_groups(batches, "bucket"):
            for bucket in table["bucket"].unique().to_pylist():
                keys, counts = _summed(*_unpacked(table.filter(pc.equal(table["bucket"], bucket)), "<u8"))
                often = counts > FREQUENT
                yield pa.RecordBatch.from_pylist([{
                    "bucket": bucket, "words": keys[~often].tobytes(), "counts": counts[~often].astype("<u4").tobytes(),
                    "frequent": keys[often].astype("<i8").tolist(), "times": counts[often].tolist(), "tokens": int(counts.sum()), "types": len(keys)}], schema)

    schema = pa.schema([("bucket", pa.int64()), ("words", pa.binary()), ("counts", pa.binary()), ("frequent", pa.list_(pa.int64())),
                        ("times", pa.list_(pa.int64())), ("tokens", pa.int64()), ("types", pa.int64())])
    return _by_bucket(texts.mapInArrow(count, COUNTED)).mapInArrow(
        merge, "bucket long, words binary, counts binary, frequent array<long>, times array<long>, tokens long, types long")


def _positions(pairs: np.ndarray, level: int, bit: int, sizes: np.ndarray | int) -> np.ndarray:
    """Where a bit for a level of some pairs lies in their bucket's filter."""
    spread = common.mix(pairs.astype(np.uint64), 3 + level * BITS + bit) >> np.uint64(32)
    return (spread * np.asarray(sizes, np.uint64) >> np.uint64(32)).astype(np.int64)


def _filter(pairs: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The bits of a bucket's pairs with their counts."""
    levels = 1 + np.floor(np.log(counts) / np.log(STEP) + 1e-9).astype(np.int64)
    size = -(-int(levels.sum() * BITS / np.log(2)) // 8) * 8 + 8
    bits = np.zeros(size, bool)
    for level in range(int(levels.max(initial=0))):
        entered = pairs[levels > level]
        for bit in range(BITS):
            bits[_positions(entered, level, bit, size)] = True
    return np.packbits(bits, bitorder="little")


def _pair_filters(texts: DataFrame, buckets: int, frequent: np.ndarray) -> DataFrame:
    """For each bucket the filter over its pairs; a pair is known by 32 bits within its bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in common.text_groups(batch.column(0), GROUP_BYTES):
                tokens, pairs, _ = _tokens(group)
                place = _pair_buckets(tokens, pairs, buckets, frequent).astype(np.uint64)
                keys, counts = _summed(place << np.uint64(32) | pairs & np.uint64(0xFFFFFFFF))
                yield _packed((keys >> np.uint64(32)).astype(np.int64), keys.astype("<u4"), counts)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in common.whole_groups(batches, "bucket"):
            for bucket in table["bucket"].unique().to_pylist():
                bits = _filter(*_summed(*_unpacked(table.filter(pc.equal(table["bucket"], bucket)), "<u4")))
                yield pa.record_batch([pa.array([bucket]), pa.array([bits.tobytes()], pa.binary())], ["bucket", "filter"])

    return _by_bucket(texts.mapInArrow(count, COUNTED)).mapInArrow(merge, "bucket long, filter binary")


def train(docs: DataFrame, text: str = "text") -> Model:
    """Count the words and pairs of all texts; null counts as empty, and every text adds an end token."""
    texts = docs.select(F.col(text).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = 1 + size // BUCKET_BYTES
    words = common.stored(_word_counts(texts, buckets), "model-words")
    tokens, types = words.agg(F.sum("tokens"), F.sum("types")).first()
    frequent = {w: n for row in words.filter(F.size("frequent") > 0).select("frequent", "times").collect() for w, n in zip(*row)}
    filters = _pair_filters(texts, buckets, np.array(list(frequent), np.int64).astype(np.uint64))
    table = words.select("bucket", "words", "counts").join(filters, "bucket", "full")
    return Model(common.stored(table, "model-buckets"), buckets, tokens or 0, types or 0, frequent)


@dataclass
class _Part:
    """Consecutive buckets of a model, laid out for lookups."""

    first: int
    words: np.ndarray
    counts: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    bits: np.ndarray

    def word_counts(self, tokens: np.ndarray) -> np.ndarray:
        if not len(self.words):
            return np.zeros(len(tokens))
        at = np.minimum(np.searchsorted(self.words, tokens), len(self.words) - 1)
        return np.where(self.words[at] == tokens, self.counts[at], 0).astype(float)

    def pair_counts(self, pairs: np.ndarray, buckets: np.ndarray) -> np.ndarray:
        """Read counts by probing level after level until a bit is missing."""
        counts = np.zeros(len(pairs))
        pairs = pairs & np.uint64(0xFFFFFFFF)
        starts, sizes = self.starts[buckets - self.first], self.sizes[buckets - self.first]
        left, level = np.flatnonzero(sizes), 0
        while len(left):
            for bit in range(BITS):
                at = _positions(pairs[left], level, bit, sizes[left])
                left = left[(self.bits[starts[left] + (at >> 3)] >> (at & 7).astype(np.uint8) & 1).astype(bool)]
            low = np.ceil(STEP**level - 1e-9)
            counts[left] = (low + max(low, np.ceil(STEP ** (level + 1) - 1e-9) - 1)) / 2
            level += 1
        return counts


def _parts(model: Model) -> Iterator[tuple[int, int]]:
    """Ranges of buckets that hold at most ``PART_BYTES``, or one bucket; together all buckets."""
    size = sum(F.coalesce(F.octet_length(c), F.lit(0)) for c in ("words", "counts", "filter"))
    first, held = 0, 0
    for bucket, more in model.table.select("bucket", size.alias("size")).orderBy("bucket").toLocalIterator():
        if held and held + more > PART_BYTES:
            yield first, bucket
            first, held = bucket, 0
        held += more
    yield first, model.buckets


def _load(model: Model, first: int, end: int) -> _Part:
    rows = sorted(model.table.filter(F.col("bucket").between(first, end - 1)).collect())
    sizes = np.zeros(end - first, np.int64)
    for row in rows:
        sizes[row.bucket - first] = len(row.filter or b"")
    joined = [b"".join(row[c] or b"" for row in rows) for c in ("words", "counts", "filter")]
    return _Part(first, np.frombuffer(joined[0], "<u8"), np.frombuffer(joined[1], "<u4"), np.cumsum(sizes) - sizes, sizes * 8,
                 np.frombuffer(joined[2], np.uint8))


def score(docs: DataFrame, model: Model, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Log10 probability of every text under the model.

    Returns ``key`` and: ``n_tokens`` (words and the end), ``n_known`` (those seen in
    training), ``base_score`` (under single-word frequencies, counts plus a half) and
    ``score`` (under pairs of words).  A null text counts as empty.  Rows that are equal
    in key and text come back once.  An empty model knows no words.
    """
    frequent = np.array(sorted(np.uint64(w % 2**64) for w in model.frequent), np.uint64)
    times = np.array([model.frequent[int(w.astype(np.int64))] for w in frequent], float)
    all_tokens, types, buckets = model.tokens, model.types, model.buckets
    ids = docs.select(F.col(key).alias("id"), F.xxhash64(text).alias("same"), F.col(text).alias("text"))
    schema = T.StructType([*ids.schema.fields[:2], *[T.StructField(c, T.LongType()) for c in ("n_tokens", "n_known")],
                           *[T.StructField(c, T.DoubleType()) for c in ("base_score", "score")]])
    spark, sums, n_parts = docs.sparkSession, None, 0
    for first, end in _parts(model):
        shared = spark.sparkContext.broadcast(_load(model, first, end))

        def score_part(batches: Iterator[pa.RecordBatch], shared=shared, first=first, end=end) -> Iterator[pa.RecordBatch]:
            part = shared.value
            for batch in batches:
                at = 0
                for group in common.text_groups(batch.column("text"), GROUP_BYTES):
                    tokens, pairs, lengths = _tokens(group)
                    place = _pair_buckets(tokens, pairs, buckets, frequent)
                    mine = np.flatnonzero((place >= first) & (place < end))
                    mine_tokens = tokens[mine]
                    counts = part.word_counts(mine_tokens)
                    if len(frequent):
                        which = np.minimum(np.searchsorted(frequent, mine_tokens), len(frequent) - 1)
                        counts = np.where(frequent[which] == mine_tokens, times[which], counts)
                    single = (counts + 0.5) / (all_tokens + 0.5 * (types + 1))
                    paired = np.log10(part.pair_counts(pairs[mine], place[mine]) + PRIOR * single) - np.log10(counts + PRIOR)
                    owner = np.repeat(np.arange(len(group)), lengths)[mine]
                    known, base, total = (np.bincount(owner, w, len(group)) for w in (counts > 0, np.log10(single), paired))
                    rows = batch.slice(at, len(group))
                    at += len(group)
                    yield pa.record_batch([rows.column("id"), rows.column("same"), pa.array(lengths), pa.array(known.astype(np.int64)),
                                           pa.array(base), pa.array(total)], schema.names)

        scored = common.stored(ids.mapInArrow(score_part, schema), "part-scores")
        shared.destroy()
        sums = scored if sums is None else sums.unionByName(scored)
        n_parts += 1
    # Each part has every row once, so the mean over a row's copies and parts, times the parts, is its sum.
    mean = {c: F.avg(c) * n_parts for c in ("n_known", "base_score", "score")}
    return sums.groupBy("id", "same").agg(
        F.first("n_tokens").alias("n_tokens"), F.round(mean["n_known"]).cast("long").alias("n_known"),
        mean["base_score"].alias("base_score"), mean["score"].alias("score")).drop("same").withColumnRenamed("id", key)


#: Of so many classes of documents, by a checksum of their id, one is held out from training.
CLASSES, HELD_OUT = 5, 1


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score all documents with a model that learns from four fifths of them."""
    docs = common.documents(spark, root, "doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % CLASSES == HELD_OUT
    model = train(docs.filter(~held_out))
    return score(docs, model).select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
                                     F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")
