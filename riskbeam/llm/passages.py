"""Find passages of 50 words or more that repeat from document to document.

Passages are compared by their five-word shingles.  Under a hash function every
subsequence of a document has a smallest shingle, its min-hash.  The Cartesian
tree of the hashes groups subsequences that share it: each node is one compact
window, the stretch in which the node's shingle is the smallest.  Only nodes that
can hold a passage are kept, about two for each passage length.

Two documents that share a passage have windows of equal min-hash around it.
Every window is joined to the earliest document with its min-hash, so a passage
in a thousand documents gives a thousand links.  The stretches of each pair of
documents are then aligned, and what is not alike is dropped.

The earliest document may hold only a common phrase of a passage that later ones
share, or be less alike than they are.  All documents that met it there then meet
again, by the min-hashes of those shingles that the earlier document lacks.  Who
meets another unlike document there goes on without its phrases too, until nobody
meets anybody new.  Each meeting takes phrases away from a document, so they end,
and each gives one link for a document, however many share a phrase.  What is
still open after the second meeting also offers each 50 words by their exact hash,
so that exact copies meet whatever phrases were taken away from either.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from riskbeam import workspace
from riskbeam.llm import common

PASSAGE_WORDS = 50
PASSAGE_SHINGLES = PASSAGE_WORDS - common.SHINGLE_WORDS + 1
SIMILARITY = 0.8
#: Two passages of the least similarity share a min-hash with that probability, so three hashes miss 0.8 % of them.
HASHES = 3
#: What an earlier document lacks of two near copies may be a small part of them and less alike, which takes more hashes.
LACKING_HASHES = 8

WINDOW_SCHEMA = "doc long, signature long, first int, last int"
#: A passage with its ``original``; a window offered under its ``signature``, which may be that of the ``whole`` passage; or, with
#: neither, a phrase of an unlike earlier document, by the bytes where its first and last shingle begin.
FOUND_SCHEMA = "doc long, first int, last int, original long, signature long, whole boolean"
PHRASES = "array<struct<first:int,last:int>>"


def stretch_minima(hashes: np.ndarray, width: int) -> np.ndarray:
    """The smallest hash of every ``width`` items in a row, by the place where they begin."""
    span = 1
    while 2 * span <= width and len(hashes) > span:
        hashes, span = np.minimum(hashes[:-span], hashes[span:]), 2 * span
    rest = width - span
    return np.minimum(hashes[: max(len(hashes) - rest, 0)], hashes[rest:])


def stretch_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """One hash of every ``width`` items in a row, by the place where they begin."""
    join, span = lambda a, b: common.mix(common.mix(a, 60)[: len(b)] + b), 1
    while 2 * span <= width and len(hashes) > span:
        hashes, span = join(hashes, hashes[span:]), 2 * span
    return join(hashes, hashes[width - span :])


def whole_stretches(counts: np.ndarray, width: int) -> np.ndarray:
    """Places where ``width`` items of one sequence begin, for several sequences in a row."""
    room = np.maximum(counts - width + 1, 0)
    return np.arange(room.sum()) + np.repeat(np.cumsum(counts) - counts - (np.cumsum(room) - room), room)


def compact_windows(hashes: np.ndarray, begins: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows of the Cartesian trees of several sequences in which ``width`` items or more share their smallest hash.

    ``begins`` are the places where the stretches of ``width`` items begin that count.

    A node can hold ``width`` items just if it is the smallest of some, so the
    nodes are read off the minima of all stretches of that length.  Returns the
    smallest hash, the first item and the end of each window.
    """
    if not len(begins):
        return np.zeros(0, np.uint64), begins, begins
    least = stretch_minima(hashes, width)[begins]
    fresh = np.flatnonzero(np.concatenate([[True], (least[1:] != least[:-1]) | (np.diff(begins) > 1)]))
    return least[fresh], begins[fresh], begins[np.append(fresh[1:], len(begins)) - 1] + width


def _covered_bytes(words: common.Words, counts: np.ndarray, first: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The text of each window of shingles, and the bytes of that text where it begins and ends."""
    ends = np.cumsum(counts)
    own = np.searchsorted(ends, first, "right")
    to_word = words.firsts[own] - (ends - counts)[own]
    return own, words.starts[first + to_word], words.ends[end - 1 + to_word + common.SHINGLE_WORDS - 1]


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The signatures of all compact windows and the bytes of the text that each covers.

    Windows of one text with the same signature become one, from the first to the last.
    """
    for batch in batches:
        docs, at = batch.column(0).to_numpy(), 0
        for group in common.text_groups(batch.column(1)):
            words = common.hash_words(group)
            found, counts = common.shingles(words)
            begins = whole_stretches(counts, PASSAGE_SHINGLES)
            for seed in range(HASHES):
                signature, first, end = compact_windows(common.mix(found, seed + 1), begins, PASSAGE_SHINGLES)
                own, left, right = _covered_bytes(words, counts, first, end)
                order = np.lexsort([signature, own])
                own, signature = own[order], signature[order]
                fresh = np.flatnonzero(np.concatenate([[True], (np.diff(own) > 0) | (signature[1:] != signature[:-1])])[: len(own)])
                if len(fresh):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(docs[at + own[fresh]]), pa.array(signature[fresh].view(np.int64)),
                         pa.array(np.minimum.reduceat(left[order], fresh), pa.int32()), pa.array(np.maximum.reduceat(right[order], fresh), pa.int32())],
                        names=["doc", "signature", "first", "last"])
            at += len(group)


def alike_stretches(alike: np.ndarray, least: int, share: float) -> list[tuple[int, int]]:
    """Stretches of at least ``least`` items of which at least ``share`` are marked; they begin and end with a marked item."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], alike, [False]]).astype(np.int8)))
    kept: list[list[int]] = []
    for begin, end in zip(edges[::2].tolist(), edges[1::2].tolist()):
        kept.append([begin, end, end - begin])
        while len(kept) > 1 and kept[-2][2] + kept[-1][2] >= share * (kept[-1][1] - kept[-2][0]):
            _, end, marked = kept.pop()
            kept[-1][1:] = end, kept[-1][2] + marked
    return [(b, e) for b, e, _ in kept if e - b >= least]


def _open_places(counts: np.ndarray, others: np.ndarray, alike: np.ndarray, kept: np.ndarray, least: float) -> np.ndarray:
    """Where passages begin that share something with the earlier document, but are not a copy of it by themselves.

    Only texts whose signatures ``others`` have too can find another partner.
    """
    width = PASSAGE_SHINGLES
    begins = whole_stretches(counts, width)
    begins = begins[np.repeat(others, np.maximum(counts - width + 1, 0))]
    if not len(begins):
        return begins
    inside = lambda marks: (total := np.concatenate([[0], np.cumsum(marks)]))[begins + width] - total[begins]
    copied = alike[begins] & alike[begins + width - 1] & (inside(alike) >= least) & (inside(kept) == width)
    return begins[(inside(alike) > 0) & ~copied]


def _offered(mine: np.ndarray, met: np.ndarray, places: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Windows around the passages that begin at ``places``, by the min-hashes of the shingles that are not ``met`` yet."""
    none = np.uint64(2**64 - 1)
    for seed in range(LACKING_HASHES):
        signature, first, end = compact_windows(np.where(met, none, common.mix(mine, seed + 1)), places, PASSAGE_SHINGLES)
        some = signature != none
        yield signature[some], first[some], end[some]


def _in_phrases(phrases: pa.ListArray, own: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Whether the shingles that begin at the bytes ``begins`` of the texts ``own`` lie in one of the phrases of their text."""
    spans, text = phrases.flatten(), np.repeat(np.arange(len(phrases)), phrases.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
    place = lambda text, byte: text.astype(np.int64) << 32 | byte
    first, last = (np.sort(place(text, spans.field(f).to_numpy(zero_copy_only=False))) for f in ("first", "last"))
    at = place(own, begins)
    return np.searchsorted(first, at, "right") > np.searchsorted(last, at, "left")


def _runs(marks: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last items of all runs of marked items that belong to one text."""
    joined = marks[1:] & marks[:-1] & (own[1:] == own[:-1])
    return np.flatnonzero(marks & ~np.append(False, joined)[: len(marks)]), np.flatnonzero(marks & ~np.append(joined, False)[: len(marks)])


def _verified(batches: Iterator[pa.RecordBatch], whole: bool) -> Iterator[pa.RecordBatch]:
    """Keep what is alike in the two stretches of each pair, as bytes of the later document, and offer the passages left open.

    Two passages of equal length with a Jaccard similarity of s share the part 2s / (1 + s) of their shingles.
    """
    share = 2 * SIMILARITY / (1 + SIMILARITY)
    for batch in batches:
        at = 0
        for group in common.text_groups(batch.column("stretch").cast(pa.string())):
            some = batch.slice(at, len(group))
            at += len(group)
            words = common.hash_words(group)
            mine, counts = common.shingles(words)
            theirs, other = common.shingles(common.hash_words(some.column("other").cast(pa.string())))
            pair = lambda h, n: np.repeat(np.arange(len(n), dtype=np.uint64), n) << np.uint64(40) | h >> np.uint64(24)
            alike = np.isin(pair(mine, counts), pair(theirs, other))
            ends, spans, kept = np.cumsum(counts), [], np.zeros(len(alike), bool)
            for i in np.flatnonzero(np.add.reduceat(np.append(alike, False), np.minimum(ends - counts, len(alike)), dtype=np.int64) >= share * PASSAGE_SHINGLES):
                text = ends[i] - counts[i]
                for begin, end in alike_stretches(alike[text : ends[i]], PASSAGE_SHINGLES, share):
                    spans.append((text + begin, text + end))
                    kept[text + begin : text + end] = True

            def found(own: np.ndarray, left: np.ndarray, right: np.ndarray, signature: np.ndarray | None = None, copied=False, exact=False) -> pa.RecordBatch:
                offset, rows, none = some.column("first").to_numpy()[own], pa.array(own), pa.nulls(len(own), pa.int64())
                return pa.RecordBatch.from_arrays(
                    [some.column("doc").take(rows), pa.array(offset + left, pa.int32()), pa.array(offset + right, pa.int32()),
                     some.column("original").take(rows) if copied else none, none if signature is None else pa.array(signature.view(np.int64)),
                     pa.array(np.full(len(own), exact))],
                    names=["doc", "first", "last", "original", "signature", "whole"])

            if spans:
                yield found(*_covered_bytes(words, counts, *np.array(spans, np.int64).T), copied=True)
            others = some.column("others").to_numpy(zero_copy_only=False)
            places = _open_places(counts, others, alike, kept, share * PASSAGE_SHINGLES)
            if not len(places):
                continue
            every = np.arange(len(mine))
            own, left, _ = _covered_bytes(words, counts, every, every + 1)
            met = alike | _in_phrases(some.column("phrases"), own, some.column("first").to_numpy()[own] + left)
            for signature, first, end in _offered(mine, met, places):
                yield found(*_covered_bytes(words, counts, first, end), signature)
            if whole:
                yield found(*_covered_bytes(words, counts, places, places + PASSAGE_SHINGLES), stretch_hashes(mine, PASSAGE_SHINGLES)[places], exact=True)
            begins, ends = _runs(alike & np.isin(own, own[places]), own)
            yield found(own[begins], left[begins], left[ends])


def _meetings(windows: DataFrame) -> DataFrame:
    """For each signature of several documents, the window of the earliest one and whether more than one other has it."""
    earliest = windows.groupBy("signature").agg(F.min(F.struct("doc", "first", "last")).alias("met"), F.count("*").alias("docs"))
    return earliest.filter("docs > 1").select("signature", "met", (F.col("docs") > 2).alias("others"))


def _pairs(windows: DataFrame, earliest: DataFrame) -> DataFrame:
    """Each document with the earliest ones that its windows meet, and the stretches that these windows cover in both."""
    return (
        windows.join(earliest, "signature").filter("doc != met.doc").groupBy("doc", F.col("met.doc").alias("original"))
        .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.min("met.first").alias("other_first"), F.max("met.last").alias("other_last"),
             F.max("others").alias("others"))
    )


def _compared(pairs: DataFrame, texts: DataFrame, phrases: DataFrame | None = None, whole: bool = False) -> DataFrame:
    """Compare the stretches of all pairs: the passages found, and windows offered by what the earlier documents lack.

    ``phrases`` are those of unlike documents that each ``doc`` met before.
    With ``whole``, open passages are offered by their exact hash too.
    """
    # Both stretches of a pair are asked for at once, so that the texts are shuffled a single time.
    asked = pairs.select("doc", "original", "first", "others", F.explode(F.array(
        F.struct(F.col("doc").alias("of"), F.col("first").alias("begin"), F.col("last").alias("end")),
        F.struct(F.col("original").alias("of"), F.col("other_first").alias("begin"), F.col("other_last").alias("end")))).alias("part"))
    stretch = F.substring(F.encode("text", "utf-8"), F.col("part.begin") + 1, F.col("part.end") - F.col("part.begin"))
    known = texts.select(F.col("doc").alias("text_of"), "text")
    if phrases is None:
        known = known.withColumn("phrases", F.lit(None).cast(PHRASES))
    else:
        known = known.join(phrases.withColumnRenamed("doc", "text_of"), "text_of", "left")
    near = F.filter("phrases", lambda p: (p["last"] >= F.col("part.begin")) & (p["first"] < F.col("part.end")))
    cut = asked.join(known, F.col("part.of") == F.col("text_of")).select(
        "doc", "original", "first", "others", (F.col("part.of") == F.col("doc")).alias("own"), stretch.alias("stretch"), near.alias("phrases"))
    both = cut.groupBy("doc", "original", "first", "others").agg(
        F.max(F.when(F.col("own"), F.col("stretch"))).alias("stretch"), F.max(F.when(~F.col("own"), F.col("stretch"))).alias("other"),
        F.max(F.when(F.col("own"), F.col("phrases"))).alias("phrases"))
    return both.mapInArrow(partial(_verified, whole=whole), FOUND_SCHEMA)


def _equal_offers(offers: DataFrame) -> DataFrame:
    """Passages offered by several documents: the earliest has the original, and those of the others that overlap become one."""
    met = offers.groupBy("signature").agg(F.min("doc").alias("original"))
    copies = offers.join(met, "signature").filter("doc != original")
    inside = Window.partitionBy("doc", "original").orderBy("first", "last")
    apart = F.col("first") > F.max("last").over(inside.rowsBetween(Window.unboundedPreceding, -1))
    runs = copies.select("doc", "original", "first", "last", F.coalesce(apart, F.lit(True)).cast("int").alias("fresh"))
    return (
        runs.withColumn("run", F.sum("fresh").over(inside.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("doc", "original", "run").agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .select("doc", "first", "last", "original")
    )


def repeated_passages(texts: DataFrame) -> DataFrame:
    """Passages of later documents that are near copies of one in an earlier document.

    ``texts`` is a stored table with a unique long ``doc`` and a ``text``; a
    smaller ``doc`` is earlier.  Returns ``doc``, the bytes ``first`` to
    ``last`` (exclusive) of its text, and the earlier document ``original``.
    Repeats inside one document are left alone.  Texts that are null, empty or
    shorter than a passage have none.
    """
    spark = texts.sparkSession
    with workspace.passing_folder(spark, "compared-passages") as compared:
        with workspace.passing_folder(spark, "compact-windows") as met:
            windows = common.written(texts.select("doc", "text").mapInArrow(_windows, WINDOW_SCHEMA), f"{met}/windows")
            earliest = common.written(_meetings(windows), f"{met}/earliest")
            pairs = common.written(_pairs(windows, earliest), f"{compared}/pairs")
        rounds = [common.written(_compared(pairs, texts), f"{compared}/found")]
        while True:
            offers = rounds[-1].filter("signature IS NOT NULL AND NOT whole").select("doc", "signature", "first", "last")
            more = common.written(_pairs(offers, _meetings(offers)), f"{compared}/pairs-{len(rounds)}")
            if more.isEmpty():
                break
            met = reduce(DataFrame.union, rounds).filter("original IS NULL AND signature IS NULL")
            phrases = met.groupBy("doc").agg(F.sort_array(F.collect_set(F.struct("first", "last"))).alias("phrases"))
            phrases = phrases.select("doc", _merged("phrases").alias("phrases"))
            rounds.append(common.written(_compared(more, texts, phrases, whole=len(rounds) == 1), f"{compared}/found-{len(rounds)}"))
        found = reduce(DataFrame.union, rounds)
        copies = _equal_offers(found.filter("whole AND signature IS NOT NULL").select("doc", "signature", "first", "last"))
        passages = found.filter("original IS NOT NULL").select("doc", "first", "last", "original")
        return common.stored(passages.union(copies), "repeated-passages")


def _merged(spans: str):
    """Join overlapping spans of one text, which come sorted."""
    grown = lambda done, s: F.when(
        (F.size(done) > 0) & (F.element_at(done, -1)["last"] >= s["first"]),
        F.concat(F.slice(done, 1, F.size(done) - 1), F.array(F.struct(
            F.element_at(done, -1)["first"].alias("first"), F.greatest(F.element_at(done, -1)["last"], s["last"]).alias("last")))),
    ).otherwise(F.concat(done, F.array(s)))
    return F.aggregate(spans, F.array().cast("array<struct<first:int,last:int>>"), grown)


def without_repeats(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Cut passages that an earlier row has too out of the texts; all other columns stay.

    A row whose text had words and has none left is dropped; null and empty
    texts stay.  White space around a cut becomes one line break.  Of repeated
    rows the first one stays.  An empty table stays empty.
    """
    rows = common.stored(docs.withColumn("_doc", F.monotonically_increasing_id()), "numbered-documents")
    spans = repeated_passages(rows.select(F.col("_doc").alias("doc"), F.col(text_col).alias("text")))
    spans = spans.groupBy("doc").agg(F.sort_array(F.collect_set(F.struct("first", "last"))).alias("spans"))
    spans = common.stored(spans.select(F.col("doc").alias("_cut_doc"), _merged("spans").alias("_spans")), "passages-to-cut")

    @F.arrow_udf("string")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for text, gone in zip(texts.to_pylist(), spans.to_pylist()):
            if gone:
                data, at, kept = text.encode(), 0, []
                for span in [*gone, {"first": len(data), "last": 0}]:
                    kept.append(data[at : span["first"]].decode().strip())
                    at = span["last"]
                text = "\n".join(k for k in kept if k)
            out.append(text)
        return pa.array(out, pa.string())

    joined = rows.join(spans, F.col("_doc") == F.col("_cut_doc"), "left")
    joined = joined.withColumn(text_col, cut(text_col, "_spans"))
    return joined.filter(F.col("_spans").isNull() | (F.col(text_col) != "")).select(*docs.columns)


def repeated_document_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every passage of the document table that an earlier document has too, with both ids and the passage."""
    docs = common.documents(spark, root, "doc_id", "text").withColumn("doc", F.monotonically_increasing_id())
    docs = common.stored(docs, "numbered-documents")
    spans = repeated_passages(docs)
    part = F.substring(F.encode("text", "utf-8"), F.col("first") + 1, F.col("last") - F.col("first"))
    names = docs.select(F.col("doc").alias("original"), F.col("doc_id").alias("original_doc_id"))
    return spans.join(docs, "doc").join(names, "original").select(
        "doc_id", "original_doc_id", F.col("first").cast("long").alias("first_byte"), F.col("last").cast("long").alias("end_byte"),
        F.decode(part, "utf-8").alias("passage"))
