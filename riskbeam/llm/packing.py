"""Pack documents into as few training sequences of a fixed length as possible.

The number of sequences is a cutting-stock problem over the histogram of piece
lengths.  Its configuration linear program, whose variables are the ways to
fill one sequence, is solved by multiplicative weights: every length has a
price, a knapsack over the prices finds the most valuable filling, that filling
is used, and the prices of what it packs go down.  Rounding the solution down
gives whole sequences; the few pieces left over are packed best-fit.

Only the histogram, with one count for each possible length, reaches the
driver.  Pieces get their places from their rank among pieces of equal length,
so no group of pieces is ever gathered.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from riskbeam.llm import common, tokens

SEQUENCE_IDS = 2048
END_ID = 0
ROUNDS = 200
TEXTS_AT_ONCE = 1000

Filling = tuple[tuple[int, int], ...]


def _most_valuable(prices: np.ndarray, lengths: np.ndarray, capacity: int) -> Filling:
    """The filling of one sequence with the largest total price, as (length, pieces) pairs; ``lengths`` ascend."""
    best, last = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(int(lengths[0]), capacity + 1):
        fit = lengths[: np.searchsorted(lengths, room, "right")]
        value = best[room - fit] + prices[: len(fit)]
        last[room] = value.argmax()
        best[room] = value[last[room]]
    room, filling = capacity, Counter()
    while last[room] >= 0:
        length = int(lengths[last[room]])
        filling[length] += 1
        room -= length
    return tuple(sorted(filling.items()))


def _fullest(left: Counter[int], capacity: int) -> Counter[int]:
    """Pieces of ``left`` whose lengths add up to as near ``capacity`` as any do; longer pieces are tried first."""
    reached, steps = 1, []
    within = (1 << capacity + 1) - 1
    for length in sorted((n for n in left if n <= capacity), reverse=True):
        for _ in range(min(left[length], capacity // length)):
            steps.append((length, reached))
            reached |= reached << length & within
            if reached >> capacity:
                break
        if reached >> capacity:
            break
    room, filling = reached.bit_length() - 1, Counter()
    for length, before in reversed(steps):
        if not before >> room & 1:
            filling[length] += 1
            room -= length
    return filling


def fill_sequences(histogram: dict[int, int], capacity: int = SEQUENCE_IDS, rounds: int = ROUNDS) -> list[tuple[Filling, int]]:
    """Fillings and how many sequences use each, so that every piece of ``histogram`` is packed exactly once."""
    left = Counter({length: n for length, n in histogram.items() if n > 0})
    plan: list[tuple[Filling, int]] = []
    if left[capacity]:
        plan.append((((capacity, 1),), left.pop(capacity)))
    left = +left
    if left:
        lengths = np.array(sorted(left))
        counts = np.array([left[n] for n in lengths.tolist()])
        place = {n: i for i, n in enumerate(lengths.tolist())}
        # A price starts a little above the share of a sequence that a long piece fills, so that long pieces, which are
        # the harder ones to place, are packed by the program and short ones remain to fill gaps.
        weights = (lengths / capacity) ** 1.1
        used: Counter[Filling] = Counter()
        packed = np.zeros(len(lengths))
        for _ in range(rounds):
            filling = _most_valuable(weights, lengths, capacity)
            at = np.array([place[n] for n, _ in filling])
            share = np.array([k for _, k in filling]) / counts[at]
            step = 1 / share.max()
            used[filling] += step
            packed[at] += step * share
            weights[at] *= np.exp(-0.5 * share / share.max())
            weights /= weights.max()
        # The fillings' lengths of use are scaled until they pack the histogram as often as it holds each piece.
        scale = 1 / packed[packed > 0].max()
        for filling, times in used.most_common():
            most = min(left[n] // k for n, k in filling)
            whole = min(int(times * scale), most)
            if whole:
                plan.append((filling, whole))
                left.subtract({n: k * whole for n, k in filling})
        plan += _fill_rest(+left, capacity)
    return plan


def _fill_rest(left: Counter[int], capacity: int) -> list[tuple[Filling, int]]:
    """Fill one sequence after another as full as the remaining lengths allow, repeating a filling while they last."""
    plan = []
    while left:
        # The longest piece goes first, since it is the hardest to place; the rest of the sequence is filled best.
        largest = max(left)
        left[largest] -= 1
        filling = _fullest(left, capacity - largest)
        filling[largest] += 1
        left[largest] += 1
        times = min(left[n] // k for n, k in filling.items())
        plan.append((tuple(filling.items()), times))
        left.subtract({n: k * times for n, k in filling.items()})
        left = +left
    return plan


def _places(plan: list[tuple[Filling, int]]) -> dict[str, np.ndarray]:
    """For each length and run of ranks, the sequences and the offset that those pieces get.

    The r-th piece of a run lies in sequence ``first + r // pieces``, after
    ``r % pieces`` others of its length.  There are as many runs as the plan
    has entries, which the histogram bounds, not the number of documents.
    """
    runs, first, ranks = [], 0, Counter()
    for filling, times in plan:
        offset = 0
        for length, pieces in filling:
            runs.append((length, ranks[length], first, pieces, offset))
            ranks[length] += pieces * times
            offset += length * pieces
        first += times
    runs.sort()
    length, rank, first, pieces, offset = np.array(runs, np.int64).reshape(-1, 5).T
    return {"length": length, "rank": rank, "first": first, "pieces": pieces, "offset": offset}


PIECE_SCHEMA = "part int, doc_id long, piece int, start long, length long, ids_crc32 long, rank_in_part long"


def _pieces(batches: Iterator[pa.RecordBatch], tokenizer: str, capacity: int, end_id: int) -> Iterator[pa.RecordBatch]:
    encode = tokens.encoder(tokenizer).encode
    end = np.array([end_id], "<u4").tobytes()
    part, seen = TaskContext.get().partitionId(), Counter()
    for batch in batches:
        for i in range(0, batch.num_rows, TEXTS_AT_ONCE):
            some = batch.slice(i, TEXTS_AT_ONCE)
            rows = []
            for doc_id, ids in zip(some.column(0).to_pylist(), encode(some.column(1).to_pylist())):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    cut = ids[at : at + 4 * capacity]
                    rows.append((part, doc_id, piece, at // 4, len(cut) // 4, zlib.crc32(cut), seen[len(cut) // 4]))
                    seen[len(cut) // 4] += 1
            kinds = [pa.int32(), pa.int64(), pa.int32(), *[pa.int64()] * 4]
            yield pa.RecordBatch.from_arrays(
                [pa.array(v, t) for v, t in zip(zip(*rows), kinds)],
                names=["part", "doc_id", "piece", "start", "length", "ids_crc32", "rank_in_part"])
        pa.default_memory_pool().release_unused()


def pack(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", capacity: int = SEQUENCE_IDS, end_id: int = END_ID) -> DataFrame:
    """Give every piece of every document a sequence and an offset in it.

    A document is its token ids and ``end_id``; only one longer than
    ``capacity`` is cut, into full pieces and a last one.  A null or empty text
    is the end id alone; a null or repeated document id is kept as it is; an
    empty table has no pieces; further columns are ignored.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    pieces = common.stored(rows.mapInArrow(lambda b: _pieces(b, tokenizer, capacity, end_id), PIECE_SCHEMA), "pieces")
    by_part = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    histogram = {r["length"]: r["n"] for r in by_part.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = spark.sparkContext.broadcast(_places(fill_sequences(histogram, capacity)))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = by_part.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = places.value
        top = int(at["rank"].max(initial=0)) + 1
        for batch in batches:
            if not batch.num_rows:
                continue
            rank, length = batch.column("rank").to_numpy(), batch.column("length").to_numpy()
            # Runs are sorted by length and first rank: the last run that begins at or before a rank holds it.
            run = np.searchsorted(at["length"] * top + at["rank"], length * top + np.minimum(rank, top - 1), "right") - 1
            row = rank - at["rank"][run]
            sequence = at["first"][run] + row // at["pieces"][run]
            offset = at["offset"][run] + row % at["pieces"][run] * length
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(sequence), pa.array(offset)], names=[*batch.schema.names[:-1], "sequence_id", "offset"])

    ranked = pieces.join(offsets, ["length", "part"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("rank_in_part") + F.col("before")).alias("rank"))
    return ranked.mapInArrow(placed, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Pack the whole document table into sequences of 2,048 ids."""
    return pack(common.documents(spark, root, "doc_id", "text"), tokens.default_tokenizer())
