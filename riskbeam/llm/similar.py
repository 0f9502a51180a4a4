"""Find all pairs of similar documents with a chosen-path join, and the groups they form.

Documents are compared by the Jaccard similarity of their sets of five-word
shingles.  The join splits the sets into buckets: each bucket samples a few
positions of the sets' min-hash sketches, and sets that agree in such a token
meet again in a smaller bucket.  Small buckets are compared by sketch.  Large
ones are split further, unless nearly all their sets look like the first one.
Independent runs repeat it until a pair at the threshold is missed less often
than once in a thousand.

What meets there only has to be a superset.  It forms loose groups, and inside
each of them every two sets are compared exactly, in blocks of bounded size.
So links are counted once and never written pair by pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskbeam.llm import common
from riskbeam.llm.components import connected_components, smallest_labels

SIMILARITY = 0.8
SKETCH = 64
RUNS = 10
#: Buckets of up to so many sets are compared, larger ones split.
SMALL_BUCKET = 512
#: Sets that still share a bucket after so many splits count as meeting.
DEEPEST = 6
#: Four standard deviations of a sketch's estimate below the threshold.
LOOSE = SIMILARITY - 4 * (SIMILARITY * (1 - SIMILARITY) / SKETCH) ** 0.5
#: Sets and shingles that one task compares at once.
BLOCK_SETS, BLOCK_SHINGLES = 1024, 1 << 20
COLUMNS_AT_ONCE = 4096

SIGNED = "_set long, _size long, _sketch binary, _buckets array<long>"
_ODD = np.random.default_rng(5).integers(1, 1 << 62, SKETCH, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of every text as sorted 32-bit hashes, and their count."""
    found, counts = common.shingles(common.hash_words(texts))
    text = np.repeat(np.arange(len(texts), dtype=np.uint64), counts)
    keys = np.unique(text << np.uint64(32) | found >> np.uint64(32))
    return keys.astype(np.uint32), np.bincount((keys >> np.uint64(32)).astype(np.int64), minlength=len(texts))


def sketches(sets: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Min-hash sketches of non-empty sets, one row each."""
    begins = np.cumsum(counts) - counts
    out = np.empty((len(counts), SKETCH), np.uint32)
    spread = common.mix(sets.astype(np.uint64))
    for i, odd in enumerate(_ODD):
        out[:, i] = np.minimum.reduceat(spread * odd, begins) >> np.uint64(32)
    return out


def child_buckets(buckets: np.ndarray, sketch: np.ndarray, run: bool = False) -> list[np.ndarray]:
    """The buckets into which each set goes from its bucket.

    A bucket samples every sketch position with probability 1 / (threshold *
    positions), so that a pair at the threshold stays together in one child on
    average; a set goes on with its tokens at these positions.  The first split
    of a ``run`` samples one position at least.
    """
    draws = common.mix(buckets[:, None] + common.mix(np.arange(SKETCH, dtype=np.uint64))[None, :])
    chosen = draws < np.uint64(int(2**64 / (SIMILARITY * SKETCH)))
    if run:
        chosen[np.arange(len(draws)), draws.argmin(1)] = True
    children = common.mix(draws ^ common.mix(sketch.astype(np.uint64)))
    ends = np.cumsum(chosen.sum(1))
    return np.split(children[chosen].view(np.int64), ends[:-1])


def _signed(batches: Iterator[pa.RecordBatch], text: str) -> Iterator[pa.RecordBatch]:
    """Add to rows the key of their shingle set, its size, its sketch and the buckets of the first split."""
    roots = common.mix(np.arange(RUNS, dtype=np.uint64), 99)
    for batch in batches:
        at = 0
        for group in common.text_groups(batch.column(text)):
            sets, counts = shingle_sets(group)
            full = np.flatnonzero(counts)
            keys = np.zeros(len(group), np.uint64)
            sketch, buckets = [b""] * len(group), [[]] * len(group)
            if len(full):
                begins = (np.cumsum(counts) - counts)[full]
                keys[full] = np.add.reduceat(common.mix(sets.astype(np.uint64), 3), begins)
                rows = sketches(sets, counts[full])
                split = [child_buckets(np.full(len(full), root), rows, run=True) for root in roots]
                for i, row in enumerate(full):
                    sketch[row] = rows[i].tobytes()
                    buckets[row] = np.concatenate([s[i] for s in split])
            yield pa.RecordBatch.from_arrays(
                [*batch.slice(at, len(group)).columns, pa.array(keys.view(np.int64)), pa.array(counts), pa.array(sketch, pa.binary()),
                 pa.array(buckets, pa.list_(pa.int64()))],
                names=[*batch.schema.names, "_set", "_size", "_sketch", "_buckets"])
            at += len(group)


def _with_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the last column, the text, by the text's distinct shingles."""
    for batch in batches:
        at = 0
        for group in common.text_groups(batch.column("text")):
            sets, counts = shingle_sets(group)
            found = [sets[e - n : e].tobytes() for e, n in zip(np.cumsum(counts), counts)]
            yield pa.RecordBatch.from_arrays(
                [*batch.slice(at, len(group)).columns[:-1], pa.array(found, pa.binary())], names=[*batch.schema.names[:-1], "shingles"])
            at += len(group)


def _beside_first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each bucket of a batch, how many of its sets there don't look similar to the bucket's first set."""
    for batch in batches:
        if batch.num_rows:
            alike = (common.matrix(batch.column("sketch"), "<u4") == common.matrix(batch.column("first_sketch"), "<u4")).mean(1) >= LOOSE
            buckets, place = np.unique(batch.column("bucket").to_numpy(), return_inverse=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(buckets), pa.array(np.bincount(place, ~alike).astype(np.int64))], names=["bucket", "others"])


def _meeting(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link the sets of each bucket whose sketches look similar: every set to the first of its group."""
    for table in common.whole_groups(batches, "bucket"):
        bucket, nodes, sketch = table["bucket"].to_numpy(), table["node"].to_numpy(), common.matrix(table["sketch"], "<u4")
        label = np.arange(len(nodes))
        # Rows at a fixed distance are compared all at once; a small bucket bounds the distance.
        pairs = []
        for gap in range(1, SMALL_BUCKET):
            left = np.flatnonzero(bucket[gap:] == bucket[:-gap])
            if not len(left):
                break
            left = left[(sketch[left] == sketch[left + gap]).mean(1) >= LOOSE]
            pairs.append(np.stack([left, left + gap]))
        left, right = np.concatenate(pairs, 1) if pairs else np.zeros((2, 0), int)
        label = smallest_labels(label, left, right)
        linked = label != np.arange(len(nodes))
        yield pa.RecordBatch.from_arrays([pa.array(nodes[linked]), pa.array(nodes[label[linked]])], names=["a", "b"])


def _loose_links(sets: DataFrame, sketch: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that join all sets which a chosen-path join brings together."""
    met = None
    rows = sets.select("node", F.explode("buckets").alias("bucket"))
    for depth in range(DEEPEST + 1):
        sizes = rows.groupBy("bucket").agg(F.count("*").alias("n"), F.min("node").alias("first")).filter("n > 1")
        rows = common.stored(rows.join(sizes, "bucket").join(sketch, "node"), "buckets")
        small = rows.filter(F.col("n") <= SMALL_BUCKET).select("bucket", "node", "sketch")
        found = small.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_meeting, "a long, b long")
        # A large bucket whose sets nearly all look similar to its first one is a group already; the few others join it
        # and are compared with it exactly.  Any other large bucket is split.
        large = rows.filter(F.col("n") > SMALL_BUCKET)
        firsts = large.filter("node = first").select("bucket", F.col("sketch").alias("first_sketch"))
        beside = large.select("bucket", "sketch").join(firsts, "bucket").mapInArrow(_beside_first, "bucket long, others long")
        buckets = common.stored(beside.groupBy("bucket").agg(F.sum("others").alias("others")), "large-buckets")
        mixed = buckets.filter(F.col("others") > SMALL_BUCKET)
        last = depth == DEEPEST or mixed.isEmpty()
        done = large if last else large.join(buckets.filter(F.col("others") <= SMALL_BUCKET), "bucket", "left_semi")
        found = common.stored(found.union(done.select(F.col("node").alias("a"), F.col("first").alias("b"))).distinct(), "links")
        met = found if met is None else met.union(found)
        if last:
            return met
        # A set's sketch serves all of its buckets at once.
        deeper = large.join(mixed, "bucket", "left_semi").groupBy("node").agg(
            F.collect_list("bucket").alias("buckets"), F.any_value("sketch").alias("sketch"))
        rows = common.stored(
            deeper.mapInArrow(_split, "node long, buckets array<long>").select("node", F.explode("buckets").alias("bucket")), "buckets")


def _split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the buckets of each set by all the buckets into which it goes from them."""
    for batch in batches:
        if batch.num_rows:
            counts = pc.list_value_length(batch.column("buckets")).to_numpy()
            sketch = np.repeat(common.matrix(batch.column("sketch"), "<u4"), counts, axis=0)
            children = child_buckets(batch.column("buckets").flatten().to_numpy().view(np.uint64), sketch)
            ends = np.cumsum([0, *map(len, children)])[np.append(0, np.cumsum(counts))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("node"), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(children)))],
                names=["node", "buckets"])


def _common_counts(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many shingles each set of one side shares with each of the other."""
    total = np.zeros((len(left), len(right)), np.float32)
    a, b = np.concatenate(left), np.concatenate(right)
    row, column = (np.repeat(np.arange(len(s)), [len(x) for x in s]) for s in (left, right))
    shared = np.intersect1d(a, b)
    at, to = np.searchsorted(shared, a), np.searchsorted(shared, b)
    hit_a, hit_b = shared[np.minimum(at, len(shared) - 1)] == a if len(shared) else [], shared[np.minimum(to, len(shared) - 1)] == b if len(shared) else []
    at, row, to, column = at[hit_a], row[hit_a], to[hit_b], column[hit_b]
    for begin in range(0, len(shared), COLUMNS_AT_ONCE):
        end = min(begin + COLUMNS_AT_ONCE, len(shared))
        x, y = np.zeros((len(left), end - begin), np.float32), np.zeros((len(right), end - begin), np.float32)
        here, there = (at >= begin) & (at < end), (to >= begin) & (to < end)
        x[row[here], at[here] - begin] = 1
        y[column[there], to[there] - begin] = 1
        total += x @ y.T
    return total


def _compare(group: pd.DataFrame) -> pd.DataFrame:
    """Count the links of every set in its loose group, and label it with the first set it is linked to."""
    out = []
    for (_, i, j), some in group.groupby(["loose", "i", "j"], sort=False):
        some = some.sort_values("node")
        left, right = (some, some) if i == j else (some[some["own"] == i], some[some["own"] == j])
        if not len(left) or not len(right):
            continue
        x, y = ([np.frombuffer(s, "<u4") for s in side["shingles"]] for side in (left, right))
        both = _common_counts(x, y)
        sizes = np.array([len(s) for s in x])[:, None] + np.array([len(s) for s in y])[None, :]
        alike = both >= SIMILARITY * (sizes - both) - 1e-3
        if i == j:
            np.fill_diagonal(alike, False)
        nodes = np.concatenate([left["node"], right["node"]]) if i != j else left["node"].to_numpy()
        a, b = np.nonzero(alike)
        order = np.argsort(nodes, kind="stable")
        place = np.empty(len(nodes), int)
        place[order] = np.arange(len(nodes))
        label = smallest_labels(np.arange(len(nodes)), place[a], place[b + (len(left) if i != j else 0)])
        weight = lambda side: side["copies"].to_numpy(float)
        links = alike @ weight(right)
        if i != j:
            links = np.concatenate([links, weight(left) @ alike])
        out.append(pd.DataFrame({"node": nodes, "links": links.astype(int), "label": nodes[order][label[place]]}))
    return pd.concat(out) if out else pd.DataFrame({"node": [], "links": [], "label": []})


def _exact_links(sets: DataFrame, texts: DataFrame, loose: DataFrame) -> DataFrame:
    """For the sets of every loose group: ``node``, ``links`` and the exact group ``label``."""
    members = sets.select("node", "size", "copies").join(loose.withColumnRenamed("root", "loose"), "node")
    groups = members.groupBy("loose").agg(F.count("*").alias("m"), F.sum("size").alias("total"))
    groups = groups.withColumn("blocks", F.greatest(F.ceil(F.col("m") / BLOCK_SETS), F.ceil(F.col("total") / BLOCK_SHINGLES)).cast("int"))
    members = common.stored(members.join(groups, "loose"), "loose-groups")
    shingles = members.agg(F.sum("size")).first()[0] or 0
    tasks = int(shingles // BLOCK_SHINGLES) + 1
    # Block i meets block j in the task (i, j); groups of one block share tasks.
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    with_texts = members.withColumn("own", own).join(texts, "node").select("node", "copies", "loose", "blocks", "own", "text")
    placed = (
        with_texts.mapInArrow(_with_shingles, "node long, copies long, loose long, blocks int, own int, shingles binary")
        .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns({"i": F.least("own", "with"), "j": F.greatest("own", "with")})
        .withColumn("task", F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("loose"), F.lit(tasks))).otherwise(F.xxhash64("loose", "i", "j")))
    )
    compared = common.stored(
        placed.select("task", "loose", "i", "j", "own", "node", "copies", "shingles").groupBy("task")
        .applyInPandas(_compare, "node long, links long, label long"), "compared")
    totals = compared.groupBy("node").agg(F.sum("links").alias("links"), F.min("label").alias("label"))
    split = members.filter("blocks > 1").select("node")
    joined = connected_components(compared.join(split, "node", "left_semi").select(F.col("node").alias("a"), F.col("label").alias("b")))
    return totals.join(joined, "node", "left").select("node", "links", F.coalesce("root", "label").alias("label"))


def group_similar(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Every row with the group of similar documents it belongs to.

    Adds ``_row``, a number of the row; ``_group``, the number of the group's
    first row; and ``_links``, the number of other rows whose similarity is 0.8
    or more.  Groups are connected by such links.  Rows with equal sets of
    shingles are alike; a text under five words is one shingle; null and empty
    texts have no links and are groups of their own.  An empty table stays
    empty, and all columns are kept.
    """
    docs = docs.drop("_row", "_group", "_links")
    numbered = docs.withColumn("_row", F.monotonically_increasing_id())
    schema = T.StructType([*numbered.schema.fields, *T.StructType.fromDDL(SIGNED).fields])
    rows = common.stored(numbered.mapInArrow(lambda b: _signed(b, text_col), schema), "shingle-sets")
    first = rows.filter("_size > 0").groupBy("_set").agg(F.min("_row").alias("node"), F.count("*").alias("copies"))
    first = common.stored(first, "distinct-sets")
    of_row = lambda column, name: rows.select(F.col("_row").alias("node"), F.col(column).alias(name))
    sets = rows.select(F.col("_row").alias("node"), F.col("_size").alias("size"), F.col("_buckets").alias("buckets")).join(
        first.select("node", "copies"), "node")
    loose = connected_components(_loose_links(sets, of_row("_sketch", "sketch")))
    exact = _exact_links(sets, of_row(text_col, "text"), loose)
    known = first.join(exact, "node", "left").select(
        F.col("_set").alias("_key"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("_links"), F.coalesce("label", "node").alias("_group"))
    known = common.stored(known, "set-groups")
    own = rows.select(*docs.columns, "_row", F.when(F.col("_size") > 0, F.col("_set")).alias("_set"))
    return own.join(known, F.col("_set") == F.col("_key"), "left").select(
        *docs.columns, "_row", F.coalesce("_group", "_row").alias("_group"), F.coalesce("_links", F.lit(0)).alias("_links"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with ``class_id``, the smallest id of its group of similar documents, and its number of links."""
    rows = common.stored(group_similar(common.documents(spark, root, "doc_id", "text")).drop("text"), "similar-documents")
    names = rows.groupBy("_group").agg(F.min("doc_id").alias("class_id"), F.count("*").alias("class_size"))
    return rows.join(names, "_group").select("doc_id", "class_id", F.col("_links").alias("n_links"), "class_size")
