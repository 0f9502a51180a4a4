"""The dataset manifest against a plain version, on rows made up for the test."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from riskbeam.llm import merkle


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(leaves: list[str]) -> list[list[str]]:
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append([sha("".join(levels[-1][i : i + 16])) for i in range(0, len(levels[-1]), 16)])
    return levels


def plain_path(levels: list[list[str]], at: int) -> list[tuple[str, str]]:
    path = []
    for level in levels[:-1]:
        first = at // 16 * 16
        path.append(("".join(level[first:at]), "".join(level[at + 1 : first + 16])))
        at //= 16
    return path


def manifest_rows(spark, rows: list[tuple]) -> dict:
    # The columns have the names that the operator uses itself.
    df = spark.createDataFrame(rows, "tree string, at long, path string").withColumn("row", merkle.row_digest("tree", "at", "path"))
    found = merkle.proofs(merkle.build(df, "tree", ["at"], "row", ["tree", "at", "path"]))
    found = found.withColumn("siblings", merkle.path_digest(F.col("path"))).withColumn("folded", merkle.folded(F.col("path"), F.col("leaf")))
    return [(tuple(r["row"]), r) for r in found.collect()]


def test_proofs_equal_those_of_a_plain_tree(spark):
    # Groups of 1, 16, 17, 300 and, to need three levels above the leaves, 4,100 rows; a null group and null texts.
    sizes = {None: 17, "": 1, "B": 16, "a": 300, "é": 4100}
    rows = [(g, i, None if i % 7 == 0 else f"{g} {i}") for g, n in sizes.items() for i in range(n)]
    value = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    trees = {g: plain_tree([sha("".join(map(value, row))) for row in rows if row[0] == g]) for g in sizes}
    top = plain_tree([trees[g][-1][0] for g in sizes])
    found = manifest_rows(spark, rows)
    assert len(found) == len(rows)
    for (group, at, _), row in found:
        path = plain_path(trees[group], at) + plain_path(top, list(sizes).index(group))
        assert row["leaf"] == trees[group][0][at]
        assert row["subroot"] == trees[group][-1][0]
        assert row["root"] == row["folded"] == top[-1][0]
        assert [tuple(level) for level in row["path"]] == path
        assert row["siblings"] == sha("".join(left + right for left, right in path))


def test_repeated_rows_have_places_of_their_own(spark):
    found = manifest_rows(spark, [("g", 1, "x")] * 3 + [("g", None, "")])
    assert len(found) == 4 and len({row["root"] for _, row in found}) == 1
    assert all(row["folded"] == row["root"] for _, row in found)


def test_changed_row_does_not_fit(spark):
    df = spark.range(40).select("id", F.lit("g").alias("g"), merkle.row_digest("id").alias("leaf"), merkle.row_digest(F.col("id") + 1).alias("other"))
    found = merkle.proofs(merkle.build(df, "g", ["id"], "leaf", ["id", "other"]))
    assert found.filter(merkle.folded(F.col("path"), F.col("row.other")) == F.col("root")).count() == 0


def test_empty_table_has_no_proofs(spark):
    assert manifest_rows(spark, []) == []


def test_moved_text_changes_the_digest(spark):
    df = spark.createDataFrame([("ab", "c"), ("a", "bc"), (None, "-"), ("-", None)], "x string, y string")
    assert df.select(merkle.row_digest("x", "y").alias("d")).distinct().count() == 4
