"""Reading folders of CSV files, and layouts by position."""

from __future__ import annotations

import os
import tempfile

import pytest

from riskbeam import schema as S
from riskbeam import workspace
from riskbeam.plans import delivery
from riskbeam.sources import csv_lines


def line(**fields) -> str:
    """A delivered line with the given fields; the others are empty."""
    return ",".join(fields.get(name, "") for name in S.LAYOUT_COLUMNS)


def folder_of(files: dict[str, bytes]) -> str:
    base = tempfile.mkdtemp(prefix="delivered-")
    for name, data in files.items():
        os.makedirs(os.path.dirname(f"{base}/{name}"), exist_ok=True)
        with open(f"{base}/{name}", "wb") as f:
            f.write(data)
    return base


def test_rows_do_not_depend_on_the_files(spark):
    # Made up for the test: good lines, one repeated, a header, a blank line, a bad number and a short line.
    good = [line(TARGET="1", ORGANIZATION_TYPE='"Trade, type é"'), line(AMT_CREDIT=" 5.5 "), line(AMT_CREDIT=" 5.5 ")]
    lines = [*good, ",".join(S.LAYOUT_COLUMNS), "", line(AMT_CREDIT="n/a"), "a,b"]
    one = folder_of({"all.csv": "".join(f"{text}\n" for text in lines).encode()})
    # The same lines in three files, two of them in subfolders, one with carriage returns and one without a last line feed.
    spread = folder_of({"x/y/1.csv": "\r\n".join(lines[:2]).encode() + b"\r\n", "x/2.txt": "\n".join(lines[2:5]).encode(), "3": "\n".join(lines[5:]).encode()})
    found = []
    for folder in (one, spread):
        out = workspace.fresh_folder(spark, "test-folder")
        got = delivery.load_csv_folder(spark, folder, out)
        assert got.columns == S.LAYOUT_COLUMNS
        found.append(sorted(map(repr, got.collect())))
        bad = csv_lines.read_quarantine(spark, out).collect()
        assert sorted((r.text, r.reason) for r in bad) == [(line(AMT_CREDIT="n/a"), "bad_number:AMT_CREDIT"), ("a,b", "too_few")]
        assert all(r.file_name.startswith("file:") for r in bad)
    assert found[0] == found[1] and len(found[0]) == 3


def test_line_feed_in_a_value_ends_the_line(spark):
    folder = folder_of({"a.csv": line(ORGANIZATION_TYPE='"two\nlines"').encode()})
    assert delivery.load_csv_folder(spark, folder, workspace.fresh_folder(spark, "test-folder")).count() == 0


def test_records_split_at_any_separator(spark):
    lines = spark.createDataFrame([("1|Cash|F|||2",)], "value string")
    got = csv_lines.parse_records(lines, sep="|").first()
    assert (got.TARGET, got.NAME_CONTRACT_TYPE, got.CODE_GENDER, got.CNT_CHILDREN) == (1, "Cash", "F", 2)


def test_declared_and_inferred_types(spark):
    folder = folder_of({"a.csv": f"{line(TARGET='1', AMT_CREDIT='2')}\n".encode()})
    declared = csv_lines.scan_csv(spark, folder)
    assert declared.schema == S.LAYOUT_SCHEMA and (declared.first().TARGET, declared.first().AMT_CREDIT) == (1, 2.0)
    inferred = csv_lines.name_columns(csv_lines.scan_csv(spark, folder, infer=True))
    assert inferred.columns == S.LAYOUT_COLUMNS and inferred.schema["AMT_CREDIT"].dataType.simpleString() == "int"
    with pytest.raises(ValueError):
        csv_lines.name_columns(declared.drop("TARGET"))


def test_passing_folder_is_removed_at_the_end(spark):
    with workspace.passing_folder(spark, "passing") as folder:
        spark.range(3).write.parquet(f"{folder}/rows")
        assert workspace.path_exists(spark, folder)
    assert not workspace.path_exists(spark, folder)
