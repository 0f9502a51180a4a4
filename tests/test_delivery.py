"""CSV line jobs against a plain-Python reading of the same lines."""

from __future__ import annotations

import re

import duckdb
import pytest

from riskbeam import schema as S
from riskbeam.plans import delivery
from riskbeam.sources import csv_lines
from tests.compare import assert_same, normalized

INT_RE = re.compile(r"^[+-]?[0-9]+$")
DEC_RE = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def py_fields(text: str) -> list[str]:
    """Split one line: a field starting with a quote runs to its closing quote."""
    out, i, n = [], 0, len(text)
    while True:
        if i < n and text[i] == '"':
            j = i + 1
            while True:
                k = text.find('"', j)
                if k == -1:
                    break
                if k + 1 < n and text[k + 1] == '"':
                    j = k + 2
                    continue
                break
            if k != -1:
                out.append(text[i + 1:k].replace('""', '"'))
                nxt = text.find(",", k + 1)
                if nxt == -1:
                    return out
                i = nxt + 1
                continue
        nxt = text.find(",", i)
        if nxt == -1:
            out.append(text[i:])
            return out
        out.append(text[i:nxt])
        i = nxt + 1


def py_number(field: str, kind):
    t = field.strip(" ")
    if t == "":
        return True, None
    if kind == "int":
        if INT_RE.match(t) and -2**31 <= int(t) < 2**31:
            return True, int(t)
        return False, None
    if DEC_RE.match(t):
        return True, float(t)
    return False, None


def py_parse(text: str):
    if text.endswith("\r"):
        text = text[:-1]
    if text == "":
        return "blank", None
    f = py_fields(text)
    if f[0] == "TARGET":
        return "header", None
    if len(f) < 37:
        return "too_few", None
    if len(f) > 37:
        return "too_many", None
    row = []
    for (name, dtype), v in zip(S.LAYOUT, f):
        kind = dtype.simpleString()
        if kind == "string":
            row.append(None if v == "" else v)
        else:
            ok, val = py_number(v, kind)
            if not ok:
                return "bad_number", None
            row.append(val)
    return "well_formed", row


@pytest.mark.parametrize("which", ["small", "odd"])
def test_load_matches_python(spark, request, which):
    root = request.getfixturevalue(which)
    raw = duckdb.sql(f"SELECT file_name, line_no, value FROM '{root}/application_lines.parquet'").fetchall()
    want = []
    for fn, ln, v in raw:
        shape, row = py_parse(v)
        if shape == "well_formed":
            want.append((fn, ln, *row))
    got = delivery.load_application_csv(spark, root).collect()
    assert normalized(got) == normalized(want)


def test_shapes_match_python(spark, small):
    raw = duckdb.sql(f"SELECT file_name, value FROM '{small}/application_lines.parquet'").fetchall()
    counts = {}
    for fn, v in raw:
        c = counts.setdefault(fn, dict.fromkeys(csv_lines.SHAPES, 0) | {"lines": 0, "crlf": 0})
        c[py_parse(v)[0]] += 1
        c["lines"] += 1
        c["crlf"] += v.endswith("\r")
    want = [(fn, c["lines"], *[c[s] for s in csv_lines.SHAPES], c["crlf"]) for fn, c in counts.items()]
    got = delivery.line_shape_report(spark, small).collect()
    assert normalized(got) == normalized(want)


def test_quoted_fields_and_edge_lines(spark):
    # Hand-made lines: a quoted comma, doubled quotes, a CR ending, a header and a blank line.
    rows = [("f", 1, 'a,"b,c",,"x""y",""'), ("f", 2, "TARGET,x"), ("f", 3, ""), ("f", 4, "1,2\r")]
    df = spark.createDataFrame(rows, "file_name string, line_no long, value string")
    got = {r.line_no: (list(r._f), r.shape, r.crlf) for r in csv_lines.parse_lines(df).collect()}
    assert got[1] == (["a", "b,c", "", 'x"y', ""], "too_few", False)
    assert got[2][1] == "header"
    assert got[3][1] == "blank"
    assert got[4] == (["1", "2"], "too_few", True)
    assert py_fields('a,"b,c",,"x""y",""') == ["a", "b,c", "", 'x"y', ""]


def test_records_split_every_comma(spark):
    rows = [("f", 1, '1,Cash,F,N,Y,2,100.0,"5,0",7.5,Working,extra'), ("f", 2, " 1 ,,M"), ("f", 3, "x,,,,,n/a")]
    df = spark.createDataFrame(rows, "file_name string, line_no long, value string")
    got = {r.line_no: r for r in csv_lines.parse_records(df).collect()}
    assert got[1].AMT_CREDIT is None and got[1].AMT_ANNUITY is None and got[1].NAME_INCOME_TYPE == "7.5"
    assert got[2].TARGET == 1 and got[2].NAME_CONTRACT_TYPE is None and got[2].CODE_GENDER == "M"
    assert got[3].TARGET is None and got[3].CNT_CHILDREN is None and got[3].AMT_INCOME_TOTAL is None


def test_export_round_trip(spark, odd):
    back = delivery.export_applications_csv(spark, odd)
    want = duckdb.sql(f"SELECT DISTINCT {', '.join(S.LAYOUT_COLUMNS)} FROM '{odd}/loan_applications.parquet'"
                      ).fetchall()
    assert normalized(back.collect(), 17) == normalized(want, 17)


def test_repeated_lines_sql(spark, odd):
    assert_same(delivery.repeated_line_report(spark, odd), odd, delivery.REPEATED_LINE_REPORT_SQL)


def test_inferred_types(spark, small):
    got = {r.position: r.inferred_type for r in delivery.infer_csv_column_types(spark, small).collect()}
    assert len(got) == 37
    assert set(got.values()) <= {"int", "bigint", "double", "string"}
    assert got[2] == "string"


def test_csv_round_trip_keeps_edge_text(spark, tmp_path):
    # Made-up rows: empty text, NULL, quotes, commas, spaces and a non-breaking space.
    texts = ["", None, 'say "hi"', "a, b", "  padded ", "non breaking"]
    base = {c: (1 if t.simpleString() == "int" else 0.1 if t.simpleString() == "double" else "x")
            for c, t in S.LAYOUT}
    rows = [tuple(dict(base, ORGANIZATION_TYPE=t, AMT_CREDIT=1e-7 * (i + 1))[c] for c in S.LAYOUT_COLUMNS)
            for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, S.LAYOUT_SCHEMA)
    out = str(tmp_path / "export")
    csv_lines.write_csv(df, out)
    back = csv_lines.read_layout_csv(spark, out)
    assert normalized(back.collect(), 17) == normalized(df.collect(), 17)
