"""Delivered CSV lines: splitting, shape checks, typing, quarantine and CSV files.

Lines are split with one regular expression per line, inside the JVM: a field
is either a double-quoted run (``""`` inside it stands for one quote) or any
text up to the next comma.  Everything else is column expressions, so parsing
is a narrow, fully parallel projection over the lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskbeam import schema as S
from riskbeam.functions.expressions import is_decimal_text, is_integer_text

# One field per match: a quoted field that ends at a comma or the line's end, or the text up to the next comma.
# Runs between quotes are taken whole, so the match needs no stack for long fields.
FIELD_PATTERN = r'(?<=^|,)("[^"]*+(?:""[^"]*+)*+"(?=,|\z)|[^,]*+)'
QUOTED_PATTERN = r'^"[^"]*+(?:""[^"]*+)*+"\z'

FIELD_COUNT = len(S.LAYOUT)
KIND = {T.StringType: "string", T.IntegerType: "int", T.DoubleType: "double"}
SHAPES = ["blank", "header", "too_few", "too_many", "bad_number", "well_formed"]


def scan_text(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of a file, or of all files below a folder: ``file_name``, its path, and ``value``.

    Lines end at line feeds only.  As everywhere in Spark, files and folders whose names begin with ``_`` or ``.`` are left out.
    """
    lines = spark.read.option("recursiveFileLookup", True).option("lineSep", "\n").text(path)
    return lines.select(F.col("_metadata.file_path").alias("file_name"), "value")


def scan_csv(spark: SparkSession, path: str, schema: T.StructType | None = S.LAYOUT_SCHEMA,
             infer: bool = False) -> DataFrame:
    """Headerless CSV in the layout; a declared schema spares the extra pass that inference needs."""
    reader = spark.read.option("header", False).option("escape", '"')
    if infer or schema is None:
        return reader.option("inferSchema", True).csv(path)
    return reader.schema(schema).csv(path)


def name_columns(df: DataFrame, names: list[str] = S.LAYOUT_COLUMNS) -> DataFrame:
    """Name columns by position; a different column count is an error."""
    if len(df.columns) != len(names):
        raise ValueError(f"expected {len(names)} columns, got {len(df.columns)}")
    return df.toDF(*names)


def without_trailing_cr(value: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.when(value.endswith("\r"), value.substr(F.lit(1), F.length(value) - 1)).otherwise(value)


def unquote(field: Column) -> Column:
    """A quoted field without its enclosing quotes, doubled quotes made single; other fields unchanged."""
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(field.rlike(QUOTED_PATTERN), F.regexp_replace(inner, '""', '"')).otherwise(field)


def raw_fields(text: Column) -> Column:
    """Array of the line's fields as written, quoted fields still quoted."""
    return F.regexp_extract_all(text, F.lit(FIELD_PATTERN), F.lit(1))


def split_fields(text: Column) -> Column:
    """Array of the line's fields, quotes honoured and removed."""
    return F.transform(raw_fields(text), unquote)


def numeric_field(field: Column, dtype: T.DataType) -> tuple[Column, Column]:
    """(value, valid) of a numeric field: spaces around it ignored, empty is a valid NULL."""
    t = F.trim(field)
    if isinstance(dtype, T.IntegerType):
        ok = is_integer_text(t, 32)
        value = t.try_cast("int")
    else:
        ok = is_decimal_text(t)
        value = t.try_cast("double")
    empty = field.isNull() | (t == F.lit(""))
    return F.when(empty | ~ok, F.lit(None).cast(dtype)).otherwise(value), empty | ok


def parse_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """Lines with their shape, fields, first bad numeric column and typed layout values.

    Adds ``text`` (line without trailing CR), ``crlf``, ``n_fields``, ``shape``,
    ``reason`` and the 37 layout columns (meaningful only where the shape is ``well_formed``).
    """
    raw = F.col(value)
    text = without_trailing_cr(raw)
    staged = lines.withColumns({
        "text": text,
        "crlf": raw.endswith("\r"),
    })
    # The field arrays come out of generators, so filters on the shape are evaluated over the
    # arrays rather than rewritten into one copy of the split per reference.
    staged = staged.select("*", F.inline(F.array(F.struct(raw_fields(F.col("text")).alias("_r")))))
    staged = staged.select("*", F.inline(F.array(F.struct(F.transform("_r", unquote).alias("_f")))))
    staged = staged.withColumn("n_fields", F.size("_f"))

    typed: dict[str, Column] = {}
    for i, (name, dtype) in enumerate(S.LAYOUT):
        field = F.get(F.col("_f"), i)
        if isinstance(dtype, T.StringType):
            written = F.get(F.col("_r"), i)
            typed[name] = F.when(written == F.lit(""), F.lit(None).cast("string")).otherwise(field)
        else:
            typed[name] = numeric_field(field, dtype)[0]
    # The first numeric field that does not parse, found with one lambda over the fields.
    kinds = F.array(*[F.lit(KIND[type(t)]) for _, t in S.LAYOUT])
    names = F.array(*[F.lit(n) for n in S.LAYOUT_COLUMNS])

    def bad_name(x: Column, i: Column) -> Column:
        kind = F.get(kinds, i)
        ok = F.when(kind == F.lit("int"), numeric_field(x, T.IntegerType())[1]).when(
            kind == F.lit("double"), numeric_field(x, T.DoubleType())[1]).otherwise(F.lit(True))
        return F.when(~ok, F.get(names, i))

    first_bad = F.get(F.array_compact(F.transform(F.col("_f"), bad_name)), 0)
    shape = (
        F.when(F.col("text") == F.lit(""), F.lit("blank"))
        .when(F.get(F.col("_f"), 0) == F.lit("TARGET"), F.lit("header"))
        .when(F.col("n_fields") < FIELD_COUNT, F.lit("too_few"))
        .when(F.col("n_fields") > FIELD_COUNT, F.lit("too_many"))
        .when(F.col("_bad").isNotNull(), F.lit("bad_number"))
        .otherwise(F.lit("well_formed"))
    )
    staged = staged.select("*", F.inline(F.array(F.struct(first_bad.alias("_bad")))))
    staged = staged.withColumn("shape", shape).withColumn(
        "reason",
        F.when(F.col("shape") == "bad_number", F.concat(F.lit("bad_number:"), F.col("_bad")))
        .when(F.col("shape").isin("too_few", "too_many"), F.col("shape")),
    )
    return staged.withColumns(typed)


def typed_rows(parsed: DataFrame, keys: list[str] = ("file_name", "line_no")) -> DataFrame:
    """Well-formed lines in the layout's types, keyed by file and line."""
    return parsed.filter(F.col("shape") == "well_formed").select(*keys, *S.LAYOUT_COLUMNS)


def quarantined(parsed: DataFrame, keys: list[str] = ("file_name", "line_no")) -> DataFrame:
    """Malformed lines that are neither blank nor a header, with the reason."""
    return parsed.filter(F.col("reason").isNotNull()).select(*keys, "text", "reason")


def split_outcomes(parsed: DataFrame, keys: list[str] = ("file_name", "line_no")) -> DataFrame:
    """Typed and quarantined lines in one frame, told apart by ``outcome``; blank and header lines dropped.

    Writing this once, partitioned by ``outcome``, stores the typed table and
    the quarantine from a single parse of the lines.
    """
    outcome = F.when(F.col("shape") == "well_formed", F.lit("typed")).when(F.col("reason").isNotNull(),
                                                                          F.lit("quarantine"))
    return parsed.withColumn("outcome", outcome).filter(F.col("outcome").isNotNull()).select(
        *keys, *S.LAYOUT_COLUMNS, F.when(F.col("reason").isNotNull(), F.col("text")).alias("text"), "reason",
        "outcome")


def write_outcomes(parsed: DataFrame, path: str) -> None:
    keys = [c for c in KEY_SCHEMA.names if c in parsed.columns]
    split_outcomes(parsed, keys).write.partitionBy("outcome").parquet(path)


KEY_SCHEMA = T.StructType().add("file_name", "string").add("line_no", "long")
OUTCOME_SCHEMA = T.StructType([*KEY_SCHEMA.fields, *S.LAYOUT_SCHEMA.fields]).add("text", "string").add("reason", "string").add("outcome", "string")


def _read_outcome(spark: SparkSession, path: str, outcome: str) -> DataFrame:
    """One outcome of a written delivery; no rows if no line had it."""
    return spark.read.schema(OUTCOME_SCHEMA).parquet(path).filter(F.col("outcome") == outcome)


def read_typed(spark: SparkSession, path: str) -> DataFrame:
    return _read_outcome(spark, path, "typed").select(*KEY_SCHEMA.names, *S.LAYOUT_COLUMNS)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    return _read_outcome(spark, path, "quarantine").select(*KEY_SCHEMA.names, "text", "reason")


def shape_report(parsed: DataFrame) -> DataFrame:
    """Per file: lines, one count per shape and lines that ended in a carriage return."""
    return parsed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        *[F.count_if(F.col("shape") == s).alias(s) for s in SHAPES],
        F.count_if("crlf").alias("crlf"),
    )


def repeated_lines(lines: DataFrame) -> DataFrame:
    """Non-blank texts occurring on two or more lines of the same file."""
    text = without_trailing_cr(F.col("value"))
    return lines.select("file_name", "line_no", text.alias("value")).filter(F.col("value") != "").groupBy(
        "file_name", "value"
    ).agg(F.count(F.lit(1)).alias("occurrences"), F.min("line_no").alias("first_line_no")).filter(
        F.col("occurrences") >= 2
    )


RECORD_FIELDS = S.LAYOUT[:10]


def parse_records(lines: DataFrame, value: str = "value", sep: str = ",") -> DataFrame:
    """Split each line at every separator, quotes not special, and type its first ten fields.

    Missing or empty fields and numbers that do not parse as their type are NULL;
    later fields are ignored.  Every line gives a row.
    """
    parts = F.split(without_trailing_cr(F.col(value)), f"\\Q{sep}\\E", -1)
    cols = {}
    for i, (name, dtype) in enumerate(RECORD_FIELDS):
        field = F.get(parts, i)
        if isinstance(dtype, T.StringType):
            cols[name] = F.when(field != F.lit(""), field)
        else:
            cols[name] = numeric_field(field, dtype)[0]
    keep = [c for c in lines.columns if c != value]
    return lines.select(*keep, *[c.alias(n) for n, c in cols.items()])


def infer_types(parsed: DataFrame) -> DataFrame:
    """Narrowest type of each of the 37 positions over non-empty fields of 37-field lines.

    int when every field is an integer within 32 bits, bigint within 64 bits,
    double when every field is an integer or decimal, string otherwise or when
    the position has no non-empty field.
    """
    body = parsed.filter(~F.col("shape").isin("blank", "header") & (F.col("n_fields") == FIELD_COUNT))
    cells = body.select(F.posexplode("_f").alias("pos", "v")).filter(F.col("v") != "")
    stats = cells.groupBy("pos").agg(
        F.bool_and(is_integer_text(F.col("v"), 32)).alias("i32"),
        F.bool_and(is_integer_text(F.col("v"), 64)).alias("i64"),
        F.bool_and(is_integer_text(F.col("v"), 64) | F.col("v").rlike(r"^[+-]?[0-9]+$")
                   | is_decimal_text(F.col("v"))).alias("dbl"),
    )
    names = F.array(*[F.lit(n) for n in S.LAYOUT_COLUMNS])
    positions = parsed.sparkSession.range(FIELD_COUNT).select(F.col("id").cast("int").alias("pos"))
    inferred = F.when(F.col("i32"), "int").when(F.col("i64"), "bigint").when(F.col("dbl"), "double").otherwise(
        "string")
    return positions.join(F.broadcast(stats), "pos", "left").select(
        (F.col("pos") + 1).alias("position"),
        F.element_at(names, F.col("pos") + 1).alias("column_name"),
        F.coalesce(inferred, F.lit("string")).alias("inferred_type"),
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Headerless CSV: NULL as an empty field, empty text as \"\", quotes doubled, spaces kept."""
    (df.write
     .option("header", False)
     .option("quote", '"')
     .option("escape", '"')
     .option("nullValue", "")
     .option("emptyValue", '""')
     .option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False)
     .csv(path))


# What the reader makes of a quoted empty field, which it would otherwise take for NULL.
EMPTY_TEXT = "\u0001empty\u0001"


def read_layout_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read files from ``write_csv`` back without loss: NULL and empty text, line breaks, NaN and infinities.

    A line that does not parse raises an error when the rows are read.
    """
    rows = (spark.read.schema(S.LAYOUT_SCHEMA)
            .option("emptyValue", EMPTY_TEXT)
            .option("header", False)
            .option("quote", '"')
            .option("escape", '"')
            .option("multiLine", True)
            .option("lineSep", "\n")
            .option("nanValue", "NaN")
            .option("positiveInf", "Infinity")
            .option("negativeInf", "-Infinity")
            .option("mode", "FAILFAST")
            .csv(path))
    texts = [f.name for f in S.LAYOUT_SCHEMA.fields if isinstance(f.dataType, T.StringType)]
    return rows.withColumns({c: F.when(F.col(c) == EMPTY_TEXT, "").otherwise(F.col(c)) for c in texts})
