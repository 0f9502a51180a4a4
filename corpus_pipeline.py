"""Turn a document table into packed training sequences, stage by stage.

Each stage takes ``(spark, docs, root)``, where ``docs`` is what the stage
before it kept and ``root`` the folder of the source tables.  ``run`` applies
them all and stores every stage's result, so a failed run loses one stage.
An empty table passes every stage and stays empty.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskbeam.llm import common, mixing, packing, passages, quality, similar, tokens
from riskbeam.sources.tables import table_path

#: Documents that the quality model finds less likely to be good are rejected.
GOOD = 0.5


#: Columns of the document table; the stages read no others.
DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keeps_columns(stage: Stage) -> Stage:
    """Let a stage return the columns it was given, whatever further columns are called.

    Further columns get numbered names for the time of the stage, so that none
    meets a name that an operator uses.
    """

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
        numbered = {c: f"further_{i}" for i, c in enumerate(docs.columns) if c not in DOCUMENT_COLUMNS}
        kept = stage(spark, docs.withColumnsRenamed(numbered), root)
        return kept.select(*[F.col(numbered.get(c, c)).alias(c) for c in docs.columns])

    return run_stage


@keeps_columns
def keep_good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the quality model rejects; it learns from the labels of those it is given.

    Null and empty texts are scored like any other, equal texts get equal
    scores, and a score right at the threshold keeps the document.
    """
    model = quality.train_on_labels(docs, spark.read.parquet(table_path(root, "labels")))
    return docs.filter(quality.quality_score(model, "text") >= GOOD)


@keeps_columns
def keep_one_of_similar(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the first document of each group of similar ones.

    Repeated rows are similar; every null or empty text is a group of its own.
    """
    return similar.group_similar(docs).filter("_row = _group")


@keeps_columns
def cut_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages out that an earlier document has too, and count the characters again.

    A document of nothing but such passages goes; null and empty texts stay.
    """
    return passages.without_repeats(docs).withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


@keeps_columns
def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or leave out documents so that the sources meet their target weights; a row for each copy taken.

    A null source is a source of its own.  Repeated rows are taken alike.
    """
    sized = docs.withColumn("_words", mixing.word_count("text"))
    taken = mixing.mix(sized, "source", "_words", ["doc_id", "text"]).filter("copies > 0")
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), "copies")))


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Tokenize the mix and give every piece its training sequence and offset.

    A null or empty text is one end id.
    """
    return packing.pack(docs, tokens.default_tokenizer())


STAGES = [
    ("quality", keep_good_documents),
    ("near duplicates", keep_one_of_similar),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the document table of ``root`` and return the packed pieces."""
    docs = common.documents(spark, root)
    for name, stage in STAGES:
        docs = common.stored(stage(spark, docs, root), f"pipeline-{name.replace(' ', '-')}")
    return docs
