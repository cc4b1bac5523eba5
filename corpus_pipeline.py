"""Preparation of a training corpus: from raw documents to packed token sequences.

``run(spark, folder)`` applies the stages in order to the documents table in ``folder``. Each stage gets the documents that
the one before it kept, reads them back from a written table, and returns documents with the same columns;
the last returns where each piece of a document lies in the training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlog.llm.language_id import UNKNOWN, identify_language, train_language_model
from chainlog.llm.line_dedup import drop_repeated_lines
from chainlog.llm.queries import pack_documents
from chainlog.llm.secret_scan import find_secrets, redacted, without_private_keys
from chainlog.llm.simhash import near_duplicates
from chainlog.session import materialize

WORKED_ON = ("doc_id", "text", "lang")


def _sealed(documents: DataFrame) -> DataFrame:
    """The columns that operators work on, and the others as one, which no name of an operator's own columns can hit."""
    others = [c for c in documents.columns if c not in WORKED_ON]
    sealed = F.struct(*others) if others else F.struct(F.lit(None).alias("nothing"))
    return documents.select(*(c for c in documents.columns if c in WORKED_ON), sealed.alias("sealed"))


def _opened(changed: DataFrame, documents: DataFrame) -> DataFrame:
    """``changed`` with the columns of ``documents`` again."""
    return changed.select(*(F.col(c if c in WORKED_ON else f"sealed.`{c}`").alias(c) for c in documents.columns))


def _counted(changed: DataFrame) -> DataFrame:
    """``changed`` with ``n_chars``, where there is one, counted anew."""
    return changed.select(*(F.length("text").cast(kind).alias(c) if c == "n_chars" else F.col(c) for c, kind in changed.dtypes))


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which no language can be told: those without a letter.

    Where no language could be learned, as from a table without labels, the others stay all the same.
    """
    found = identify_language(_sealed(docs), train_language_model(docs))
    return _opened(found.where((F.col("lang_pred") != UNKNOWN) | F.col("text").rlike(r"\p{L}")), docs)


def drop_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out lines that an earlier document holds.

    Private keys are hidden first: all share their heading, and without it the lines of a key are not found any more.
    """
    kept = drop_repeated_lines(_sealed(docs).withColumn("text", without_private_keys("text")))
    return _counted(_opened(kept, docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates.

    Of rows with the same doc_id, one stays at most. Rows without a doc_id are not compared with others and all stay.
    """
    known = _sealed(docs.where(F.col("doc_id").isNotNull())).withColumn("content", F.xxhash64("text"))
    groups = near_duplicates(known.select(F.struct("doc_id", "content").alias("row_key"), "text"), key="row_key")
    first = materialize(
        groups.where(F.col("row_key") == F.col("component_id"))
        .groupBy("row_key.doc_id")
        .agg(F.min("row_key.content").alias("content"), F.count(F.lit(1)).alias("n_rows")),
        "first-documents",
    )
    alone, repeated = (
        _opened(known.join(first.where(n), ["doc_id", "content"], "left_semi"), docs) for n in ("n_rows = 1", "n_rows > 1")
    )
    return alone.union(repeated.dropDuplicates(["doc_id"])).union(docs.where(F.col("doc_id").isNull()))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put a mark in the place of every secret."""
    found = find_secrets(_sealed(docs))
    return _counted(_opened(found.withColumn("text", redacted("text", "secrets")), docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences."""
    return pack_documents(docs)


STAGES = [
    ("language ID", keep_known_languages),
    ("line dedup", drop_lines),
    ("near-duplicates", drop_near_duplicates),
    ("secret scan", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table in ``sf_dir``, each written before the next one starts."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
