"""Clean a folder's ``documents`` and pack them into token sequences for training.

Stages run in order, each on all that the one before kept, with its output stored:

1. drop documents that the quality classifier rejects;
2. drop toxic documents;
3. keep one document of each group of near duplicates;
4. pack the rest into sequences of at most 1,024 tokens.

The first three return the columns of ``documents`` as they are, whatever their names.
A null text counts as empty. Only rows with similar texts are duplicates: different
texts with one id all stay, and so do those without an id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.llm.bpe import SharedBpe
from adlens.llm.classes import stored
from adlens.llm.jobs import GOOD, TOKEN_LIMIT, TOXIC, documents, training_labels
from adlens.llm.ngram_join import ngram_join
from adlens.llm.packing import pack
from adlens.llm.quality import score_quality
from adlens.llm.toxicity import score_toxicity


def plain_names(docs: DataFrame) -> tuple[DataFrame, str, str]:
    """``docs`` with column names that cannot clash with those of an operator, and its key and text among them."""
    names = [f"column_{i}" for i in range(len(docs.columns))]
    return docs.toDF(*names), names[docs.columns.index("doc_id")], names[docs.columns.index("text")]


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    rows, key, text = plain_names(docs)
    labels = training_labels(spark, sf_dir, "quality").withColumnRenamed("doc_id", key)
    return score_quality(rows, labels, key, text).where(F.col("score") >= GOOD).select(rows.columns).toDF(*docs.columns)


def civil_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are not toxic."""
    rows, key, text = plain_names(docs)
    labels = training_labels(spark, sf_dir, "toxic").withColumnRenamed("doc_id", key)
    return score_toxicity(rows, labels, key, text).where(F.col("score") < TOXIC).select(rows.columns).toDF(*docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: that with the least id, whatever ids others have."""
    named, key, text = plain_names(docs)
    # Rows get numbers of their own, as different texts may share an id; stored, so that the numbers stay.
    rows = stored(named.withColumn("row", F.monotonically_increasing_id()), "numbered_documents")
    classes = ngram_join(rows, key="row", text=text).select("row", "class_id")
    order = F.struct(F.col(key).isNull().alias("unnamed"), F.col(key).alias("id"), F.col("row").alias("row"))
    kept = rows.select("row", key).join(classes, "row").groupBy("class_id").agg(F.min(order).alias("least"))
    return rows.join(kept.select("least.row"), "row", "left_semi").select(named.columns).toDF(*docs.columns)


def packed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place of every document, or piece of a long one, in the training sequences."""
    return pack(docs, SharedBpe(spark), width=TOKEN_LIMIT)


STAGES = [
    ("quality", good_documents),
    ("toxicity", civil_documents),
    ("near_duplicates", distinct_documents),
    ("packing", packed_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline_{name}")
    return docs
