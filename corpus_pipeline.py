"""Turn a table of raw documents into packed training sequences.

Toxic documents go, one document of each group of near-duplicates stays,
passages that repeat across documents are cut, documents that hold benchmark
questions go, and the rest is packed. Every stage takes (spark, docs, folder)
and returns the documents it keeps, with the same columns; the last returns the
packed pieces. `folder` holds labels.parquet and benchmark.parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.llm import packing, queries, simhash, substrings, templates, toxicity
from salesflow.operators.materialize import CheckpointTables
from salesflow.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that score below the toxicity threshold."""
    model = queries.toxicity_model(docs, read_table(spark, folder, "labels"))
    return toxicity.score_toxicity(docs, model, "__toxicity").where(F.col("__toxicity") < queries.TOXIC_FROM).drop("__toxicity")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of each group: the smallest id's, also where ids are repeated or missing.

    Rows with one id are told apart by a hash of all columns. Of rows that are
    equal throughout one stays.
    """
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("id"), F.xxhash64(*docs.columns).alias("version"))
    save = CheckpointTables(spark, "near-duplicates")
    near = simhash.near_duplicates(docs.select(row.alias("doc_id"), "text"))
    spare = save(near.groupBy(F.col("doc_id").alias("__row")).agg(F.count(F.lit(1)).alias("n"), F.first("component_id").alias("first")).where("n > 1 or __row != first"))
    marked = docs.withColumn("__row", row)
    equal = marked.join(spare.where("__row = first").select("__row"), "__row", "left_semi").dropDuplicates(["__row"])
    return marked.join(spare.select("__row"), "__row", "left_anti").union(equal).select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document, without the passages that others hold too."""
    cut = substrings.drop_repeats(docs)
    columns = {"n_chars": F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)} if "n_chars" in docs.columns else {}
    return cut.withColumns(columns).select(*docs.columns)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark question."""
    return templates.without_leaks(docs, read_table(spark, folder, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' token ids, placed in sequences of 1,024."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", remove_toxic),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to documents.parquet, each written before the next begins."""
    save = CheckpointTables(spark, "corpus")
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = save(stage(spark, docs, folder))
    return docs
