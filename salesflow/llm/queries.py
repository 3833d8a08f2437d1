"""Every operator applied to a folder of tables, with production settings.

Each function takes a session and a folder holding `<table>.parquet` and
returns one row per document, page or piece. The operators' texts and spans are
left out here, or given as digests, to keep results small.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.llm import language, likelihood, neighbours, packing, quality, resampling, samples, simhash, substrings, templates, toxicity, warc, whitening
from salesflow.operators.materialize import CheckpointTables
from salesflow.session import work_folder
from salesflow.sources.tables import read_table

TOXIC_FROM = 0.7


def _fold(folds: int) -> Column:
    """A document's fold by the CRC-32 of its id, for holding out documents."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group of every document: linked within two bits."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 35 words or more that occur twice."""
    cut = substrings.drop_repeats(read_table(spark, folder, "documents").select("doc_id", "text"), kept_text=False)
    return cut.select("doc_id", "n_words", "n_removed", "kept_sha256")


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from four fifths of them."""
    docs = read_table(spark, folder, "documents")
    trees = language.learn_languages(docs, among=_fold(5) != 0)
    return language.identify_languages(docs.select("doc_id", (_fold(5) == 0).alias("held_out"), "text"), trees).drop("text")


def toxicity_model(docs: DataFrame, labels: DataFrame, rows: int = 6000) -> toxicity.ToxicityModel:
    """A model from up to `rows` labelled documents of two thirds of all."""
    sample = samples.labelled_sample(docs, labels, "toxic", rows, among=_fold(3) != 1).toArrow().sort_by([("text", "ascending"), ("label", "ascending")])
    return toxicity.fit([(text or "", label) for text, label in zip(sample["text"].to_pylist(), sample["label"].to_pylist())])


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document."""
    docs = read_table(spark, folder, "documents")
    model = toxicity_model(docs, read_table(spark, folder, "labels"))
    scored = toxicity.score_toxicity(docs.select("doc_id", (_fold(3) == 1).alias("held_out"), "text"), model, "score")
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents, with other numbers or names too."""
    return templates.find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def packed_sequences(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Where each piece of each document lies in sequences of 1,024 tokens.

    `tokenizers` is the folder of tokenizer files, by default TOKENIZER_DIR.
    """
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = packing.pack(read_table(spark, folder, "documents"), path)
    return pieces.withColumn("ids_crc32", F.crc32("ids")).select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    docs = read_table(spark, folder, "documents")
    trees = quality.fit_quality(samples.labelled_sample(docs, read_table(spark, folder, "labels"), "quality", rows=6000))
    return quality.judge_quality(docs.select("doc_id", "text"), trees).drop("text")


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Masked pseudo-likelihood of every document."""
    return likelihood.score_likelihood(read_table(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as its record describes it, after all were written to archives and read back."""
    archives = work_folder(spark, "warc")
    files = CheckpointTables(spark, "warc-index")(warc.write_archives(read_table(spark, folder, "pages"), archives))
    records = warc.read_archives(files, archives).where("last")
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 nearest other vectors of every hundredth one."""
    vectors = read_table(spark, folder, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 100 == 0), k=10)


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector in up to 32 uncorrelated components; deviation is null where it exceeds 63 bits."""
    whitened = whitening.whiten(read_table(spark, folder, "embeddings"))
    return whitened.select("vec_id", "component", "n", F.col("deviation").try_cast("long").alias("deviation"), "whitened", "explained", "identity_error")


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Weights of all documents, and ranks of the quarter drawn to resemble the benchmark."""
    return resampling.resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
