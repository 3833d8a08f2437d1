"""Draw the documents that most resemble a target collection, by importance resampling.

Texts are described by their words and pairs of neighbouring words, hashed into
a fixed number of buckets. A bucket's gain is how much commoner it is in the
target than in the documents, as a logarithm; a document's weight is the mean
gain of its features. Adding Gumbel noise to the weights and taking the highest
sums draws documents at random, in proportion to how well they fit, without
replacement. The noise comes from a hash of the document's id, so a repeated
run draws the same ones.

Features are counted for many texts at once: the texts of a batch are joined
with a separator that no text holds, one pass of a regular expression finds all
words, and the separators' positions tell which text each belongs to, so pairs
that reach over two texts are left out.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesflow.llm.words import texts
from salesflow.operators.materialize import CheckpointTables
from salesflow.operators.running import global_running_sum

BUCKETS = 10_000
PERCENT = 25
MIN_WORDS = 20

# Lower-case ASCII letters, digits and everything outside ASCII make words.
_END = b"\0"
_TOKEN = re.compile(rb"[0-9a-z\x80-\xff]+|\0")
_PLAIN = bytes(range(256)).lower().replace(_END, b" ")
_BATCH_BYTES = 1 << 20


def features(batch: list[bytes], buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Text number and bucket of every word and every pair of neighbouring words."""
    tokens = _TOKEN.findall(b"".join(text.translate(_PLAIN) + _END for text in batch))
    n = len(tokens)
    is_word = ~np.fromiter(map(_END.__eq__, tokens), bool, n)
    text = np.searchsorted(np.flatnonzero(~is_word), np.arange(n))
    single = np.fromiter(map(crc32, tokens), np.int64, n)
    spaced = map(crc32, repeat(b" "), single[:-1].tolist())
    double = np.fromiter(map(crc32, tokens[1:], spaced), np.int64, n - 1)
    is_pair = is_word[1:] & (text[1:] == text[:-1])
    return np.concatenate([text[is_word], text[1:][is_pair]]), np.concatenate([single[is_word], double[is_pair]]) % buckets


def _batches(batch: pa.RecordBatch) -> Iterator[list[bytes]]:
    """The batch's texts, in lists of about a megabyte; a longer text is alone with those before it."""
    group, size = [], 0
    for text in texts(batch):
        group.append(text)
        size += len(text)
        if size >= _BATCH_BYTES:
            yield group
            group, size = [], 0
    if group:
        yield group


def count_features(rows: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for part in parts:
            for group in _batches(part):
                counts += np.bincount(features(group, buckets)[1], minlength=buckets)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["bucket", "n"])

    counted = rows.select("text").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    # One row per bucket, however large the corpus.
    found = counted.toArrow()
    counts = np.zeros(buckets, np.int64)
    counts[found["bucket"].to_numpy()] = found["n"].to_numpy()
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of each bucket's share in the target over its share in the corpus."""
    all_corpus, all_target, buckets = int(corpus.sum()), int(target.sum()), len(corpus)
    return np.array([
        math.floor(1000 * math.log((t + 1) * (all_corpus + buckets) / ((s + 1) * (all_target + buckets))))
        for s, t in zip(corpus.tolist(), target.tolist())
    ])


def weigh(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """doc_id, n_words, n_features and weight, the mean gain rounded down, of every document."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            n, total = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
            for group in _batches(part):
                text, bucket = features(group, len(gains))
                n.append(np.bincount(text, minlength=len(group)))
                # Sums of whole numbers, exact as doubles.
                total.append(np.bincount(text, gains[bucket], len(group)).astype(np.int64))
            count = np.concatenate(n)
            weight = np.concatenate(total) // np.maximum(count, 1)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array((count + 1) // 2), pa.array(count), pa.array(weight)], ["doc_id", "n_words", "n_features", "weight"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_words long, n_features long, weight long")


def gumbel_noise(key: Column, seed: int) -> Column:
    """Thousandths of Gumbel noise, from the first 32 bits of a hash of seed and key."""
    bits = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), key.cast("string")), 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((bits + 0.5) / float(1 << 32))))


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, min_words: int = MIN_WORDS, seed: int = 7, buckets: int = BUCKETS) -> DataFrame:
    """Draw `percent` of the documents of `min_words` words or more, the best fitting likeliest.

    Returns doc_id, n_features, weight, score (weight and noise) and rank for
    every row of `docs`: 1, 2, 3 ... from the highest score on, ties by smaller
    doc_id, and null for rows that weren't drawn. A missing text has no words
    and weight 0. A row without doc_id has no score and is never drawn; rows
    that share one are drawn each by itself. An empty target makes all buckets'
    gains reflect the documents alone. Other columns of `docs` play no part.
    """
    save = CheckpointTables(docs.sparkSession, "resampling")
    gains = bucket_gains(count_features(docs, buckets), count_features(target, buckets))
    scored = save(weigh(docs, gains).withColumn("score", F.col("weight") + gumbel_noise(F.col("doc_id"), seed)))
    fit = F.col("score").isNotNull() & (F.col("n_words") >= min_words)
    drawn = scored.where(fit).count() * percent // 100
    ranked = global_running_sum(scored.where(fit), [F.desc("score"), F.asc("doc_id")], "n_words")
    rank = F.when(F.col("rank") <= drawn, F.col("rank")).cast("long").alias("rank")
    columns = ["doc_id", "n_features", "weight", "score"]
    return ranked.select(*columns, rank).union(scored.where(~fit).select(*columns, F.lit(None).cast("long")))
