"""Near-duplicate documents by SimHash fingerprints, found through Golay codewords.

A document's fingerprint has 64 bits: bit k is set if more than half of its
word shingles have bit k set in their hash. Two documents are linked when
their fingerprints differ in at most two bits.

Links are found without comparing all fingerprints. A fingerprint is cut in
three segments. Two differing bits can't fall in all three, so for linked
fingerprints some segment is equal and the one after it differs in two bits at
most. The perfect (23, 12) Golay code turns the second condition into an
equality: every 23-bit value decodes to one codeword within three bits, and
the values within one bit of a segment decode to at most six. Segments two
bits apart have such a neighbour, hence a codeword, in common. So each
fingerprint is filed under a few keys (equal segment, nearby codeword of the
next one), and only fingerprints that share a key are compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.llm.components import connected_components
from salesflow.llm.joins import join_values
from salesflow.llm.words import texts
from salesflow.operators.materialize import CheckpointTables

MAX_BITS = 2
SEGMENTS = ((0, 22), (22, 21), (43, 21))  # first bit and width
# Fingerprints under one key that are compared within a task; larger groups
# are linked through shared one-bit neighbours instead, with the same result.
GROUP_LIMIT = 256
_BLOCK = 1 << 16

# x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1 generates the Golay code.
_GENERATOR = 0xC75


def _remainders() -> np.ndarray:
    """Check bits of each 12-bit message: its polynomial times x^11, modulo the generator."""
    out = np.arange(1 << 12, dtype=np.int64) << 11
    for bit in range(22, 10, -1):
        out = np.where(out >> bit & 1, out ^ (_GENERATOR << bit - 11), out)
    return out


_CHECK = _remainders()


def _syndromes(values: np.ndarray) -> np.ndarray:
    return _CHECK[values >> 11] ^ (values & 0x7FF)


def _error_patterns() -> np.ndarray:
    """For each syndrome, the one pattern of at most three flipped bits that causes it."""
    patterns = np.array([sum(1 << b for b in bits) for n in range(4) for bits in combinations(range(23), n)])
    out = np.zeros(1 << 11, np.int64)
    out[_syndromes(patterns)] = patterns
    return out


_ERROR = _error_patterns()


def codeword_index(values: np.ndarray) -> np.ndarray:
    """The 12-bit number of the codeword nearest to each 23-bit value."""
    return (values ^ _ERROR[_syndromes(values)]) >> 11


def golay_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of 64-bit fingerprints, and for each key the position of its fingerprint.

    Fingerprints that differ in at most two bits have a key in common.
    """
    keys, owners = [], []
    parts = [(fingerprints >> np.uint64(at) & np.uint64((1 << width) - 1)).astype(np.int64) for at, width in SEGMENTS]
    for k, part in enumerate(parts):
        n = (k + 1) % len(SEGMENTS)
        flips = np.array([0, *(1 << b for b in range(SEGMENTS[n][1]))])
        near = np.sort(codeword_index(parts[n][:, None] ^ flips), axis=1)
        new = np.ones(near.shape, bool)
        new[:, 1:] = near[:, 1:] != near[:, :-1]
        row, column = np.nonzero(new)
        keys.append(k << 34 | part[row] << 12 | near[row, column])
        owners.append(row)
    return np.concatenate(keys), np.concatenate(owners)


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """The SimHash of a text's word shingles (A-Z lower-cased); 0 without words.

    A text with fewer words than a shingle has them all as its one shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    size = min(shingle, len(words))
    shingles = map(b" ".join, zip(*(islice(words, k, None) for k in range(size))))
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(42))
    total, ones = 0, np.zeros(64, np.int64)
    while len(block := np.fromiter(islice(hashes, _BLOCK), "<u8")):
        total += len(block)
        ones += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """doc_id and fingerprint (as a signed long) of every row of `docs`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(t, shingle) for t in texts(batch)), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    plain = docs.select("doc_id", "text")
    return plain.mapInArrow(run, f"doc_id {plain.schema['doc_id'].dataType.simpleString()}, fingerprint long")


def _filed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        own = batch.column("fingerprint").to_numpy(zero_copy_only=False)
        keys, owners = golay_keys(own.view(np.uint64))
        yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(own[owners])], ["key", "fingerprint"])


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Within each group, link every fingerprint to the first that it can reach."""
    for batch in batches:
        a, b = [], []
        for group in batch.column("members"):
            own = group.values.to_numpy(zero_copy_only=False).view(np.uint64)
            close = np.bitwise_count(own[:, None] ^ own) <= MAX_BITS
            label, before = np.arange(len(own)), None
            while not np.array_equal(label, before):
                before, label = label, np.where(close, label, len(own)).min(axis=1)
            moved = label != np.arange(len(own))
            a.append(own[moved])
            b.append(own[label[moved]])
        join = lambda parts: pa.array(np.concatenate([np.empty(0, np.uint64), *parts]).view(np.int64))
        yield pa.RecordBatch.from_arrays([join(a), join(b)], ["a", "b"])


def fingerprint_links(distinct: DataFrame, save: Callable[[DataFrame], DataFrame], limit: int = GROUP_LIMIT) -> DataFrame:
    """Links (a, b) that connect distinct fingerprints exactly as all pairs within two bits would."""
    filed = distinct.mapInArrow(_filed, "key long, fingerprint long")
    sizes = filed.groupBy("key").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    shared = save(filed.join(sizes, "key"))
    groups = shared.where(F.col("size") <= limit).groupBy("key").agg(F.collect_list("fingerprint").alias("members"))
    links = groups.select("members").mapInArrow(_compared, "a long, b long")
    # Two fingerprints are within two bits exactly if some value is within one bit of both.
    # At most 65 fingerprints are that near to a value, so these groups stay small.
    crowded = shared.where(F.col("size") > limit).select("fingerprint").distinct()
    flips = F.array(F.lit(0).cast("long"), *(F.shiftleft(F.lit(1).cast("long"), k) for k in range(64)))
    near = crowded.select("fingerprint", F.explode(F.transform(flips, lambda f: F.col("fingerprint").bitwiseXOR(f))).alias("value"))
    stars = near.groupBy("value").agg(F.collect_list("fingerprint").alias("members")).where(F.size("members") > 1)
    return links.union(stars.select(F.explode("members").alias("a"), F.array_min("members").alias("b")).where("a != b"))


def near_duplicates(docs: DataFrame, shingle: int = 3, limit: int = GROUP_LIMIT) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns one row per row of `docs`: doc_id, fingerprint (16 hex digits) and
    component_id, the smallest doc_id of its group. Missing, empty and blank
    texts have fingerprint zero and form a group like any other. Repeated rows
    stay repeated; a row without doc_id has its group's smallest doc_id, if any.
    """
    save = CheckpointTables(docs.sparkSession, "simhash")
    printed = save(fingerprints(docs, shingle))
    first = save(printed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("copies")))
    links = fingerprint_links(first.select("fingerprint"), save, limit)
    roots = connected_components(links, save).withColumnRenamed("node", "fingerprint")
    rooted = save(first.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint")))
    least = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"), F.count(F.lit(1)).alias("n"))
    groups = save(join_values(rooted, least, "root", rooted.count()).select("fingerprint", "component_id", F.col("copies").alias("n")))
    return join_values(printed, groups, "fingerprint", printed.count()).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )
