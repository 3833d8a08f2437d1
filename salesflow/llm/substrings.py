"""Passages that occur more than once in a corpus, by relative Lempel-Ziv parsing.

Of all places where a run of `window` words occurs, one is its reference. A
document is parsed from left to right: at each word that begins such a run it
copies from the run's reference for as long as the two agree and the reference
goes on without a gap. This is a factor, and the parse continues behind it;
words where no run begins are skipped. Every factor has `window` words or more
and is a repeated passage. Runs that begin in one factor and reach over its end
are copies too, from another reference; they are checked for at each factor's end.

The references of all documents are found in two steps, so that only a small
part of all positions is moved between machines:

* Every window of `window` words is assigned to its anchor, the smallest hash
  of the short word runs in it. Neighbouring windows mostly share an anchor and
  form a block. Equal windows have equal anchors wherever they stand, so a
  window that occurs twice does so within one block or in two with one anchor.
  A block whose anchor repeats always within the same block has one reference as a whole.
* What remains are blocks whose anchor repeats but whose words differ in places,
  and single blocks that hold a window twice, as where a phrase is repeated back
  to back. There each window is looked up by itself.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesflow.llm.words import BASE, mixed, run_hashes, texts, window_minimum, word_hashes
from salesflow.operators.materialize import CheckpointTables

WINDOW = 35
ANCHOR_WORDS = 8
_GROUP_WORDS = 1 << 16
_PIECE = "struct<start:int,count:int,source:struct<row:long,start:int>>"
_FACTORS = "array<struct<start:int,length:int,source:long,source_start:int>>"


def _grouped(words: Iterator[list[bytes]]) -> Iterator[tuple[int, list[list[bytes]]]]:
    """Texts in groups of some ten thousand words, to hash many short texts at once."""
    first, group, size = 0, [], 0
    for k, text in enumerate(words):
        group.append(text)
        size += len(text)
        if size >= _GROUP_WORDS:
            yield first, group
            first, group, size = k + 1, [], 0
    if group:
        yield first, group


def blocks(group: list[list[bytes]], window: int, anchor_words: int) -> tuple[np.ndarray, ...]:
    """Blocks of consecutive windows with one anchor, for a group of texts.

    Returns arrays with an entry per block: text, first window, windows,
    anchor and a hash of all its windows; then the hash of every window and the
    position of each block's first window among these.
    """
    lengths = np.array([len(w) for w in group])
    hashes = word_hashes([w for words in group for w in words])
    runs = run_hashes(hashes, window)
    text = np.repeat(np.arange(len(group)), lengths)[: len(runs)]
    begin = np.cumsum(lengths) - lengths
    own = np.flatnonzero(np.arange(len(runs)) + window <= (begin + lengths)[text])
    if not len(own):
        none = np.empty(0, np.int64)
        return none, none, none, none.view(np.uint64), none.view(np.uint64), none.view(np.uint64), none
    runs, text = runs[own], text[own]
    start = own - begin[text]
    anchors = window_minimum(run_hashes(hashes, anchor_words), window - anchor_words + 1)[own]
    new = np.ones(len(own), bool)
    new[1:] = (anchors[1:] != anchors[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(new)
    count = np.diff(first, append=len(own))
    offset = np.arange(len(own)) - np.repeat(first, count)
    whole = np.add.reduceat(mixed(runs + offset.astype(np.uint64) * BASE), first)
    return text[first], start[first], count, anchors[first], whole, runs, first


def holds_twice(runs: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Which blocks hold some window more than once, from the last two arrays of `blocks`."""
    order = np.argsort(runs, kind="stable")
    block = np.repeat(np.arange(len(first)), np.diff(first, append=len(runs)))[order]
    again = (runs[order][1:] == runs[order][:-1]) & (block[1:] == block[:-1])
    out = np.zeros(len(first), bool)
    out[block[1:][again]] = True
    return out


def row_key(doc_id: Column, text: Column) -> Column:
    """Tells documents apart, also where ids are missing or repeated; equal rows have one key."""
    return F.xxhash64(doc_id, text)


def parse(start: np.ndarray, count: np.ndarray, row: np.ndarray, source_start: np.ndarray, window: int) -> tuple[list[tuple[int, int, int, int]], list[tuple[int, int]]]:
    """Factors of a document, and the repeated windows that reach over their ends.

    The arrays describe runs of `count` windows from `start` on and the row and
    place of their references. Factors are (start, length, row, place in it);
    what reaches over their ends is (first window, windows).
    """
    order = np.argsort(start)
    start, count, row, source_start = start[order], count[order], row[order], source_start[order]
    new = np.ones(len(start), bool)
    new[1:] = (start[1:] != start[:-1] + count[:-1]) | (row[1:] != row[:-1]) | (source_start[1:] != source_start[:-1] + count[:-1])
    first = np.flatnonzero(new)
    factors, over, end = [], [], 0
    for s, n, r, q in zip(start[first].tolist(), np.add.reduceat(count, first).tolist(), row[first].tolist(), source_start[first].tolist()):
        skipped = min(max(end - s, 0), n)
        if skipped:
            over.append((s, skipped))
        if n > skipped:
            factors.append((s + skipped, n - skipped + window - 1, r, q + skipped))
            end = s + n + window - 1
    return factors, over


def find_factors(docs: DataFrame, window: int = WINDOW, anchor_words: int = ANCHOR_WORDS) -> DataFrame:
    """The parse of every document that holds a repeated passage: row (see `row_key`), factors and over, as from `parse`."""
    save = CheckpointTables(docs.sparkSession, "substrings")
    plain = docs.select(row_key(F.col("doc_id"), F.col("text")).alias("row"), "text")

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, group in _grouped(t.split() for t in texts(batch)):
                text, start, count, anchor, whole, runs, at = blocks(group, window, anchor_words)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row").take(pa.array(first + text)), pa.array(start, pa.int32()), pa.array(count, pa.int32()), pa.array(anchor.view(np.int64)), pa.array(whole.view(np.int64)), pa.array(holds_twice(runs, at))],
                    ["row", "start", "count", "anchor", "block", "twice"],
                )

    place = F.struct("row", "start")
    found = plain.mapInArrow(index, "row long, start int, count int, anchor long, block long, twice boolean")
    repeated = (
        found.groupBy("anchor")
        .agg(F.count(F.lit(1)).alias("n"), F.max("twice").alias("twice"), (F.min("block") == F.max("block")).alias("same"), F.min(place).alias("source"))
        .where("n > 1 or twice")
        .select("anchor", F.when(F.expr("n > 1 and same"), F.col("source")).alias("source"))
    )
    whole = F.col("source").isNotNull()
    known = save(
        found.drop("block", "twice").join(save(repeated), "anchor").groupBy("row")
        .agg(F.collect_set(F.when(whole, F.struct("start", "count", "source"))).alias("pieces"), F.collect_set(F.when(~whole, F.col("start"))).alias("open"))
    )

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts = batch.column("open")
            for first, group in _grouped(t.split() for t in texts(batch)):
                text, start, count, _, _, runs, at = blocks(group, window, anchor_words)
                part = starts.slice(first, len(group))
                wanted = np.repeat(np.arange(len(group)), part.value_lengths().to_numpy(zero_copy_only=False)) << 32 | part.flatten().to_numpy(zero_copy_only=False)
                chosen = np.isin(text << 32 | start, wanted)
                n = count[chosen]
                step = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                rows = batch.column("row").take(pa.array(first + np.repeat(text[chosen], n)))
                yield pa.RecordBatch.from_arrays([rows, pa.array(np.repeat(start[chosen], n) + step, pa.int32()), pa.array(runs[np.repeat(at[chosen], n) + step].view(np.int64))], ["row", "start", "window"])

    unsure = known.where(F.size("open") > 0).select("row", "open")
    windows = save(plain.join(unsure, "row").select("row", "text", "open").mapInArrow(look_up, "row long, start int, window long"))
    again = windows.groupBy("window").agg(F.count(F.lit(1)).alias("n"), F.min(place).alias("source")).where("n > 1").drop("n")
    edges = windows.join(save(again), "window").groupBy("row").agg(F.collect_set(F.struct("start", F.lit(1).alias("count"), "source")).alias("pieces"))
    both = known.where(F.size("pieces") > 0).select("row", F.col("pieces").cast(f"array<{_PIECE}>")).union(edges.select("row", F.col("pieces").cast(f"array<{_PIECE}>")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            factors, over = [], []
            for pieces in batch.column("pieces"):
                source = pieces.values.field("source")
                start, count, row, at = (a.to_numpy(zero_copy_only=False) for a in (pieces.values.field("start"), pieces.values.field("count"), source.field("row"), source.field("start")))
                copied, reaching = parse(start, count, row, at, window)
                factors.append([dict(zip(("start", "length", "source", "source_start"), f)) for f in copied])
                over.append([dict(zip(("start", "count"), o)) for o in reaching])
            whole = pa.array(factors, pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32()), ("source", pa.int64()), ("source_start", pa.int32())])))
            yield pa.RecordBatch.from_arrays([batch.column("row"), whole, pa.array(over, pa.list_(pa.struct([("start", pa.int32()), ("count", pa.int32())])))], ["row", "factors", "over"])

    parsed = both.groupBy("row").agg(F.flatten(F.collect_list("pieces")).alias("pieces"))
    return parsed.mapInArrow(run, f"row long, factors {_FACTORS}, over array<struct<start:int,count:int>>")


def repeated_spans(docs: DataFrame, window: int = WINDOW, anchor_words: int = ANCHOR_WORDS) -> DataFrame:
    """Where each document copies from: doc_id, start, length, source_id and source_start, in words.

    One row per factor. A passage's own reference lists itself as its source.
    """
    factors = CheckpointTables(docs.sparkSession, "factors")(find_factors(docs, window, anchor_words).select("row", F.inline("factors")))
    ids = docs.select(row_key(F.col("doc_id"), F.col("text")).alias("row"), "doc_id").distinct()
    sources = ids.select(F.col("row").alias("source"), F.col("doc_id").alias("source_id"))
    return factors.join(ids, "row").join(sources, "source").select("doc_id", "start", "length", "source_id", "source_start")


def covered(n_words: int, start: np.ndarray, count: np.ndarray, window: int) -> np.ndarray:
    """Which of a text's words lie in one of the windows."""
    change = np.zeros(n_words + 1, np.int64)
    np.add.at(change, start, 1)
    np.add.at(change, start + count + window - 1, -1)
    return np.cumsum(change[:-1]) > 0


def drop_repeats(docs: DataFrame, window: int = WINDOW, anchor_words: int = ANCHOR_WORDS, kept_text: bool = True) -> DataFrame:
    """Remove every word that lies in a run of `window` words occurring elsewhere too.

    All occurrences go, the first included; what counts as repeated is judged
    on the input, not on what is left. Returns every row and column of `docs`,
    with `text` the words kept, joined by single spaces, where any were
    removed, and unchanged elsewhere; and new columns n_words, n_removed and
    kept_sha256 (of the kept words joined by single spaces, in UTF-8), which
    take the place of columns of the same name. With
    `kept_text` false the text column is left out. A missing text has no words
    and stays missing. A row given twice repeats itself, so both lose their text.
    """
    docs = docs.drop("n_words", "n_removed", "kept_sha256")
    columns = [f for f in docs.schema.fields if kept_text or f.name != "text"]
    added = T.StructType().add("n_words", "long").add("n_removed", "long").add("kept_sha256", "string")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: dict[str, list] = {"text": [], "n_words": [], "n_removed": [], "kept_sha256": []}
            for text, factors, over in zip(texts(batch), batch.column("__factors"), batch.column("__over")):
                words = text.split()
                out["n_words"].append(len(words))
                if factors.is_valid:
                    start, length, more_start, count = (a.values.field(f).to_numpy(zero_copy_only=False) for a, f in ((factors, "start"), (factors, "length"), (over, "start"), (over, "count")))
                    start, count = np.concatenate([start, more_start]), np.concatenate([length - window + 1, count])
                    words = list(compress(words, ~covered(len(words), start, count, window)))
                kept = b" ".join(words)
                out["n_removed"].append(out["n_words"][-1] - len(words))
                out["kept_sha256"].append(hashlib.sha256(kept).hexdigest())
                out["text"].append(kept.decode() if out["n_removed"][-1] else None)
            same = {f.name: batch.column(f.name) for f in columns}
            if kept_text:
                same["text"] = pc.coalesce(pa.array(out["text"], same["text"].type), same["text"])
            yield pa.RecordBatch.from_arrays([*same.values(), *(pa.array(out[f.name], pa.string() if f.name == "kept_sha256" else pa.int64()) for f in added)], [*same, *added.names])

    factors = find_factors(docs, window, anchor_words).select(F.col("row").alias("__row"), F.col("factors").alias("__factors"), F.col("over").alias("__over"))
    joined = docs.withColumn("__row", row_key(F.col("doc_id"), F.col("text"))).join(factors, "__row", "left").drop("__row")
    return joined.mapInArrow(cut, T.StructType([*columns, *added.fields]))
