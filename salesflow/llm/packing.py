"""Pack tokenised documents into fixed-length training sequences.

Each task packs its own documents as they come (online bin packing) by the
sum-of-squares rule: among the fill levels of the sequences it has begun, it
picks the one that, once the document is added, leaves the smallest sum of
squared counts of partly filled sequences per level. Such counts stay even, so
there is nearly always a sequence that the next document completes. Documents
longer than a sequence are cut; what is still open when a task ends is cut to
fill the holes, so that a task leaves one padded sequence at most.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from salesflow.llm.words import texts

# How byte-level BPE files split text before merging.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Splitting recurses over a run of white space; longer texts go to the other library, which gives the same ids.
_LONG_TEXT = 400_000


@cache
def encoding(path: str) -> tiktoken.Encoding:
    """A byte-level BPE tokenizer file, whose ids are merge ranks, as a tiktoken encoding.

    In the file each byte is written as a printable character: itself, or for
    the others, in order, the characters from code 256 on.
    """
    with open(path, encoding="utf-8") as file:
        vocabulary = json.load(file)["model"]["vocab"]
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in plain)}
    ranks = {bytes(byte[c] for c in token): rank for token, rank in vocabulary.items() if all(c in byte for c in token) and not token.startswith("<|")}
    return tiktoken.Encoding("bytes", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})


class Packer:
    """Places pieces of token sequences; completed sequences can be taken away at any time.

    `squares` works on the level array: entry h counts the begun sequences
    that hold h tokens.
    """

    def __init__(self, length: int):
        self.length = length
        self.levels = np.zeros(length + 1, np.int64)
        self.open: list[list[list]] = [[] for _ in range(length + 1)]
        self.full: list[list] = []

    def best_level(self, size: int) -> int:
        """The level whose sequence should take `size` more tokens; 0 begins a new one."""
        counts = self.levels
        after = counts[size:].copy()
        after[-1] = -1  # a completed sequence no longer counts
        cost = after - counts[: len(after)] + 1
        cost[counts[: len(after)] == 0] = np.iinfo(np.int64).max
        cost[0] = after[0] + 1  # none is taken from level 0; 1 too many, which breaks ties towards begun sequences
        return int(cost.argmin())

    def add(self, doc: int, start: int, ids: np.ndarray) -> None:
        """Place a piece that is shorter than a sequence or fills one."""
        level = self.best_level(len(ids)) if len(ids) < self.length else 0
        sequence = self.open[level].pop() if level else []
        self.levels[level] -= level > 0
        sequence.append((doc, start, ids))
        filled = level + len(ids)
        if filled == self.length:
            self.full.append(sequence)
        else:
            self.levels[filled] += 1
            self.open[filled].append(sequence)

    def close(self) -> None:
        """Fill the holes of the fullest sequences with cuts from the emptiest."""
        left = [(level, s) for level in range(1, self.length) for s in self.open[level]]
        pieces: list[tuple] = []
        while left:
            filled, sequence = left.pop()
            while filled < self.length and (pieces or left):
                if not pieces:
                    pieces = left.pop(0)[1]
                doc, start, ids = pieces.pop()
                room = self.length - filled
                sequence.append((doc, start, ids[:room]))
                filled += len(ids[:room])
                if len(ids) > room:
                    pieces.append((doc, start + room, ids[room:]))
            self.full.append(sequence)
        if pieces:
            self.full.append(pieces)
        self.levels[:] = 0
        self.open = [[] for _ in range(self.length + 1)]


def token_ids(text: str, path: str) -> np.ndarray:
    """A text's ids; strings that name special tokens are ordinary text."""
    if len(text) <= _LONG_TEXT:
        return np.array(encoding(path).encode_ordinary(text), "<u4")
    return np.array(_plain_tokenizer(path).encode(text, add_special_tokens=False).ids, "<u4")


@cache
def _plain_tokenizer(path: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return tokenizer


def pack(docs: DataFrame, tokenizer: str, length: int = 1024, end_id: int = 0) -> DataFrame:
    """Pack all documents into sequences of at most `length` tokens.

    `tokenizer` is the path of a byte-level BPE file, readable on every machine.
    Each document is its text's ids and `end_id`; a missing or empty text is
    `end_id` alone. Returns a row per piece: doc_id, start (its document's ids
    before it), length, ids (little-endian unsigned 32-bit), doc_tokens,
    sequence_id and offset (its place in the sequence, without gaps from 0).
    Repeated rows are packed each for itself.
    """
    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    plain = docs.select("doc_id", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(length)
        number = TaskContext.get().partitionId() << 36
        owners: dict[int, tuple] = {}  # of documents not yet returned: doc_id, tokens, pieces pending

        def completed() -> pa.RecordBatch:
            nonlocal number
            rows: list[tuple] = []
            for sequence in packer.full:
                at = 0
                for doc, start, ids in sequence:
                    rows.append((*owners[doc][:1], start, len(ids), ids.tobytes(), owners[doc][1], number, at))
                    at += len(ids)
                number += 1
            packer.full = []
            live = {doc for level in packer.open for sequence in level for doc, _, _ in sequence}
            for doc in owners.keys() - live:
                del owners[doc]
            columns = list(zip(*rows)) or [[]] * len(names)
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

        doc = 0
        types: list[pa.DataType] = []
        for batch in batches:
            types = [batch.schema.field("doc_id").type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            waiting = 0
            for key, text in zip(batch.column("doc_id"), texts(batch)):
                ids = np.append(token_ids(text.decode(), tokenizer), np.array([end_id], "<u4"))
                owners[doc] = (key.as_py(), len(ids))
                for start in range(0, len(ids), length):
                    packer.add(doc, start, ids[start : start + length])
                doc += 1
                waiting += len(ids)
                if waiting > 1 << 20:
                    yield completed()
                    waiting = 0
            yield completed()
        if doc:
            packer.close()
            yield completed()

    return plain.mapInArrow(run, f"doc_id {plain.schema['doc_id'].dataType.simpleString()}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
