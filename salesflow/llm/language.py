"""Language identification by prediction by partial matching (PPM).

Each language has a tree of byte contexts with counts from its own texts. A
text's code length under a language is the sum over its bytes of the bits that
PPM (method C) needs: a byte seen in the longest known context is coded by its
share there, otherwise an escape is paid and the next shorter context tried.
Counts stay as learned (frozen), so code lengths are exact and don't depend on
order. The language with the shortest code wins.

With frozen counts the whole chain of escapes can be summed up once for each
context and byte, for all languages side by side; scoring is then a few lookups
in sorted arrays for many bytes at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesflow.llm.words import texts

UNDETERMINED = "und"
_BLOCK = 1 << 18


def symbols(text: str) -> np.ndarray:
    """The bytes that are modelled: lower case, with spaces around it."""
    return np.frombuffer(f"   {text.lower()} ".encode(), np.uint8)


def grams(data: np.ndarray, order: int) -> np.ndarray:
    """Each byte with the `order` bytes before it as one number, from position `order` on."""
    out = np.zeros(max(0, len(data) - order), np.int64)
    for k in range(order + 1):
        out = out << 8 | data[k : k + len(out)]
    return out


@dataclass(frozen=True)
class ContextTrees:
    """Bits per context and byte, for all languages.

    grams[k] are the known (context of k bytes, byte) pairs in order and
    bits[k] their code lengths; contexts[k] and escapes[k] tell what a context
    costs whose next byte is new.
    """

    languages: tuple[str, ...]
    grams: tuple[np.ndarray, ...]
    bits: tuple[np.ndarray, ...]
    contexts: tuple[np.ndarray, ...]
    escapes: tuple[np.ndarray, ...]

    def code_lengths(self, data: np.ndarray, order: int | None = None, wanted: np.ndarray | None = None) -> np.ndarray:
        """Bits for each given (context, byte) pair, or for each byte of `data`; one column per language."""
        top = len(self.grams) - 1
        order = top if order is None else order
        pairs = grams(data, order) if wanted is None else wanted
        if order < 0:
            return np.full((len(pairs), len(self.languages)), 8.0, np.float32)
        known, bits = self.grams[order], self.bits[order]
        at = np.minimum(np.searchsorted(known, pairs), len(known) - 1)
        out = bits[at]
        new = np.flatnonzero(known[at] != pairs)
        if len(new):
            lower = pairs[new] & ((1 << 8 * order) - 1)
            out[new] = self.code_lengths(data, order - 1, lower) + self.escape_bits(order, pairs[new] >> 8)
        return out

    def escape_bits(self, order: int, context: np.ndarray) -> np.ndarray:
        known, bits = self.contexts[order], self.escapes[order]
        at = np.minimum(np.searchsorted(known, context), len(known) - 1)
        return np.where((known[at] == context)[:, None], bits[at], np.float32(0))

    def text_bits(self, text: str) -> np.ndarray:
        """A text's code length under each language; its first bytes only serve as context."""
        data, order = symbols(text), len(self.grams) - 1
        total = np.zeros(len(self.languages))
        for at in range(0, max(0, len(data) - order), _BLOCK):
            total += self.code_lengths(data[at : at + _BLOCK + order]).sum(axis=0, dtype=np.float64)
        return total

    def identify(self, text: str) -> tuple[str, float]:
        """The language with the shortest code and its probability if all are equally likely."""
        if not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        bits = self.text_bits(text)
        best = int(bits.argmin())
        return self.languages[best], float(1 / np.exp2(np.minimum(0, bits[best] - bits) ).sum())


def learn(samples: dict[str, list[str]], order: int = 3) -> ContextTrees:
    """Count contexts of up to `order` bytes in each language's texts."""
    languages = tuple(sorted(samples))
    data = {name: [symbols(t) for t in samples[name]] for name in languages}
    known, bits, contexts, escapes = [], [], [], []
    trees = ContextTrees(languages, (), (), (), ())
    for k in range(order + 1):
        own = [np.unique(np.concatenate([np.empty(0, np.int64), *(grams(d, k) for d in data[name])]), return_counts=True) for name in languages]
        pairs = np.unique(np.concatenate([np.empty(0, np.int64), *(g for g, _ in own)]))
        context = np.unique(pairs >> 8)
        escape = np.zeros((len(context), len(languages)), np.float32)
        cost = trees.code_lengths(np.empty(0, np.uint8), k - 1, pairs & ((1 << 8 * k) - 1)).copy()
        for j, (g, n) in enumerate(own):
            at = np.searchsorted(context, g >> 8)
            total, kinds = np.bincount(at, n, len(context)), np.bincount(at, minlength=len(context))
            seen = total > 0
            escape[seen, j] = np.log2((total + kinds)[seen] / kinds[seen])
            cost[:, j] += escape[np.searchsorted(context, pairs >> 8), j]
            cost[np.searchsorted(pairs, g), j] = np.log2((total + kinds)[at] / n)
        known.append(pairs)
        bits.append(cost)
        contexts.append(context)
        escapes.append(escape)
        trees = ContextTrees(languages, tuple(known), tuple(bits), tuple(contexts), tuple(escapes))
    return trees


def learn_languages(docs: DataFrame, among: Column | None = None, per_language: int = 400, order: int = 3) -> ContextTrees:
    """Learn from up to `per_language` texts of every value of `lang`.

    The texts are chosen by a hash of doc_id; `among` limits which rows may be
    learned from. Rows without doc_id, text or lang aren't.
    """
    known = docs.where(F.col("doc_id").isNotNull() & F.col("lang").isNotNull())
    if among is not None:
        known = known.where(among)
    order_by = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = known.select("doc_id", "lang").withColumn("place", F.row_number().over(order_by)).where(F.col("place") <= per_language)
    # `per_language` ids for each language, for which every task holds a whole tree anyway.
    rows = docs.select("doc_id", "lang", "text").where("lang is not null and text is not null").join(F.broadcast(chosen.select("doc_id").distinct()), "doc_id", "left_semi").toArrow().sort_by("doc_id")
    samples: dict[str, list[str]] = {}
    for name, text in zip(rows["lang"], rows["text"]):
        samples.setdefault(name.as_py(), []).append(text.as_py())
    return learn(samples, order)


def identify_languages(docs: DataFrame, trees: ContextTrees) -> DataFrame:
    """Add lang_pred and score (its probability) for every row's whole text.

    Missing texts and texts without any letter get `und` and 0. Equal code
    lengths go to the first language by name. Names of the new columns may not
    occur in `docs`.
    """
    schema = T.StructType([*docs.schema.fields, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [trees.identify(t.decode()) for t in texts(batch)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([n for n, _ in found], pa.string()), pa.array([s for _, s in found], pa.float64())], schema.names)

    return docs.mapInArrow(run, schema)
