"""Document quality by gradient-boosted trees over text statistics.

Fixed rules turn down very short and very repetitive texts. The others are
judged by boosted trees, fitted to labelled documents. Features that measure
junk (symbols, capitals, repetition) may only lower a score: such monotonic
constraints keep the trees from learning quirks of their sample. For scoring,
all trees are flattened to arrays of nodes and followed level by level for
many documents at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from salesflow.llm.words import run_hashes, texts, word_hashes

SYMBOLS = b"#*$%&|<>"
_SPACES = b" \t\n\v\f\r"

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# Each feature with the direction in which it may move the score: -1 only down, 0 either way.
FEATURES = {
    "symbols_per_char": -1, "capitals_per_letter": -1, "repeated_words": -1, "repeated_lines": -1,
    "marks_per_word": -1, "digits_per_char": 0, "word_length": 0, "distinct_words": 0, "log_words": 0,
}


def statistics(text: bytes) -> tuple[tuple[int, ...], tuple[float, ...]]:
    """COUNTS and FEATURES of a whole text.

    Counted are words, their characters, symbols, lines that have words and
    equal an earlier line, and words in three-word windows that occur twice.
    """
    words = text.split()
    n = len(words)
    size = n and sum(map(len, words))
    high = np.frombuffer(text, np.uint8)
    kinds = np.bincount(high, minlength=256)
    chars = size - int(kinds[0x80:0xC0].sum())  # bytes that continue a character
    symbols = int(kinds[list(SYMBOLS)].sum())
    lines = [line for line in text.split(b"\n") if line.strip(_SPACES)]
    again = len(lines) - len(set(lines))
    hashes = word_hashes(words)
    repeated = 0
    if n > 3:
        runs = run_hashes(hashes, 3)
        order = np.argsort(runs)
        same = runs[order[1:]] == runs[order[:-1]]
        twice = np.zeros(n + 3, bool)
        for k in range(3):
            twice[order[1:][same] + k] = True
            twice[order[:-1][same] + k] = True
        repeated = int(twice.sum())
    letters = int(kinds[65:91].sum() + kinds[97:123].sum())
    marks = int(kinds[list(b"!?|\"")].sum())
    distinct = len(np.unique(hashes)) if n else 0
    per = lambda a, b: a / b if b else 0.0
    return (n, chars, symbols, again, repeated), (
        per(symbols, chars), per(int(kinds[65:91].sum()), letters), per(repeated, n), per(again, len(lines)),
        per(marks, n), per(int(kinds[48:58].sum()), chars), per(chars, n), per(distinct, n), float(np.log1p(n)),
    )


def fails_rules(n_words: int, n_repeat_words: int) -> bool:
    """Too short to judge, or more than half of its words in repeated windows."""
    return n_words < 50 or 100 * n_repeat_words > 50 * n_words


@dataclass(frozen=True)
class Trees:
    """Complete binary trees of one depth: inner nodes by level, then leaves."""

    feature: np.ndarray  # trees x inner nodes
    threshold: np.ndarray
    leaf: np.ndarray  # trees x leaves
    base: float

    def scores(self, x: np.ndarray) -> np.ndarray:
        """The probability of good quality for each row of features."""
        trees, inner = self.feature.shape
        each, row = np.arange(trees), np.arange(len(x))[:, None]
        node = np.zeros((len(x), trees), np.int64)
        for _ in range((inner + 1).bit_length() - 1):
            node = 2 * node + 1 + (x[row, self.feature[each, node]] > self.threshold[each, node])
        return 1 / (1 + np.exp(-self.base - self.leaf[each, node - inner].sum(axis=1)))


def fit_trees(x: np.ndarray, y: np.ndarray, signs: tuple[int, ...], trees: int = 60, depth: int = 3, rate: float = 0.2, bins: int = 32, ridge: float = 2.0) -> Trees:
    """Boost `trees` trees on log-loss with histogram splits.

    A split on a feature with sign -1 must give its upper side the smaller
    value, and both sides keep to the bounds set by such splits above them, so
    that the whole tree is monotonic in it.
    """
    inner, n = (1 << depth) - 1, len(y)
    share = np.clip(y.mean(), 0.01, 0.99) if n else 0.5
    base = float(np.log(share / (1 - share)))
    features, thresholds, leaves = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1))
    if not n:
        return Trees(features, thresholds, leaves, base)
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in x.T]
    binned = [np.searchsorted(c, column) for c, column in zip(cuts, x.T)]  # bin k: above cut k - 1, up to cut k
    logit = np.full(n, base)
    for t in range(trees):
        p = 1 / (1 + np.exp(-logit))
        slope, weight = y - p, p * (1 - p)
        node = np.zeros(n, np.int64)
        low, high = np.full(2 * inner + 1, -np.inf), np.full(2 * inner + 1, np.inf)
        for at in range(inner):
            rows = np.flatnonzero(node == at)
            best, middle = 1e-6, 0.0
            clip = lambda v: np.clip(v, low[at], high[at])
            gain = lambda g, h, v: 2 * g * v - (h + ridge) * v * v
            g, h = slope[rows].sum(), weight[rows].sum()
            whole = gain(g, h, clip(g / (h + ridge)))
            for f, sign in enumerate(signs if len(rows) > 1 else ()):
                size = len(cuts[f]) + 1
                gl = np.cumsum(np.bincount(binned[f][rows], slope[rows], size))[:-1]
                hl = np.cumsum(np.bincount(binned[f][rows], weight[rows], size))[:-1]
                left, right = clip(gl / (hl + ridge)), clip((g - gl) / (h - hl + ridge))
                won = gain(gl, hl, left) + gain(g - gl, h - hl, right) - whole
                won[(sign * (right - left) < 0)] = 0
                if len(won) and won.max() > best:
                    k = int(won.argmax())
                    best, middle = float(won[k]), float(left[k] + right[k]) / 2
                    features[t, at], thresholds[t, at] = f, cuts[f][k]
            below, above = 2 * at + 1, 2 * at + 2
            low[[below, above]], high[[below, above]] = low[at], high[at]
            if signs[features[t, at]] < 0 and np.isfinite(thresholds[t, at]):
                low[below], high[above] = middle, middle
            node[rows] = below + (x[rows, features[t, at]] > thresholds[t, at])
        total = np.bincount(node - inner, slope, inner + 1) / (np.bincount(node - inner, weight, inner + 1) + ridge)
        leaves[t] = rate * np.clip(total, low[inner:], high[inner:])
        logit += leaves[t, node - inner]
    return Trees(features, thresholds, leaves, base)


def fit_quality(examples: DataFrame, **settings) -> Trees:
    """Fit trees to a bounded sample of (text, label) rows; statistics are taken in tasks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([statistics(t)[1] for t in texts(batch)], pa.list_(pa.float64())), batch.column("label")], ["x", "label"])

    table = examples.select("text", "label").mapInArrow(run, "x array<double>, label double").toArrow()
    x = np.array(table["x"].to_pylist(), float).reshape(-1, len(FEATURES))
    y = table["label"].to_numpy()
    order = np.lexsort((y, *x.T))  # the same trees in whatever order rows arrive
    return fit_trees(x[order], (y[order] > 0).astype(float), tuple(FEATURES.values()), **settings)


def judge_quality(docs: DataFrame, trees: Trees, least: float = 0.5) -> DataFrame:
    """Judge every row's whole text.

    Adds COUNTS, base_failed (see `fails_rules`), quality (the trees' score,
    0 to 1) and kept: rules passed and a score of at least `least`. A missing
    text has no words and so fails. Names of these columns may not occur in `docs`.
    """
    added = T.StructType([*(T.StructField(c, T.LongType()) for c in COUNTS), T.StructField("base_failed", T.BooleanType()), T.StructField("quality", T.DoubleType()), T.StructField("kept", T.BooleanType())])
    schema = T.StructType([*docs.schema.fields, *added.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [statistics(t) for t in texts(batch)]
            counts = [[c[k] for c, _ in found] for k in range(len(COUNTS))]
            failed = np.array([fails_rules(c[0], c[4]) for c, _ in found], bool)
            score = trees.scores(np.array([x for _, x in found], float).reshape(-1, len(FEATURES)))
            yield pa.RecordBatch.from_arrays([*batch.columns, *(pa.array(c, pa.int64()) for c in counts), pa.array(failed), pa.array(score), pa.array(~failed & (score >= least))], schema.names)

    return docs.mapInArrow(run, schema)
