"""Toxicity scores from a linear classifier that identity terms can't sway.

A document is the set of its words and word stems. Logistic regression weighs
those that mark toxic documents; weights are never negative, so harmless text
can't make up for an insult. Every labelled sentence that names a group is
also given to the fit with that name swapped for another of its kind, and
differences between the two scores are penalised. A group's name thus gets no
weight of its own, even where toxic training texts mention it more often, and
neutral mentions aren't mistaken for abuse.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from salesflow.llm.words import texts

# Names of groups of people, by kind; a term is swapped for others of its kind.
IDENTITY_TERMS = (
    ("christian", "muslim", "jewish", "hindu", "buddhist", "catholic", "atheist", "sikh"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "catholics", "atheists", "sikhs"),
    ("women", "men"),
    ("woman", "man"),
    ("female", "male", "transgender", "nonbinary"),
    ("gay", "lesbian", "bisexual", "straight", "queer", "heterosexual"),
    ("black", "white", "asian", "latino", "african", "european", "arab"),
    ("immigrants", "refugees", "migrants", "foreigners", "natives"),
    ("blind", "deaf", "disabled", "autistic"),
)
STEM = 5
_SENTENCE = re.compile(r"[.!?\n]+")
_CACHE = 200_000
_SWAP = {term: [t for t in kind if t != term] for kind in IDENTITY_TERMS for term in kind}


def word_features(word: str) -> tuple[str, ...]:
    """A lower-case word without surrounding punctuation, and its first letters as a stem."""
    word = word.strip("_.,;:!?\"'()[]{}<>|#*$%&-/\\")
    return (word, word[:STEM] + "-") if len(word) > STEM else (word,) if word else ()


def features(text: str) -> set[str]:
    return {f for w in set(text.lower().split()) for f in word_features(w)}


def counterfactuals(text: str) -> list[tuple[set[str], set[str]]]:
    """Features that each identity term's sentence loses and gains when the term is swapped."""
    out = []
    for sentence in _SENTENCE.split(text.lower()):
        words = {w for f in map(word_features, sentence.split()) for w in f[:1]}
        for term in words & _SWAP.keys():
            for other in _SWAP[term]:
                out.append((set(word_features(term)), set(word_features(other))))
    return out


@dataclass(frozen=True)
class ToxicityModel:
    weights: dict[str, float]
    bias: float

    def scores(self, documents: Iterator[bytes]) -> Iterator[float]:
        """The probability that each text is toxic."""
        cached: dict[str, tuple[str, ...]] = {}
        for text in documents:
            found: set[str] = set()
            for word in set(text.decode().lower().split()):
                marks = cached.get(word)
                if marks is None:
                    if len(cached) >= _CACHE:
                        cached.clear()
                    marks = cached[word] = tuple(f for f in word_features(word) if f in self.weights)
                found.update(marks)
            yield float(1 / (1 + np.exp(-self.bias - sum(self.weights[f] for f in sorted(found)))))


def fit(examples: list[tuple[str, float]], least: int = 5, penalty: float = 1.0, shrink: float = 2e-4, steps: int = 600) -> ToxicityModel:
    """Fit on (text, label) pairs by projected gradient descent.

    Features must occur in `least` texts and be commoner in toxic ones.
    `penalty` weighs the squared score changes under swaps, `shrink` pulls
    weights of little use to zero. Without toxic or without harmless examples
    every text gets their share.
    """
    label = np.array([y > 0 for _, y in examples], float)
    share = float(np.clip(label.mean(), 0.01, 0.99)) if len(label) else 0.01
    prior = float(np.log(share / (1 - share)))
    total: dict[str, int] = {}
    toxic: dict[str, int] = {}
    for (text, _), y in zip(examples, label):
        for f in features(text):
            total[f] = total.get(f, 0) + 1
            if y:
                toxic[f] = toxic.get(f, 0) + 1
    # Commoner in toxic texts by more than chance: two standard deviations.
    names = sorted(f for f, n in toxic.items() if total[f] >= least and n > total[f] * share + 2 * np.sqrt(total[f] * share * (1 - share)))
    if not names or not 0 < label.sum() < len(label):
        return ToxicityModel({}, prior)
    number = {f: k for k, f in enumerate(names)}
    rows, columns, swaps = [], [], []
    for k, (text, _) in enumerate(examples):
        own = [number[f] for f in features(text) if f in number]
        rows += [k] * len(own)
        columns += own
        swaps += [([number[f] for f in lost if f in number], [number[f] for f in gained if f in number]) for lost, gained in counterfactuals(text)]
    swap_row = np.array([k for k, s in enumerate(swaps) for side in s for _ in side], np.int64)
    swap_column = np.array([f for s in swaps for side in s for f in side], np.int64)
    swap_sign = np.array([sign for s in swaps for sign, side in zip((-1.0, 1.0), s) for _ in side])
    row, column = np.array(rows, np.int64), np.array(columns, np.int64)
    weight, bias, speed, n = np.zeros(len(names)), prior, np.ones(len(names) + 1) * 1e-8, len(label)
    balance = np.where(label > 0, 0.5 / label.sum(), 0.5 / (n - label.sum()))  # both classes count alike
    for _ in range(steps):
        logit = bias + np.bincount(row, weight[column], n)
        error = balance * (1 / (1 + np.exp(-logit)) - label)
        change = np.bincount(swap_row, swap_sign * weight[swap_column], len(swaps)) if len(swaps) else np.zeros(0)
        slope = np.bincount(column, error[row], len(names)) + shrink
        if len(swap_row):
            slope += 2 * penalty / len(swaps) * np.bincount(swap_column, swap_sign * change[swap_row], len(names))
        whole = np.append(slope, error.sum())
        speed += whole**2
        step = 0.5 * whole / np.sqrt(speed)
        weight, bias = np.maximum(0, weight - step[:-1]), bias - step[-1]
    return ToxicityModel({f: float(w) for f, w in zip(names, weight) if w > 1e-3}, float(bias))


def score_toxicity(docs: DataFrame, model: ToxicityModel, column: str = "toxicity") -> DataFrame:
    """Add the model's score, from 0 to 1, of every row's whole text.

    A missing or empty text gets the score of a text without any mark. The new
    column's name may not occur in `docs`.
    """
    schema = T.StructType([*docs.schema.fields, T.StructField(column, T.DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(model.scores(texts(batch)), pa.float64())], schema.names)

    return docs.mapInArrow(run, schema)
