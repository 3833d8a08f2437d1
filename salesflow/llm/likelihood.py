"""Document scores by masked pseudo-likelihood.

A document's score is the sum of the log-probabilities of all its words, each
given the words on both sides of it; per word, fluent text scores high and
noise low. A word's probability has two factors:

* its class, predicted by a small network from the neighbours' classes. The
  commonest words are classes of their own, all others share one with words of
  the same ending. Each task trains on every word of its documents, from the
  same start, and the networks are averaged by the words they have seen;
* the word within its class, by how often it occurs in the whole corpus. The
  vocabulary is the corpus's own and grows with it. Words never seen share the
  weight of one occurrence per class.

Words that make up a millionth of the corpus or more are few enough to send to
every task. The rest is looked up with a join.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count, islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.llm.arrays import sum_arrays
from salesflow.llm.words import texts
from salesflow.operators.materialize import CheckpointTables

SIDE = 2  # words on each side
WIDTH = 16
CLASSES = 64
ENDINGS = 40
EDGE = 0  # the class beyond both ends of a text
RATE = 4.0
FREQUENT = 1 << 20  # words that make up one in so many are sent to every task
_BATCH = 4096
_CACHE = 300_000


class Vocabulary:
    """Numbers for words, in order of appearance, with each word's hash and ending; forgets them when there are too many."""

    def __init__(self) -> None:
        self.clear()

    def clear(self) -> None:
        self.numbers: dict[bytes, int] = defaultdict(count().__next__)
        self.hashes, self.endings = np.empty(0, np.int64), np.empty(0, np.int64)

    def add(self, words: list[bytes]) -> np.ndarray:
        """The words' numbers; a new word gets the next one."""
        numbers = np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words))
        new = [*islice(reversed(self.numbers), len(self.numbers) - len(self.hashes))][::-1]
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, new), np.uint64, len(new)).view(np.int64)
        endings = np.fromiter((xxhash.xxh32_intdigest(word[-3:]) for word in new), np.int64, len(new)) % ENDINGS
        self.hashes, self.endings = np.concatenate([self.hashes, hashes]), np.concatenate([self.endings, endings])
        return numbers


def _word_groups(batch: pa.RecordBatch) -> Iterator[tuple[int, list[bytes], np.ndarray]]:
    """Lower-case words of several texts at once: the first text's number, the words, and how many each text has."""
    first, words, lengths = 0, [], []
    for k, text in enumerate(texts(batch)):
        own = text.lower().split()
        words += own
        lengths.append(len(own))
        if len(words) > 1 << 16:
            yield first, words, np.array(lengths)
            first, words, lengths = k + 1, [], []
    if lengths:
        yield first, words, np.array(lengths)


def count_words(docs: DataFrame) -> DataFrame:
    """word (a hash of its lower-case form), ending and n, how often it occurs in all texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, counts = Vocabulary(), np.zeros(0, np.int64)

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(vocabulary.hashes), pa.array(vocabulary.endings), pa.array(counts)], ["word", "ending", "n"])

        for batch in batches:
            for _, words, _ in _word_groups(batch):
                more = np.bincount(vocabulary.add(words), minlength=len(vocabulary.hashes))
                more[: len(counts)] += counts
                counts = more
                if len(counts) > _CACHE:
                    yield counted()
                    vocabulary.clear()
                    counts = np.zeros(0, np.int64)
        yield counted()

    return docs.select("text").mapInArrow(run, "word long, ending long, n long").groupBy("word", "ending").agg(F.sum("n").alias("n"))


@dataclass
class WindowNetwork:
    """inner[p] embeds the neighbour at place p; outer and bias give the classes' scores."""

    inner: np.ndarray
    outer: np.ndarray
    bias: np.ndarray

    @classmethod
    def start(cls, seed: int = 1) -> WindowNetwork:
        random = np.random.default_rng(seed)
        draw = lambda *shape: random.normal(0, 0.1, shape).astype(np.float32)
        return cls(draw(2 * SIDE, CLASSES, WIDTH), draw(WIDTH, CLASSES), np.zeros(CLASSES, np.float32))

    def flat(self) -> np.ndarray:
        return np.concatenate([self.inner.ravel(), self.outer.ravel(), self.bias])

    @classmethod
    def of(cls, flat: np.ndarray) -> WindowNetwork:
        a, b = 2 * SIDE * CLASSES * WIDTH, WIDTH * CLASSES
        flat = flat.astype(np.float32)
        return cls(flat[:a].reshape(2 * SIDE, CLASSES, WIDTH), flat[a : a + b].reshape(WIDTH, CLASSES), flat[a + b :])

    def forward(self, near: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hidden values and log-probabilities of all classes, for rows of neighbours."""
        hidden = np.tanh(sum(table[column] for table, column in zip(self.inner, near.T)))
        scores = hidden @ self.outer + self.bias
        scores -= scores.max(axis=1, keepdims=True)
        scores -= np.log(np.exp(scores).sum(axis=1, keepdims=True))
        return hidden, scores

    def learn(self, near: np.ndarray, word: np.ndarray, rate: float) -> None:
        """One step of gradient descent on masked words."""
        hidden, scores = self.forward(near)
        error = np.exp(scores)
        error[np.arange(len(word)), word] -= 1
        error *= rate / len(word)
        back = error @ self.outer.T * (1 - hidden**2)
        self.outer -= hidden.T @ error
        self.bias -= error.sum(axis=0)
        for table, column in zip(self.inner, near.T):
            here = np.zeros((len(column), CLASSES), np.float32)
            here[np.arange(len(column)), column] = 1
            table -= here.T @ back


@dataclass
class Frequencies:
    """Words known to every task, by sorted hash: their class, and their share of it as a logarithm.

    `totals` has the occurrences of each class. Words that aren't listed are rare.
    """

    hashes: np.ndarray
    classes: np.ndarray
    shares: np.ndarray
    totals: np.ndarray

    def look_up(self, vocabulary: Vocabulary, begin: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Class and logarithmic share of each word of a vocabulary from number `begin` on; a rare word's share is NaN."""
        hashes, classes = vocabulary.hashes[begin:], 1 + vocabulary.endings[begin:]
        if not len(self.hashes):
            return classes, np.full(len(hashes), np.nan)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        known = self.hashes[at] == hashes
        return np.where(known, self.classes[at], classes), np.where(known, self.shares[at], np.nan)


def word_frequencies(counts: DataFrame, frequent: int = FREQUENT) -> Frequencies:
    """Classes and shares of the words that make up one in `frequent` or more, from `count_words`."""
    own = counts.orderBy(F.desc("n"), "word").limit(CLASSES - 1 - ENDINGS).toArrow()
    by_ending = counts.groupBy("ending").agg(F.sum("n").alias("n")).toArrow()
    totals = np.zeros(CLASSES)
    totals[1 + by_ending["ending"].to_numpy()] = by_ending["n"].to_numpy()
    # At most `frequent` words can have such a share.
    listed = pa.concat_tables([own, counts.where(F.col("n") >= totals.sum() / frequent).toArrow()])
    hashes, first = np.unique(listed["word"].to_numpy(), return_index=True)
    n, classes = listed["n"].to_numpy()[first], 1 + listed["ending"].to_numpy()[first]
    np.subtract.at(totals, 1 + own["ending"].to_numpy(), own["n"].to_numpy())
    totals[1 + ENDINGS : 1 + ENDINGS + own.num_rows] = own["n"].to_numpy()
    classes[np.searchsorted(hashes, own["word"].to_numpy())] = 1 + ENDINGS + np.arange(own.num_rows)
    alone = classes > ENDINGS
    return Frequencies(hashes, classes, np.where(alone, 0.0, np.log(n / (totals[classes] + 1))), totals)


def _neighbours(padded: np.ndarray, at: np.ndarray) -> np.ndarray:
    return padded[at[:, None] + np.array([d for d in range(-SIDE, SIDE + 1) if d])]


class Reader:
    """Cuts texts into words and gives their classes and shares."""

    def __init__(self, frequencies: Frequencies):
        self.frequencies = frequencies
        self.vocabulary = Vocabulary()
        self.classes, self.shares = np.empty(0, np.int64), np.empty(0)

    def groups(self, batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Texts in groups: the first one's number, all words' numbers, their classes with edges around each text, and text lengths."""
        for first, words, lengths in _word_groups(batch):
            yield first, *self._numbered(words, lengths), lengths

    def _numbered(self, words: list[bytes], lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if len(self.vocabulary.numbers) > _CACHE:
            self.vocabulary.clear()
            self.classes, self.shares = np.empty(0, np.int64), np.empty(0)
        numbers = self.vocabulary.add(words)
        classes, shares = self.frequencies.look_up(self.vocabulary, len(self.classes))
        self.classes, self.shares = np.concatenate([self.classes, classes]), np.concatenate([self.shares, shares])
        padded = np.full(len(numbers) + SIDE * (len(lengths) + 1), EDGE)
        padded[places(lengths)] = self.classes[numbers]
        return numbers, padded


def places(lengths: np.ndarray) -> np.ndarray:
    """Where the words of a group are among its classes with edges."""
    return np.arange(lengths.sum()) + SIDE * (1 + np.repeat(np.arange(len(lengths)), lengths))


def train(docs: DataFrame, frequencies: Frequencies, rate: float = RATE) -> WindowNetwork:
    """Average of the networks that all tasks train on every word of their documents, beginning with class frequencies."""
    begin = WindowNetwork.start()
    begin.bias = np.log((frequencies.totals + 1) / (frequencies.totals + 1).sum()).astype(np.float32)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, network, seen = Reader(frequencies), WindowNetwork.of(begin.flat()), 0
        for batch in batches:
            for _, _, padded, lengths in reader.groups(batch):
                # Mixed, so that a step doesn't follow one text alone.
                masked = np.random.default_rng(seen).permutation(places(lengths))
                for at in range(0, len(masked), _BATCH):
                    part = masked[at : at + _BATCH]
                    network.learn(_neighbours(padded, part), padded[part], rate * len(part) / _BATCH)
                seen += len(masked)
        if seen:
            yield pa.RecordBatch.from_arrays([pa.array([np.append(network.flat().astype(np.float64) * seen, seen)])], ["weights"])

    total = sum_arrays(docs.select("text").mapInArrow(run, "weights array<double>"))
    return begin if total is None else WindowNetwork.of(total[:-1] / total[-1])


def score_likelihood(docs: DataFrame, frequent: int = FREQUENT) -> DataFrame:
    """doc_id, n_words, log_likelihood (natural logarithm, summed) and per_word, its mean, of every row.

    Vocabulary, frequencies and network come from all of `docs`. A missing text,
    like one without words, has likelihood 0 and no mean. Repeated rows and rows
    without doc_id are scored each by itself. Other columns play no part.
    `frequent` decides which words tasks know without a join, not the result.
    """
    save = CheckpointTables(docs.sparkSession, "likelihood")
    counts = save(count_words(docs))
    frequencies = word_frequencies(counts, frequent)
    network = train(docs, frequencies)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader(frequencies)
        for batch in batches:
            n_words, total, rare, rare_of = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows), [], []
            for first, numbers, padded, lengths in reader.groups(batch):
                place, owner = places(lengths), first + np.repeat(np.arange(len(lengths)), lengths)
                n_words[first : first + len(lengths)] = lengths
                shares = reader.shares[numbers]
                unknown = np.isnan(shares)
                total += np.bincount(owner, np.where(unknown, 0, shares), len(total))
                rare.append(reader.vocabulary.hashes[numbers[unknown]])
                rare_of.append(owner[unknown])
                for at in range(0, len(place), _BATCH):
                    part = place[at : at + _BATCH]
                    _, scores = network.forward(_neighbours(padded, part))
                    total += np.bincount(owner[at : at + _BATCH], scores[np.arange(len(part)), padded[part]], len(total))
            ends = np.searchsorted(np.concatenate([np.empty(0, np.int64), *rare_of]), np.arange(batch.num_rows + 1))
            words = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.empty(0, np.int64), *rare])))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(n_words), pa.array(total), words], ["doc_id", "n_words", "known", "rare"])

    scored = docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_words long, known double, rare array<long>")
    scored = save(scored.withColumn("row", F.monotonically_increasing_id()))
    totals = F.get(F.array(*[F.lit(float(t)) for t in frequencies.totals]), (1 + F.col("ending")).cast("int"))
    shares = counts.select("word", F.log(F.col("n") / (totals + 1)).alias("share"))
    # Summed in whole billionths, so that the order of rows doesn't matter.
    looked_up = scored.select("row", F.explode("rare").alias("word")).join(shares, "word").groupBy("row").agg((F.sum(F.round(F.col("share") * 1e9).cast("long")) / 1e9).alias("more"))
    total = F.col("known") + F.coalesce("more", F.lit(0.0))
    return scored.drop("rare").join(looked_up, "row", "left").select("doc_id", "n_words", total.alias("log_likelihood"), F.when(F.col("n_words") > 0, total / F.col("n_words")).alias("per_word"))
