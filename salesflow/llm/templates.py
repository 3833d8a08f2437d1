"""Benchmark questions in training text, re-parameterised copies included.

Text is brought to a template: numbers, names and units become typed
placeholders, other words lose case and punctuation. Windows of template words
are joined by hash. A question that was copied with other numbers or names
still matches word for word; its slots must then be filled consistently, the
same benchmark value by the same document value throughout.

A run of capitalised words is one name. Whether a single one that begins a
sentence is a name can't be told, so windows that hold one come in two forms,
with the word and with a placeholder. Windows that are mostly slots say little
as templates; they match by their values.

Template windows of all documents would be far more rows than the documents
have text, and hardly any match. A bitmap of fixed size, which marks the
benchmark's window hashes, drops most of them where they are made. It decides
nothing: what passes is joined and checked.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.llm.words import run_hashes, texts
from salesflow.operators.materialize import CheckpointTables


WINDOW = 8
# Matching windows that flag a document: six in a row are 13 words.
LEAST_WINDOWS = 6
_BITS = 24

UNITS = frozenset(
    "mm cm m km inch inches foot feet yard yards mile miles mg g kg gram grams kilogram kilograms ounce ounces pound pounds ton tons "
    "ml l litre litres liter liters gallon gallons second seconds minute minutes hour hours day days week weeks month months year years "
    "cent cents dollar dollars euro euros percent degree degrees watt watts volt volts joule joules newton newtons".split()
)
_NUMBER = re.compile(r"[+-]?[$€£]?\d[\d.,:/]*(?:%|st|nd|rd|th)?")
_EDGES = "_.,;:!?\"'()[]{}<>|#*&/\\-"
_CACHE = 300_000

# The low bits of a word's code: what it is, and whether a sentence ends with it.
_CAPITAL, _ENDS, _SLOT = 1, 2, 4


def word_code(word: bytes) -> int:
    """A hash of the word's template form, with flags in its three lowest bits."""
    text = word.decode()
    bare, ends = text, 0
    if not text.isalpha():
        bare = text.strip(_EDGES)
        ends = _ENDS if text.rstrip("\"')]}")[-1:] in (".", "!", "?", ":") else 0
    low = bare.lower()
    if low in UNITS:
        form, flags = "<unit>", _SLOT
    elif not bare.isalpha() and _NUMBER.fullmatch(bare):
        form, flags = "<number>", _SLOT
    else:
        form, flags = low, _CAPITAL if bare != low and bare[:1].isupper() and not bare.isupper() else 0
    return xxhash.xxh64_intdigest(form) & ~7 | flags | ends


_NAME = np.uint64(xxhash.xxh64_intdigest("<name>") & ~7)


class _Codes(dict):
    def __missing__(self, word: bytes) -> int:
        code = self[word] = word_code(word)
        return code


class Template:
    """A text's words as template tokens: single words, or runs of words that make one name.

    A sentence begins behind another one and on a new line, as below a heading.
    """

    def __init__(self, text: bytes, codes: _Codes):
        lines = [line.split() for line in text.split(b"\n")]
        words = [*chain.from_iterable(lines)]
        own = np.fromiter(map(codes.__getitem__, words), np.uint64, len(words))
        flags = own.astype(np.int64) & 7
        capital, ends = flags & _CAPITAL > 0, flags & _ENDS > 0
        begins = np.zeros(len(own) + 1, bool)
        begins[np.cumsum([0, *map(len, lines)])] = True
        begins[1:] |= ends
        begins, goes_on = begins[:-1], np.zeros(len(own), bool)
        goes_on[1:] = capital[1:] & capital[:-1] & ~begins[1:]
        self.words, self.first = words, np.flatnonzero(~goes_on)
        self.until = np.append(self.first[1:], len(own))
        self.plain = own[self.first] & ~np.uint64(7)
        self.maybe_name = capital[self.first]
        self.name = self.maybe_name & (~begins[self.first] | (self.until - self.first > 1))
        self.slot = flags[self.first] & _SLOT > 0

    def value(self, token: int) -> str:
        return " ".join(w.decode().strip(_EDGES).lower() for w in self.words[self.first[token] : self.until[token]])

    def windows(self, size: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray | None]]:
        """Start tokens, hashes and the mask of slots (None for windows that match by value) of both forms."""
        if not 0 < size <= len(self.first):
            return

        def within(mask: np.ndarray) -> np.ndarray:
            total = np.concatenate([[0], np.cumsum(mask)])
            return total[size:] - total[:-size]

        doubtful = within(self.maybe_name & ~self.name) > 0
        for names, wanted in ((self.name, None), (self.maybe_name, doubtful)):
            if wanted is not None and not wanted.any():
                continue
            slot = names | self.slot
            hashes, filled = run_hashes(np.where(names, _NAME, self.plain), size), 2 * within(slot) > size
            at = np.flatnonzero(~filled if wanted is None else wanted & ~filled)
            yield at, hashes[at], slot
            if wanted is None and filled.any():
                at, values = np.flatnonzero(filled), {}
                value = lambda q: values[q] if q in values else values.setdefault(q, self.value(q))
                yield at, np.array([xxhash.xxh64_intdigest(" ".join(value(q) for q in range(p, p + size))) for p in at.tolist()], np.uint64), None


def template_windows(rows: DataFrame, key: str, window: int, marked: bytes | None = None, shorter: list[int] | None = None) -> DataFrame:
    """key, position, hash and slot values (NULL for plain words) of template windows.

    Without `marked` a text shorter than a window is one window. With `marked`, a
    bitmap over the top bits of hashes, only windows it marks, of `window` words
    and of each length in `shorter`.
    """
    kind = rows.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = _Codes()
        bitmap = None if marked is None else np.unpackbits(np.frombuffer(marked, np.uint8)).view(bool)
        for batch in batches:
            owner, starts, found, filled = [], [], [], []
            for k, text in enumerate(texts(batch)):
                if len(codes) > _CACHE:
                    codes.clear()
                template = Template(text, codes)
                for size in [min(window, len(template.first))] if bitmap is None else [window, *(shorter or [])]:
                    for places, hashes, slot in template.windows(size):
                        if bitmap is not None:
                            chosen = bitmap[hashes >> np.uint64(64 - _BITS)]
                            places, hashes = places[chosen], hashes[chosen]
                        owner += [k] * len(places)
                        starts += places.tolist()
                        found.append(hashes.view(np.int64))
                        for p in places.tolist():
                            filled.append([template.value(q) if slot is not None and slot[q] else None for q in range(p, p + size)])
            yield pa.RecordBatch.from_arrays(
                [batch.column(key).take(pa.array(owner, pa.int64())), pa.array(starts, pa.int32()), pa.array(np.concatenate([np.empty(0, np.int64), *found])), pa.array(filled, pa.list_(pa.string()))],
                [key, "position", "window", "slots"],
            )

    return rows.select(key, "text").mapInArrow(run, f"{key} {kind}, position int, window long, slots array<string>")


def _bitmap(index: DataFrame) -> bytes:
    """2 ** 24 bits, set for the top bits of every window hash: 2 MB at any benchmark size."""
    marks = index.select(F.shiftrightunsigned("window", 64 - _BITS).cast("int").alias("bit")).distinct()
    words = marks.groupBy(F.expr("bit div 32").alias("word")).agg(F.expr("bit_or(shiftleft(1L, 31 - bit % 32))").alias("bits"))
    out = np.zeros(1 << _BITS - 5, ">u4")
    for batch in words.toArrow().to_batches():
        out[batch.column("word").to_numpy()] = batch.column("bits").to_numpy()
    return out.tobytes()


def find_leaks(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, least: int = LEAST_WINDOWS) -> DataFrame:
    """Benchmark items whose template occurs in documents.

    An item is found at a place of a document if at least `least` of its
    windows match there (all, if it has fewer) and its slots are filled
    consistently. Returns one row per document and item: doc_id, item_id,
    windows (most matched at one place), item_windows and verbatim (whether the
    slots hold the item's own values there). Missing and empty texts match
    nothing; neither do rows without their id. Repeated rows count once.
    """
    save = CheckpointTables(docs.sparkSession, "templates")
    items = benchmark.where(F.col("item_id").isNotNull()).dropDuplicates(["item_id", "text"])
    index = save(template_windows(items, "item_id", window))
    sizes = index.groupBy("item_id").agg(F.count_distinct("position").alias("item_windows"))
    # At most window - 1 lengths.
    shorter = [r.n for r in index.select(F.size("slots").alias("n")).where(F.col("n") < window).distinct().collect()]
    found = save(template_windows(docs.where(F.col("doc_id").isNotNull()), "doc_id", window, _bitmap(index), shorter))
    hits = found.alias("d").join(index.alias("i"), "window").select(
        "doc_id", "item_id", (F.col("d.position") - F.col("i.position")).alias("shift"), F.col("i.position").alias("position"),
        F.arrays_zip(F.col("i.slots").alias("asked"), F.col("d.slots").alias("given")).alias("slots"),
    )
    # One place of a document meets each of an item's windows once, so these groups are as small as an item.
    places = hits.groupBy("doc_id", "item_id", "shift").agg(
        F.count_distinct("position").alias("windows"),
        F.array_distinct(F.filter(F.flatten(F.collect_set("slots")), lambda s: s["asked"].isNotNull())).alias("slots"),
    )
    asked = F.array_distinct(F.transform("slots", lambda s: s["asked"]))
    places = places.where(F.size(asked) == F.size("slots")).withColumn("verbatim", F.forall("slots", lambda s: s["asked"] == s["given"]))
    best = places.join(sizes, "item_id").where(F.col("windows") >= F.least(F.lit(least), "item_windows"))
    return best.groupBy("doc_id", "item_id").agg(F.max("windows").alias("windows"), F.max("item_windows").alias("item_windows"), F.max("verbatim").alias("verbatim"))


def without_leaks(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, least: int = LEAST_WINDOWS) -> DataFrame:
    """The rows of `docs` that hold no benchmark item, also among those without doc_id."""
    keyed = docs.withColumn("__row", F.xxhash64("doc_id", "text"))
    leaked = find_leaks(keyed.select(F.col("__row").alias("doc_id"), "text"), benchmark, window, least).select(F.col("doc_id").alias("__row")).distinct()
    return keyed.join(leaked, "__row", "left_anti").select(*(F.col(f"`{c}`") for c in docs.columns))
