"""Repeated passages against a count of every window."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest

from salesflow.llm import substrings

DOCS = "doc_id long, text string"


def plain_cut(texts: list[str | None], window: int) -> list[tuple[int, list[bytes]]]:
    split = [(t or "").encode().split() for t in texts]
    seen = Counter(tuple(w[k : k + window]) for w in split for k in range(len(w) - window + 1))
    out = []
    for w in split:
        gone = {p for k in range(len(w) - window + 1) if seen[tuple(w[k : k + window])] > 1 for p in range(k, k + window)}
        out.append((len(w), [x for p, x in enumerate(w) if p not in gone]))
    return out


@pytest.mark.parametrize("window,anchor", [(35, 8), (6, 3)])
def test_cuts_what_a_count_of_all_windows_cuts(spark, window, anchor):
    rng = random.Random(window)
    vocabulary = [f"w{k}" for k in range(300)] + ["É", "a b", "<p>"]
    some = lambda n: rng.choices(vocabulary, k=n)
    shared = [some(n) for n in (window - 1, window, window + 1, 2 * window, 5 * window)]
    texts: list[str | None] = [None, "", " \t\n", "one", "for " * 500, "x " + "for " * 300, " ".join(some(70_000))]
    for _ in range(60):
        parts = [some(rng.randint(0, 40))]
        for _ in range(rng.randint(0, 4)):
            passage = list(rng.choice(shared))
            if rng.random() < 0.3:
                passage[rng.randrange(len(passage))] = "edited"
            parts += [passage, some(rng.randint(0, 10))]
        texts.append(rng.choice([" ", "\n", "  "]).join(w for p in parts for w in p))
    texts += [texts[-1], texts[-2]]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS).repartition(5)
    got = {r.doc_id: r for r in substrings.drop_repeats(docs, window, anchor).collect()}
    for k, (n, kept) in enumerate(plain_cut(texts, window)):
        row = got[k]
        assert (row.n_words, row.n_removed) == (n, n - len(kept)), k
        assert row.kept_sha256 == hashlib.sha256(b" ".join(kept)).hexdigest()
        assert row.text == (b" ".join(kept).decode() if row.n_removed else texts[k])


@pytest.mark.parametrize("phrase", [1, 2, 11, 28, 29, 40])
def test_cuts_a_phrase_that_only_one_document_repeats(spark, phrase):
    words = [f"w{k}" for k in range(phrase)]
    texts = [" ".join(["before", *words * (100 // phrase + 2), "after"]), "another text", " ".join(f"x{k}" for k in range(90))]
    got = {r.doc_id: r for r in substrings.drop_repeats(spark.createDataFrame(list(enumerate(texts)), DOCS)).collect()}
    for k, (n, kept) in enumerate(plain_cut(texts, 35)):
        assert (got[k].n_words, got[k].text.encode().split()) == (n, kept)
    assert got[0].n_removed > 0 == got[1].n_removed


def test_odd_tables(spark):
    assert substrings.drop_repeats(spark.createDataFrame([], DOCS)).count() == 0
    long = " ".join(f"w{k}" for k in range(50))
    rows = [(1, long, 1), (1, long, 1), (None, "own words", 2), (2, long + " and more", None), (2, "another text", 3)]
    got = substrings.drop_repeats(spark.createDataFrame(rows, DOCS + ", version int"))
    assert got.columns == ["doc_id", "text", "version", "n_words", "n_removed", "kept_sha256"]
    assert sorted(map(repr, (tuple(r)[:5] for r in got.collect()))) == sorted(map(repr, [
        (1, "", 1, 50, 50), (1, "", 1, 50, 50), (None, "own words", 2, 2, 0), (2, "and more", None, 52, 50), (2, "another text", 3, 2, 0),
    ]))


def plain_parse(words, repeated, reference, window):
    """Copy from left to right, each time as long as the reference agrees."""
    out, p = [], 0
    while p <= len(words) - window:
        key = tuple(words[p : p + window])
        if key not in repeated:
            p += 1
            continue
        row, at = reference[key]
        n = 1
        while reference.get(tuple(words[p + n : p + n + window])) == (row, at + n) and tuple(words[p + n : p + n + window]) in repeated:
            n += 1
        out.append((p, n + window - 1, row, at))
        p += n + window - 1
    return out


def test_factors_equal_those_of_a_plain_parser(spark):
    """Texts of distinct words and shared passages, so that no document repeats itself."""
    rng, window = random.Random(9), 6
    shared = [[f"s{k}_{j}" for j in range(rng.randint(5, 30))] for k in range(8)]
    texts = []
    for k in range(50):
        parts = [[f"own{k}_{n}_{j}" for j in range(rng.randint(0, 4))] + passage[rng.randint(0, 3) : len(passage) - rng.randint(0, 3)] for n, passage in enumerate(rng.sample(shared, 3))]
        texts.append(" ".join(w for part in parts for w in part))
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS)
    rows = {r.doc_id: r.row for r in docs.select("doc_id", substrings.row_key(docs.doc_id, docs.text).alias("row")).collect()}
    found = {}
    for k, text in enumerate(texts):
        words = text.split()
        for p in range(len(words) - window + 1):
            found.setdefault(tuple(words[p : p + window]), []).append((rows[k], p))
    repeated, reference = {w for w, at in found.items() if len(at) > 1}, {w: min(at) for w, at in found.items()}
    got = {r.row: r.factors for r in substrings.find_factors(docs.repartition(3), window, 3).collect()}
    for k, text in enumerate(texts):
        assert [tuple(f) for f in got.get(rows[k], [])] == plain_parse(text.split(), repeated, reference, window)


def test_spans_name_a_place_with_the_same_words(spark):
    rng = random.Random(10)
    phrase = [f"p{k}" for k in range(9)]
    texts = [" ".join(rng.choices([f"w{k}" for k in range(500)], k=rng.randint(0, 9)) + phrase[rng.randint(0, 3) :] * rng.randint(0, 3)) for _ in range(60)]
    spans = substrings.repeated_spans(spark.createDataFrame(list(enumerate(texts)), DOCS), 6, 3).collect()
    assert len(spans) > 20
    for s in spans:
        copied = texts[s.doc_id].split()[s.start : s.start + s.length]
        assert len(copied) == s.length >= 6 and copied == texts[s.source_id].split()[s.source_start : s.source_start + s.length]
