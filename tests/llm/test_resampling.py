"""Importance resampling against a plain count of words and pairs, on texts made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

from salesflow.llm import resampling

DOC_SCHEMA = "doc_id long, text string, score string, rank int"


def plain_features(text, buckets):
    low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", low)
    return [crc32(f.encode()) % buckets for f in words + [f"{a} {b}" for a, b in zip(words, words[1:])]], len(words)


def plain_resample(docs, target, percent, min_words, seed, buckets):
    found = [(doc_id, *plain_features(text, buckets)) for doc_id, text in docs]
    s = Counter(b for _, own, _ in found for b in own)
    t = Counter(b for text in target for b in plain_features(text, buckets)[0])
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets))))
    rows = []
    for doc_id, own, n_words in found:
        weight = sum(map(gain, own)) // len(own) if own else 0
        h = int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
        rows.append((doc_id, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), n_words))
    fit = sorted((r for r in rows if r[4] >= min_words), key=lambda r: (-r[3], r[0]))
    rank = {r[0]: k for k, r in enumerate(fit[: percent * len(fit) // 100], 1)}
    return sorted((*r[:4], rank.get(r[0])) for r in rows)


def test_draw_equals_a_plain_count(spark):
    rng = random.Random(5)
    words = ["Ab", "cd", "ÄÖ", "ß9", "x", "the", "THE", "中文", "no-go", "a\x00b", "é", "_"]
    texts = [" \n.,"[k % 4].join(rng.choices(words, k=rng.choice([1, 5, 30, 60]))) for k in range(200)]
    docs = list(enumerate([None, "", "...", "single", "word " * 30_000, *texts, texts[0], texts[0]]))
    target = [None, "", "the x the x", *texts[:3]]
    frame = spark.createDataFrame([(k, t, "z", 1) for k, t in docs], DOC_SCHEMA).repartition(3)
    items = spark.createDataFrame([(t,) for t in target], "text string")
    for buckets in (50, 10_000):
        got = resampling.resample(frame, items, percent=40, min_words=6, buckets=buckets)
        assert sorted(map(tuple, got.collect()), key=lambda r: r[0]) == plain_resample(docs, target, 40, 6, 7, buckets)


def test_empty_tables_and_missing_ids(spark):
    frame = spark.createDataFrame([(None, "a b c", "", 0), (1, "a b c", "", 0), (1, "a b c", "", 0)], DOC_SCHEMA)
    items = spark.createDataFrame([("a b",)], "text string")
    got = resampling.resample(frame, items, percent=100, min_words=1).collect()
    assert sorted((r.doc_id, r.rank) for r in got if r.doc_id) == [(1, 1), (1, 2)]
    assert [(r.score, r.rank, r.n_features) for r in got if r.doc_id is None] == [(None, None, 5)]
    assert resampling.resample(frame.where("false"), items).count() == 0
    assert resampling.resample(frame, items.where("false"), min_words=1, percent=50).where("rank is not null").count() == 1


def test_documents_like_the_target_are_drawn_more_often(spark):
    rng = random.Random(1)
    kinds = [["apple", "pear", "plum", "fig"], ["iron", "steel", "zinc", "lead"]]
    docs = spark.createDataFrame([(k, " ".join(rng.choices(kinds[k % 2], k=30)), "", 0) for k in range(400)], DOC_SCHEMA)
    target = spark.createDataFrame([(" ".join(rng.choices(kinds[1], k=30)),) for _ in range(20)], "text string")
    drawn = [r.doc_id % 2 for r in resampling.resample(docs, target).where("rank is not null").collect()]
    assert len(drawn) == 100 and sum(drawn) > 70
