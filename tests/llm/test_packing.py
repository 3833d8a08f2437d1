"""Packing: an exact round trip of every document's ids, and little padding."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from salesflow.llm import packing

DOCS = "doc_id long, text string"


@pytest.fixture(scope="module")
def tokenizer():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_ids_equal_those_of_the_tokenizer_file(tokenizer):
    plain = Tokenizer.from_file(tokenizer)
    plain.encode_special_tokens = True
    for text in ["", " ", "Don't  stop\n\n at 12,5 €!", "é漢字🙂​", "<|endoftext|>", "a" * 3000, " " * 500_000 + "x"]:
        assert packing.token_ids(text, tokenizer).tolist() == plain.encode(text, add_special_tokens=False).ids


def test_sequences_hold_every_document_whole(spark, tokenizer):
    rng = random.Random(3)
    texts: list[str | None] = [None, "", "one"] + [" ".join(rng.choices(["to", "be", "or", "Ünlü", "42"], k=rng.choice([3, 90, 700, 5000]))) for _ in range(300)]
    pieces = packing.pack(spark.createDataFrame(list(enumerate(texts)), DOCS).repartition(3), tokenizer, length=256).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    for k, text in enumerate(texts):
        parts = sorted(by_doc[k], key=lambda p: p.start)
        ids = np.frombuffer(b"".join(p.ids for p in parts), "<u4").tolist()
        assert ids == [*packing.token_ids(text or "", tokenizer).tolist(), 0]
        assert {p.doc_tokens for p in parts} == {len(ids)}
        assert [p.start for p in parts] == [sum(q.length for q in parts[:n]) for n in range(len(parts))]
    for parts in by_sequence.values():
        parts.sort(key=lambda p: p.offset)
        assert [p.offset for p in parts] == [sum(q.length for q in parts[:n]) for n in range(len(parts))]
        assert sum(p.length for p in parts) <= 256
    assert sum(sum(p.length for p in s) < 256 for s in by_sequence.values()) <= 3


def test_rule_takes_the_level_with_the_smallest_sum_of_squares():
    rng = random.Random(4)
    packer = packing.Packer(12)
    for _ in range(400):
        size = rng.randint(1, 11)
        costs = {}
        for level in [0, *(h for h in range(1, 13 - size) if packer.levels[h])]:
            after = packer.levels.copy()
            after[level] -= level > 0
            after[level + size] += level + size < 12
            costs[level] = int((after**2).sum())
        assert costs[packer.best_level(size)] == min(costs.values())
        packer.add(0, 0, np.zeros(size, "<u4"))


def test_odd_tables(spark, tokenizer):
    assert packing.pack(spark.createDataFrame([], DOCS), tokenizer).count() == 0
    rows = [(5, "x", "a"), (5, "x", "a"), (None, "y", None)]
    got = packing.pack(spark.createDataFrame(rows, DOCS + ", start string").coalesce(1), tokenizer).collect()
    assert sorted((str(r.doc_id), r.length) for r in got) == [("5", 2), ("5", 2), ("None", 2)]
