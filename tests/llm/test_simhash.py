"""SimHash near-duplicates against a bit-by-bit comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from salesflow.llm import simhash

DOCS = "doc_id long, text string"


def plain_fingerprint(text: str | None, n: int = 3) -> int:
    words = ("".join(c.lower() if c.isascii() else c for c in text or "")).encode().split()
    if not words:
        return 0
    grams = [b" ".join(words[k : k + n]) for k in range(max(1, len(words) - n + 1))]
    hashes = [xxhash.xxh64_intdigest(g, seed=42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints: list[int]) -> list[int]:
    """The smallest position reachable from each fingerprint over links of two bits or fewer."""
    group = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for a in range(len(prints)):
            for b in range(len(prints)):
                if (prints[a] ^ prints[b]).bit_count() <= 2 and group[b] < group[a]:
                    group[a], changed = group[b], True
    return group


def test_golay_decoding_finds_every_value_within_three_bits():
    index = simhash.codeword_index(np.arange(1 << 23))
    assert np.bincount(index).tolist() == [1 << 11] * (1 << 12)


def test_values_within_two_bits_share_a_key():
    rng = random.Random(1)
    for _ in range(2000):
        a = rng.getrandbits(64)
        b = a
        for bit in rng.sample(range(64), rng.randint(0, 2)):
            b ^= 1 << bit
        keys, owners = simhash.golay_keys(np.array([a, b], np.uint64))
        assert set(keys[owners == 0]) & set(keys[owners == 1])


@pytest.mark.parametrize("limit", [256, 2])
def test_groups_equal_those_of_all_pairs(spark, limit):
    rng = random.Random(2)
    vocabulary = [f"w{k}" for k in range(40)] + ["É", "Ab", " x"]
    texts: list[str | None] = [None, "", " \n\t", "one", "One", "one two", "a b c", "A  b\nc"]
    for _ in range(12):
        base = rng.choices(vocabulary, k=rng.choice([5, 60, 400]))
        for _ in range(8):
            copy = list(base)
            for _ in range(rng.randint(0, 2)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(" ".join(copy))
    texts.append("word " * 70_000)
    got = {r.doc_id: r for r in simhash.near_duplicates(spark.createDataFrame(list(enumerate(texts)), DOCS), limit=limit).collect()}
    prints = [plain_fingerprint(t) for t in texts]
    assert [int(got[k].fingerprint, 16) for k in range(len(texts))] == prints
    assert all(len(r.fingerprint) == 16 for r in got.values())
    assert [got[k].component_id for k in range(len(texts))] == plain_groups(prints)


def test_chain_of_fingerprints_is_one_group(spark):
    """Neighbours differ in two bits, the ends in many; crowded keys take the other way."""
    from salesflow.operators.materialize import CheckpointTables

    chain = [0]
    for k in range(31):
        chain.append(chain[-1] ^ 0b11 << 2 * k)
    frame = spark.createDataFrame([(v,) for v in chain], "fingerprint long")
    save = CheckpointTables(spark, "test")
    for limit in (1, 256):
        roots = simhash.connected_components(simhash.fingerprint_links(frame, save, limit), save).collect()
        assert {r.root for r in roots} == {min(chain)} and len(roots) == len(chain)


def test_odd_tables(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], DOCS)).count() == 0
    rows = [(3, "same words here", "x"), (3, "same words here", "x"), (None, "same words here", None), (9, "other text", "y")]
    wide = spark.createDataFrame(rows, DOCS + ", fingerprint string")
    got = sorted(((r.doc_id, r.component_id) for r in simhash.near_duplicates(wide).collect()), key=str)
    assert got == [(3, 3), (3, 3), (9, 9), (None, 3)]
