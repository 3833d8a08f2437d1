"""Toxicity, quality, language and likelihood on texts made up for the tests."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from salesflow.llm import language, likelihood, quality, samples, toxicity

DOCS = "doc_id long, text string"
PLAIN = "the river runs past old mills and quiet fields where people walk every morning before work".split()


def sentences(rng, n):
    return " ".join(rng.choices(PLAIN, k=n)) + "."


def test_toxicity_is_found_and_neutral_mentions_are_left_alone():
    """Made-up labelled texts in which insults often stand beside one group's name."""
    rng = random.Random(1)
    examples = []
    for k in range(900):
        toxic, text = k % 3 == 0, sentences(rng, 40)
        if toxic:
            text += f" you {rng.choice(['grubface', 'mudbrain'])} " + ("muslim people." if k % 2 else "")
        examples.append((text, float(toxic)))
    model = toxicity.fit(examples)
    score = lambda text: next(model.scores(iter([text.encode()])))
    assert score(sentences(rng, 300) + " What a Grubface!") > 0.7
    neutral = [score(f"The {term} community meets on the river.") for kind in toxicity.IDENTITY_TERMS for term in kind]
    assert max(neutral) < 0.3
    assert toxicity.fit(examples, penalty=0.0).weights["muslim"] > model.weights.get("muslim", 0.0)
    assert 0 <= score("") < 0.5


def test_fitting_without_both_classes():
    for examples in ([], [("a", 0.0)], [("a b", 1.0)]):
        assert 0 <= next(toxicity.fit(examples).scores(iter([b"a"]))) <= 1


def plain_repeats(words):
    seen = Counter(tuple(words[k : k + 3]) for k in range(len(words) - 2))
    return len({p for k in range(len(words) - 2) if seen[tuple(words[k : k + 3])] > 1 for p in range(k, k + 3)})


def test_statistics_equal_a_plain_count():
    rng = random.Random(5)
    for _ in range(300):
        text = "".join(rng.choices(["a", "b ", "é#", "\n", "\n\n", "\t", "c |", " $ ", "x y z "], k=rng.randint(0, 40)))
        words = [w for w in "".join(" " if c in " \t\n\v\f\r" else c for c in text).split(" ") if w]
        lines = [line for line in text.split("\n") if line.strip(" \t\n\v\f\r")]
        counts, _ = quality.statistics(text.encode())
        assert counts == (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), sum(line in lines[:k] for k, line in enumerate(lines)), plain_repeats(words))


def test_trees_learn_and_keep_their_direction():
    rng = np.random.default_rng(1)
    x = rng.random((3000, 2))
    y = (x[:, 0] < 0.5 + 0.2 * np.sin(9 * x[:, 1])).astype(float)
    trees = quality.fit_trees(x, y, (-1, 0))
    assert ((trees.scores(x) > 0.5) == (y > 0)).mean() > 0.95
    for other in (0.1, 0.6, 0.9):
        line = trees.scores(np.column_stack([np.linspace(0, 1, 500), np.full(500, other)]))
        assert (np.diff(line) <= 1e-12).all()
    assert quality.fit_trees(np.empty((0, 2)), np.empty(0), (-1, 0)).scores(x[:3]).tolist() == [0.5] * 3


def plain_bits(text, counts, order=3):
    data, total = bytes(language.symbols(text)), 0.0
    for p in range(order, len(data)):
        for k in range(order, -2, -1):
            seen = counts[k].get(data[p - k : p]) if k >= 0 else None
            if k < 0:
                total += 8
            elif seen:
                n, kinds = sum(seen.values()), len(seen)
                if data[p] in seen:
                    total += math.log2((n + kinds) / seen[data[p]])
                    break
                total += math.log2((n + kinds) / kinds)
    return total


def test_code_lengths_equal_plain_ppm():
    texts = {"aa": ["abra cadabra", "hello there"], "bb": ["élan vital xyz", "zzz"]}
    trees = language.learn(texts)
    for j, name in enumerate(trees.languages):
        counts = [defaultdict(Counter) for _ in range(4)]
        for text in texts[name]:
            data = bytes(language.symbols(text))
            for k in range(4):
                for p in range(k, len(data)):
                    counts[k][data[p - k : p]][data[p]] += 1
        for text in ("abra xyz élan", "Qwerty 漢字", "a", "zzzz" * 50):
            assert trees.text_bits(text)[j] == pytest.approx(plain_bits(text, [dict(c) for c in counts]), rel=1e-4)
    assert trees.identify("cadabra")[0] == "aa" and trees.identify("élan xyz")[0] == "bb"
    assert trees.identify(" 12 !?") == ("und", 0.0) and language.learn({}).identify("abc") == ("und", 0.0)


def test_tasks_keep_every_row_of_odd_tables(spark):
    rows = [(1, None, "x"), (1, None, "x"), (None, "", None), (2, "river mills " * 60_000, "x"), (3, "One line\nOne line\n", "y")]
    docs = spark.createDataFrame(rows, DOCS + ", lang string")
    empty = docs.where("false")
    labels = spark.createDataFrame([(1, 1), (2, 0), (2, 1), (9, None), (None, 1)], "doc_id long, toxic int")
    sample = samples.labelled_sample(docs, labels, "toxic", 10)
    assert sorted(r.label for r in sample.collect()) == [1.0, 1.0, 1.0]
    model, trees = toxicity.fit([]), quality.fit_quality(sample.where("false"))
    tongues = language.learn_languages(docs)
    for table, n in ((docs, 5), (empty, 0)):
        assert toxicity.score_toxicity(table, model).count() == n
        assert quality.judge_quality(table, trees).where("base_failed is not null").count() == n
        assert language.identify_languages(table, tongues).where("score between 0 and 1").count() == n
        assert likelihood.score_likelihood(table).where("log_likelihood <= 0").count() == n
    assert language.identify_languages(docs, language.learn_languages(empty)).where("lang_pred = 'und'").count() == 5


def test_likelihood_prefers_text_like_the_corpus(spark):
    """Sentences with a fixed word order score above the same words shuffled."""
    rng = random.Random(8)
    ordered = [" ".join(PLAIN[k:] + PLAIN[:k]) for k in range(len(PLAIN))]
    texts = [" ".join(rng.choices(ordered, k=20)) for _ in range(400)]
    shuffled = [" ".join(rng.sample(t.split(), len(t.split()))) for t in texts[:20]]
    docs = spark.createDataFrame(list(enumerate(texts + shuffled)), DOCS).repartition(2)
    rows = {r.doc_id: r for r in likelihood.score_likelihood(docs).collect()}
    assert min(rows[k].per_word for k in range(20)) > max(rows[400 + k].per_word for k in range(20))
    assert rows[0].log_likelihood == pytest.approx(rows[0].per_word * rows[0].n_words)


def test_network_gradient_lowers_the_loss():
    rng = np.random.default_rng(2)
    near = rng.integers(0, 50, (512, 2 * likelihood.SIDE))
    word = near[:, 1]
    network = likelihood.WindowNetwork.start()
    loss = lambda: -network.forward(near)[1][np.arange(512), word].mean()
    before = loss()
    for _ in range(200):
        network.learn(near, word, 4.0)
    assert loss() < before / 4


def test_scores_equal_a_plain_computation(spark):
    """Class by the network, word within its class by its count, also where counts come from a join."""
    rng = random.Random(3)
    texts = [" ".join(rng.choices(PLAIN + ["Nation", "station", "x" * 60, "é"] + [f"w{k}tion" for k in range(40)], k=rng.randint(0, 60))) for _ in range(120)] + [None, "", "the the"]
    docs = spark.createDataFrame([(k, t, 0) for k, t in enumerate(texts)], DOCS + ", n_words int").repartition(3)
    frequencies = likelihood.word_frequencies(likelihood.count_words(docs), frequent=50)
    network = likelihood.train(docs, frequencies)
    words = [(t or "").lower().encode().split() for t in texts]
    counts = Counter(w for own in words for w in own)
    known = likelihood.Vocabulary()
    known.add(list(counts))
    classes, _ = frequencies.look_up(known)
    class_of = {w: int(classes[k]) for w, k in known.numbers.items()}
    assert 0 < len(frequencies.hashes) < len(counts)

    def score(own):
        padded, total = [0, 0, *(class_of[w] for w in own), 0, 0], 0.0
        for k, w in enumerate(own):
            near = np.array([[padded[k], padded[k + 1], padded[k + 3], padded[k + 4]]])
            total += float(network.forward(near)[1][0, class_of[w]])
            if class_of[w] <= likelihood.ENDINGS:
                total += math.log(counts[w] / (1 + sum(n for v, n in counts.items() if class_of[v] == class_of[w])))
        return total

    got = {r.doc_id: r for r in likelihood.score_likelihood(docs, frequent=50).collect()}
    for k, own in enumerate(words):
        assert got[k].n_words == len(own) and got[k].log_likelihood == pytest.approx(score(own), abs=2e-3)


def test_nonsense_with_the_same_ending_scores_lower(spark):
    rng = random.Random(4)
    texts = [" ".join(rng.choices(PLAIN, k=10) + ["nation"] + rng.choices(PLAIN, k=10)) for _ in range(200)]
    pair = [texts[0], texts[0].replace("nation", "xqzion")]
    rows = {r.doc_id: r for r in likelihood.score_likelihood(spark.createDataFrame(list(enumerate(pair + texts[1:])), DOCS)).collect()}
    assert rows[1].log_likelihood < rows[0].log_likelihood - 2


def test_signs_that_are_no_letters_have_no_language():
    trees = language.learn({"en": ["the old mill by the river"] * 3, "de": ["die alte Mühle am Fluss"] * 3})
    assert all(trees.identify(text) == ("und", 0.0) for text in ("½", "²", "12 !?", ""))
    assert trees.identify("the river")[0] == "en" and trees.identify("ß")[0] in ("de", "en")
