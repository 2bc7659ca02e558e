"""The model learns word order from texts made up here."""

import random

import numpy as np

from trawl.llm.masked_lm import CLASSES, ROUNDS, SHAPES, first_weights, log_likelihood, masked_words, model_parts, score, sides, train


def test_probabilities_sum_to_one():
    m = model_parts(first_weights(np.arange(CLASSES * CLASSES)))
    around = np.array([[5, 9, 4000, CLASSES * CLASSES]])
    m["classes"][:] += np.random.default_rng(2).standard_normal(SHAPES["classes"])
    every = np.arange(CLASSES * CLASSES)
    assert abs(np.exp(log_likelihood(m, every, np.repeat(around, len(every), 0))).sum() - 1) < 1e-3


def test_sides_stay_in_the_text():
    end = CLASSES * CLASSES
    assert sides(np.array([1, 2, 3, 4]), np.array([0, 3, 3, 4])).tolist() == [[end, end, 2, 3], [end, 1, 3, end], [1, 2, end, end], [end] * 4]


def test_held_out_order_scores_higher(spark):
    r = random.Random(2)
    phrases = [[f"w{i}x{k}" for k in range(4)] for i in range(25)]
    text = lambda n: [w for _ in range(n) for w in r.choice(phrases)]
    docs = spark.createDataFrame([(i, " ".join(text(60))) for i in range(1500)] + [(-1, None), (-2, "")], "doc_id long, text string").repartition(4)
    model = train(docs)
    held_out = [text(50) for _ in range(40)]
    mixed = [r.sample(t, len(t)) for t in held_out]
    rows = [(i, " ".join(t)) for i, t in enumerate(held_out)] + [(100 + i, " ".join(t)) for i, t in enumerate(mixed)] + [(-1, None), (None, "W1x0")]
    got = {g.doc_id: g for g in score(spark.createDataFrame(rows, "doc_id long, text string"), model).collect()}
    gain = [got[i].per_word - got[100 + i].per_word for i in range(40)]
    print(np.mean([got[i].per_word for i in range(40)]), np.mean(gain))
    assert min(gain) > 0.1
    assert (got[-1].n_words, got[-1].log_likelihood, got[-1].per_word) == (0, 0.0, None) and got[None].n_words == 1
    assert score(docs.limit(0), train(docs.limit(0))).count() == 0


def test_every_word_is_masked_once():
    first = np.array([0, 5, 5, 6, 29])
    assert sorted(np.concatenate([masked_words(first, turn) for turn in range(ROUNDS)])) == list(range(29))


def test_rare_words_have_their_own_probability(spark):
    words = [f"w{i}" for i in range(4500) for _ in range(3)] + [f"r{i}" for i in range(6000) for _ in range(1 + i % 2)]
    random.Random(4).shuffle(words)
    docs = spark.createDataFrame([(i, " ".join(words[i::300])) for i in range(300)], "doc_id long, text string").repartition(4)
    every = spark.createDataFrame([(i, w) for i, w in enumerate(sorted(set(words)))], "doc_id long, text string")
    total = sum(np.exp(r.log_likelihood) for r in score(every, train(docs)).collect())
    assert 0.98 < total < 1.001
