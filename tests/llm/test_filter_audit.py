"""Filter orders against a replay that applies them one after another. Texts and labels are made up here."""

import random
from collections import Counter
from itertools import permutations

import numpy as np

from trawl.llm.filter_audit import filter_interactions, positional_counts


def words_of(text):
    for c in "\t\n\v\f\r":
        text = text.replace(c, " ")
    return [w for w in text.split(" ") if w]


def replay(rows, labels):
    good = {i for i, q, _ in labels if q == 1}
    toxic = {i for i, _, t in labels if t == 1}
    fails, parts = [], {}
    for k, (i, text, lang) in enumerate(rows):
        t = text or ""
        w = words_of(t)
        fails.append({f for f, bad in (
            ("A", len(w) < 100), ("B", 100 * len(set(w)) < 80 * len(w)), ("C", 100 * sum("A" <= c <= "Z" for c in t) > 10 * len(t)),
            ("D", any(c in "#$%&*|" for c in t)), ("E", i is not None and any(j is not None and j < i and (u or "") == t for j, u, _ in rows))) if bad})
        parts.setdefault(lang or "", []).append(k)
    out = {}
    for part, members in parts.items():
        every = Counter()
        for order in permutations("ABCDE"):
            left = members
            for step, f in enumerate(order, 1):
                gone = [k for k in left if f in fails[k]]
                left = [k for k in left if f not in fails[k]]
                every[f] += len(gone)
                out[part, "".join(order), step] = [
                    len(left), len(gone), sum(f in fails[k] for k in members) - len(gone), sum(fails[k] == {f} for k in members),
                    sum(rows[k][0] in good for k in gone), sum(rows[k][0] in toxic for k in gone)]
        for (p, order, step), row in out.items():
            if p == part:
                row.append(every[order[step - 1]])
    return out


def test_equals_a_replay_of_every_order(spark):
    r = random.Random(13)
    rows = []
    for i in range(400):
        n = r.choice([3, 99, 100, 150])
        pool = r.choice([20, 80, 100000])
        w = [("Ab" if r.random() < 0.3 else "é") * (pool == 20) + str(r.randrange(pool)) + "x" for _ in range(n)]
        text = r.choice([" ", "\n", " \t"]).join(w) + r.choice(["", "", " 5%", " a|b", " ABCDEFGHIJKLMNOPQRSTUVWXYZ" * 5])
        rows.append((i * 3, text, r.choice(["en", "de", None, ""])))
    rows += [(2000 + i, rows[i % 7][1], "en") for i in range(60)] + [(5000, None, "fr"), (5001, "", "fr"), (None, rows[0][1], "fr"), rows[3], rows[3]]
    labels = [(i * 3, i % 2, i % 3 == 0) for i in range(0, 400, 2)] + [(0, None, None), (None, 1, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(5)
    marks = spark.createDataFrame([(a, b, None if c is None else int(c)) for a, b, c in labels], "doc_id long, quality int, toxic int")
    got = {(g.part, g.filter_order, g.step): list(g[3:]) for g in filter_interactions(docs, marks).collect()}
    assert got == replay(rows, [(a, b, c) for a, b, c in labels if a is not None])
    assert filter_interactions(docs.limit(0), marks).count() == 0


def test_positional_counts():
    r = np.random.default_rng(3)
    for n in (0, 1, 2, 3, 4, 5, 26, 27, 1000, 4097):
        x = r.integers(0, 1 << 32, n, dtype=np.uint32)
        assert list(positional_counts(x)) == [int(((x >> np.uint32(b)) & 1).sum()) for b in range(32)]
