"""Near-copy groups against all pairs of small documents made up here."""

import random
import re

from trawl.llm import near_copies
from trawl.llm.components import connected_components
from trawl.llm.near_copies import near_copy_groups


def brute_force(rows, width, percent):
    def shingles(t):
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        return {tuple(w[i: i + width]) for i in range(len(w) - width + 1)} or ({tuple(w)} if w else set())
    sets = [(i, shingles(t)) for i, t in rows]
    root = {i: i for i, _ in rows if i is not None}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for i, a in sets:
        for j, b in sets:
            if i is not None and j is not None and a and b and 100 * len(a & b) >= percent * len(a | b):
                x, y = sorted((find(i), find(j)))
                root[y] = x
    return sorted([(i, len(s), None if i is None else find(i)) for i, s in sets], key=repr)


def test_groups(spark):
    r = random.Random(5)
    word = lambda: "".join(r.choice("abcdefghij") for _ in range(r.randint(1, 5)))
    licence = " ".join(word() for _ in range(30))
    texts = [None, "", "  \n ", "one two", "One TWO", "one two three", "a b c d", "A B C D"]
    for _ in range(60):
        base = [word() for _ in range(r.choice([5, 8, 20, 60, 200, 900]))]
        texts.append(" ".join(base))
        for _ in range(r.choice([0, 1, 1, 3, 8])):
            copy = list(base)
            for _ in range(r.randint(0, max(1, len(base) // 25))):
                copy[r.randrange(len(copy))] = word()
            texts.append(" ".join(copy) + r.choice(["", "", " " + licence]))
    chain = [word() for _ in range(300)]  # neighbours link, the ends do not
    for i in range(12):
        chain = chain[6:] + [word() for _ in range(6)]
        texts.append(" ".join(chain))
    rows = [(i * 7 - 100, t) for i, t in enumerate(texts)]
    r.shuffle(rows)
    rows += [rows[1], rows[2], (None, texts[20]), (rows[3][0], texts[30])]
    for width, percent in ((4, 85), (5, 80)):
        got = near_copy_groups(spark.createDataFrame(rows, "doc_id long, text string").repartition(6), width=width, percent=percent).collect()
        assert sorted([tuple(g) for g in got], key=repr) == brute_force(rows, width, percent)


def test_equal_texts_are_compared_once(spark, monkeypatch):
    """Copies add no sketch blocks to join on; an id whose second text is a copy keeps the links of its first."""
    compared, write = [], near_copies.materialize

    def watched(df):
        out = write(df)
        if "hub" in out.columns:
            compared.append({r.doc for r in out.select("doc").distinct().collect()})
        return out
    monkeypatch.setattr(near_copies, "materialize", watched)
    text = lambda a: " ".join(f"{a}{i}" for i in range(200))
    rows = [(i, text("copy")) for i in range(10, 40)] + [(50, text("near")), (50, text("copy")), (60, text("near") + " more")]
    got = near_copy_groups(spark.createDataFrame(rows, "doc_id long, text string"), width=4, percent=85).collect()
    assert {(r.doc_id, r.component_id) for r in got} == {(i, 10) for i in [*range(10, 40), 50, 60]}
    assert compared[0] == {50, 60}


def test_empty_table(spark):
    assert near_copy_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_a_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(50)] + [(1000, i) for i in range(1001, 1100)] + [(7, 7)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(1, 51)}, **{i: 1000 for i in range(1001, 1100)}}
