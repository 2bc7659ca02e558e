"""Both substring removals against brute force on small documents made up here."""

import random
import re

import pytest

from trawl.llm.substrings import remove_repeated_passages
from trawl.llm.suffixes import remove_repeated_bytes, without_repeats


def made_up(seed: int) -> list:
    """Documents with copies, edited copies, shared passages, runs and odd rows."""
    r = random.Random(seed)
    vocabulary = ["".join(r.choice("abcdeé") for _ in range(r.randint(1, 7))) for _ in range(60)]
    sep = lambda: r.choice([" ", " ", " ", "\n", "  ", "\t", " x "])
    make = lambda n: "".join(r.choice(vocabulary) + sep() for _ in range(n))
    shared = [make(r.randint(8, 40)) for _ in range(6)]
    texts = []
    for i in range(120):
        t = make(r.randint(0, 60))
        for _ in range(r.randint(0, 3)):
            t += r.choice(shared) + make(r.randint(0, 6))
        if i % 5 == 4:
            t = texts[r.randrange(len(texts))] or ""
        if i % 7 == 6:
            t = (texts[r.randrange(len(texts))] or "").replace(r.choice(vocabulary), "zz", 2)
        texts.append(t)
    texts += [None, "", " ", "a " * 300, "a " * 200, "-" * 400, "x" + "-" * 90, make(4000) + shared[0]]
    rows = [(i * 3 - 40, t, "k") for i, t in enumerate(texts)]
    rows += [rows[3], rows[50], (None, texts[5], "k"), (rows[9][0], shared[1] + "other text", "k")]
    r.shuffle(rows)
    return rows


def expected(rows: list, split, size: int) -> list:
    units = [split(t) for _, t, _ in rows]
    first = {}
    for (i, _, _), u in zip(rows, units):
        for k in range(len(u) - size + 1 if i is not None else 0):
            w = tuple(u[k: k + size])
            first[w] = min(first.get(w, i), i)
    out = []
    for (i, _, _), u in zip(rows, units):
        gone = [False] * len(u)
        for k in range(len(u) - size + 1 if i is not None else 0):
            if first[tuple(u[k: k + size])] < i:
                gone[k: k + size] = [True] * size
        runs = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        out.append((i, len(u), sum(gone), runs, [x for x, g in zip(u, gone) if not g]))
    return sorted(out, key=repr)


@pytest.mark.parametrize("seed", [1, 2])
def test_passages(spark, seed):
    rows = made_up(seed)
    split = lambda t: [w.encode() for w in re.findall(r"[^\x20\x09-\x0D]+", t or "")]
    want = [(a, b, c, d, b" ".join(e)) for a, b, c, d, e in expected(rows, split, 13)]
    got = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string, rows string").repartition(5)).collect()
    assert sorted([(g.doc_id, g.n_units, g.n_removed, g.n_spans, bytes(g.kept)) for g in got], key=repr) == sorted(want, key=repr)


@pytest.mark.parametrize("seed", [1, 2])
def test_bytes(spark, seed):
    rows = made_up(seed)
    want = [(a, b, c, d, bytes(e)) for a, b, c, d, e in expected(rows, lambda t: list((t or "").encode()), 50)]
    got = remove_repeated_bytes(spark.createDataFrame(rows, "doc_id long, text string, rows string").repartition(5)).collect()
    assert sorted([(g.doc_id, g.n_units, g.n_removed, g.n_spans, bytes(g.kept)) for g in got], key=repr) == sorted(want, key=repr)


def test_long_text_in_slices(spark, monkeypatch):
    import trawl.llm.suffixes as m
    batch = []
    monkeypatch.setattr(m, "SLICE", 1 << 10)
    import pyarrow as pa
    text = "".join(chr(97 + i * i % 23) for i in range(5000))
    for a, skipped, values, offsets in m.byte_units(50)(pa.record_batch([pa.array([text])], names=["__text"])):
        assert bytes(values) == text[skipped: skipped + 1024 + 49].encode()
        batch.append(skipped)
    assert batch == list(range(0, 5000, 1024))


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeated_passages(none).count() == 0
    assert remove_repeated_bytes(none).count() == 0


def test_clashing_columns(spark):
    """Columns named like the added ones pass through the cut texts unharmed."""
    text = "the same sentence stands in both of these documents, word for word"
    rows = [(1, text, 7, "a", 5), (2, "x " + text, 8, "b", 6), (3, None, 9, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept long, n_removed string, n_chars long")
    assert sorted(map(tuple, without_repeats(docs).collect())) == [(1, text, 7, "a", len(text)), (2, "x ", 8, "b", 2), (3, None, 9, None, None)]
    got = {g.doc_id: g for g in remove_repeated_bytes(docs).collect()}
    assert bytes(got[2].kept) == b"x " and got[2].n_removed == len(text)
