"""Benchmark passages planted in documents made up here."""

import random
from itertools import combinations

from trawl.llm.decontamination import MASKS, find_leaks, without_leaks


def test_masks_survive_three_changes_in_thirteen_words():
    for changed in combinations(range(13), 3):
        assert any(not {at + o for o in mask} & set(changed) for mask in MASKS for at in range(13 - mask[-1]))


def test_planted_passages(spark):
    r = random.Random(3)
    word = lambda: "".join(r.choice("abcdefghijk") for _ in range(r.randint(1, 6)))
    make = lambda n: [word() for _ in range(n)]
    items = [make(r.randint(13, 50)) for _ in range(40)]
    rows, want = [], set()
    for i in range(300):
        text = make(r.randint(0, 120))
        if i % 3 == 0:
            k = r.randrange(len(items))
            a = r.randint(0, len(items[k]) - 13)
            passage = items[k][a: r.randint(a + 13, len(items[k]))]
            for j in range(0, len(passage), 13):  # three changes in thirteen words at most
                for at in r.sample(range(j, min(len(passage), j + 13)), min(r.randint(0, 1), len(passage) - j)):
                    passage[at] = "changed"
            at = r.randint(0, len(text))
            text[at:at] = passage
            want.add((i, k))
        rows.append((i, (" " if i % 2 else "\n").join(text).upper() if i % 5 == 0 else " ".join(text)))
    rows += [(900, None), (901, ""), (None, " ".join(items[0])), (902, " ".join(items[0][:6]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    bench = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)] + [(77, None), (78, ""), (79, "a b")], "item_id long, text string")
    got = find_leaks(docs, bench).collect()
    assert {(g.doc_id, g.item_id) for g in got} == want | {(None, 0)}
    assert all(g.n_matched <= g.n_words for g in got)
    kept = [x.doc_id for x in without_leaks(docs, bench).collect()]
    assert set(kept) == {i for i, _ in rows if i is not None} - {i for i, _ in want}
    assert find_leaks(docs, bench.limit(0)).count() == 0 and find_leaks(docs.limit(0), bench).count() == 0


def test_short_items_and_rows_without_id(spark):
    """Short items are found with one change in 5 to 8 words and two in 9 or 10,
    whichever words change; those under 4 words only as whole documents."""
    rows, want = [(None, "nothing of interest here"), (None, "q4w0 q4w1 q4w2 q4w3"), (5, "clean"), (5, "q2w0 q2w1"), (6, "so q2w0 q2w1 it is")], {(5, 2), (None, 4)}
    items = [(n, " ".join(f"q{n}w{k}" for k in range(n))) for n in range(1, 13)]
    for n, text in items:
        for k in range(3):
            for changed in combinations(range(n), k):
                i = 1000 + len(rows)
                rows.append((i, "before " * (n > 3) + " ".join("x" if j in changed else w for j, w in enumerate(text.split())) + " after" * (n > 3)))
                if k <= 3 * n // 13:
                    want.add((i, n))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    bench = spark.createDataFrame(items, "item_id long, text string")
    assert {(g.doc_id, g.item_id) for g in find_leaks(docs, bench).collect()} == want
    leaking = {i for i, _ in want}
    kept = sorted(map(str, (tuple(x) for x in without_leaks(docs, bench).collect())))
    assert kept == sorted(str(r) for r in rows if r[0] not in leaking or r in (rows[0], rows[2]))


def test_alignments_that_all_fail(spark):
    """A seed's five words alone propose a passage; with no true one beside it, nothing is found."""
    item = [f"w{k}" for k in range(20)]
    text = [w if k in MASKS[0] else f"other{k}" for k, w in enumerate(item)]
    docs = spark.createDataFrame([(1, " ".join(text))], "doc_id long, text string")
    bench = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    assert find_leaks(docs, bench).count() == 0
    assert without_leaks(docs, bench).count() == 1
