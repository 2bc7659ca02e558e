"""Verdicts on documents made up here: ordinary ones stay, symbol soup goes."""

import random

from trawl.llm.outliers import quality, without_outliers


def test_verdicts(spark):
    r = random.Random(6)
    word = lambda: "".join(r.choice("abcdefghijklm") for _ in range(r.randint(1, 9)))
    rows, odd = [], set(r.sample(range(1500), 75))
    for i in range(1500):
        text = " ".join(word() for _ in range(r.choice([12, 50, 400])))
        if i in odd:
            text = " ".join(word() + "###" for _ in range(100))
        rows.append((i, text, "en" if i % 2 else "de", "hot" if i % 3 else f"s{i % 5}"))
    rows += [(3000, None, "en", "hot"), (3001, "", None, None), (None, "a few words that stand in no table row with an id here", None, None),
             (3002, " ".join(word() for _ in range(60)), None, None), (3003, "one phrase said again " * 9, "en", "hot"), rows[1]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").repartition(4)
    got = {g.doc_id: g for g in quality(docs).collect()}
    assert [g.base_failed for g in map(got.get, (3000, 3001, 3003, None))] == [True, True, True, False]
    wrong = [i for i in range(1500) if got[i].kept == (i in odd)]
    assert not wrong
    assert got[3002].kept and got[3000].n_words == 0
    assert without_outliers(docs).count() == 1500 - 75 + 3
    assert quality(docs.limit(0)).count() == 0


def test_rare_languages_and_moderate_junk(spark):
    """Clean texts of a language with longer words stay; texts with a symbol on
    every third word, or with many repeated lines, go."""
    r = random.Random(7)
    word = lambda least=1, most=9: "".join(r.choice("abcdefghijklmnop") for _ in range(r.randint(least, most)))
    line = lambda: " ".join(word() for _ in range(10))
    rows = [(i, "\n".join(line() for _ in range(r.choice([2, 6, 30]))) + r.choice(["", "", "", " 5%", " a & b"]), "en", f"s{i % 4}") for i in range(1000)]
    rows += [(1000 + i, " ".join(word(5, 16) for _ in range(150 + 40 * i)), "fi", f"s{i % 2}") for i in range(5)]
    lines = [line() for _ in range(140)]
    junk = [" ".join(word() + "#" * (k % 2) for k in range(200)), " ".join(word() + "*" * (k % 3 == 0) for k in range(200)), "\n".join(lines + lines[:40]),
            "\n".join(x for k in range(20) for x in (line(), "more"))]
    rows += [(2000 + i, text, "en", "s1") for i, text in enumerate(junk)] + [(3000 + i, text, "fi", "s9") for i, text in enumerate(junk)]
    got = {g.doc_id: g for g in quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").repartition(4)).collect()}
    assert [i for i in range(1005) if not got[i].kept] == []
    assert [i for i in got if i >= 2000 and got[i].kept] == []
    assert not any(got[2000 + i].base_failed for i in range(2))
