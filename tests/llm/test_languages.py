"""Held-out accuracy and mixtures on languages made up here."""

import random

from trawl.llm.languages import identify, language_profiles


def test_accuracy_and_mixture(spark):
    r = random.Random(9)
    parts = {"aa": ["ka", "lo", "mi", "ren"], "bb": ["sch", "ung", "ein", "ka"], "cc": ["ión", "que", "lo", "ar"]}
    text = lambda lang, n: " ".join("".join(r.choice(parts[lang]) for _ in range(r.randint(1, 4))) for _ in range(n))
    rows = [(i, text(lang, r.choice([5, 30, 200])), lang) for i, lang in enumerate(r.choices(["aa", "bb", "cc"], k=900))]
    docs = spark.createDataFrame(rows + [(5000, None, "aa"), (5001, "text", None)], "doc_id long, text string, lang string").repartition(3)
    profiles = language_profiles(docs.where("doc_id % 3 <> 1"))
    assert profiles[0] == ["aa", "bb", "cc"]
    truth = {i: lang for i, _, lang in rows if i % 3 == 1}
    got = {g.doc_id: g for g in identify(docs, profiles).collect()}
    assert sum(got[i].lang_pred == lang for i, lang in truth.items()) >= 0.98 * len(truth)
    odd = [(1, None), (2, ""), (3, "123 ... !"), (4, "— 12 —"), (5, "ß"), (None, "kalomi"), (6, text("aa", 70) + " " + text("bb", 30)), (7, text("cc", 100))]
    got = {g.doc_id: g for g in identify(spark.createDataFrame(odd, "doc_id long, text string"), profiles).collect()}
    assert [got[i].lang_pred for i in (1, 2, 3, 4)] == ["und"] * 4 and got[5].lang_pred != "und" and got[None].lang_pred == "aa"
    assert set(got[6].shares) == {"aa", "bb"} and abs(got[6].shares["aa"] - 0.7) < 0.08 and got[6].lang_pred == "aa"
    assert list(got[7].shares) == ["cc"] and got[7].score > 0.99


def test_nothing_to_learn_from(spark):
    none = spark.createDataFrame([], "doc_id long, text string, lang string")
    profiles = language_profiles(none)
    assert identify(none, profiles).count() == 0
    assert identify(spark.createDataFrame([(1, "text")], "doc_id long, text string"), profiles).first().lang_pred == "und"
