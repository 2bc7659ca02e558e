"""Token files: an exact round trip."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from trawl.llm.token_files import opened, read_token_files, write_token_files


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_round_trip(spark, tmp_path, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    r = random.Random(1)
    rows = [(i * 5 - 300, " ".join(r.choice(["alpha", "Beta", "gamma", "1", "é"]) for _ in range(r.choice([0, 2, 30, 900])))) for i in range(300)]
    rows += [(5000, None), (None, "no id"), rows[4], (rows[5][0], "same id"), (1 << 40, "far")]
    r.shuffle(rows)
    write_token_files(spark.createDataFrame(rows, "doc_id long, text string").repartition(5), f"{tmp_path}/t", path, 1)
    got = sorted(read_token_files(spark, f"{tmp_path}/t").collect(), key=lambda g: g.start)
    whole = Tokenizer.from_file(path)
    ids = lambda t: [*whole.encode(t or "", add_special_tokens=False).ids, 1]
    key = lambda x: (x[0] is not None, x[0] or 0)
    assert [g.doc_id for g in got] == [i for i, _ in sorted(rows, key=key)]
    assert [g.start for g in got] == np.cumsum([0, *[g.n_tokens for g in got]])[:-1].tolist()
    assert sorted(str((g.doc_id, np.frombuffer(g.ids, "<u4").tolist())) for g in got) == sorted(str((i, ids(t))) for i, t in rows)
    some = read_token_files(spark, f"{tmp_path}/t", [5000, 1 << 40, 77777]).collect()
    assert sorted(some) == sorted(g for g in got if g.doc_id in (5000, 1 << 40))


def test_another_dictionary_is_refused():
    with pytest.raises(ValueError):
        opened(b"TOK1" + b"a" * 32 + b"\2" + b"\0" * 8, b"b" * 32)


def test_empty_table(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), f"{tmp_path}/t", path, 1)
    assert read_token_files(spark, f"{tmp_path}/t").count() == 0
