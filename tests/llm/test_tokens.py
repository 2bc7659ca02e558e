"""Ids from chunks equal those of whole texts."""

import os
import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from trawl.llm.tokens import encoded


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_chunks_equal_whole_texts(name):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name)) as f:
        data = f.read()
    whole = Tokenizer.from_str(data)
    r = random.Random(4)
    parts = ["the", "The", "é", "été", "é", "́x", "'ll", "'s", "12", "3", "...", "!", "\n", "\t", "  ", " ", " ", " ", " ",
             "　", " ", "\u0085", "ñ", "中文", "🙂", "<|endoftext|>", "<|startoftext|>", "a <|startoftext|> b", "\x1c", "\x7f", "a", "Σ", "ß", "_", "\r\n", "\x00"]
    texts = [None, "", " ", "  ", " a", "a ", "a  b", " a "] + ["".join(r.choice(parts) for _ in range(r.randint(0, 30))) for _ in range(3000)]
    got = [list(map(int, ids)) for _, rows in encoded(pa.array(texts), data, 7) for ids in rows]
    want = [e.ids + [7] for e in whole.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    assert got == want
