"""Counts against a plain version, on texts made up here."""

import random
import re
from collections import Counter

import pyarrow as pa

from trawl.llm.text_stats import text_stats


def plain(t):
    t = t or ""
    w, lines = re.findall(r"[^\x20\x09-\x0D]+", t), set()
    dup = 0
    for line in t.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            dup += line in lines
            lines.add(line)
    phrases = Counter(tuple(w[i: i + 5]) for i in range(len(w) - 4))
    hit = {i + k for i in range(len(w) - 4) if phrases[tuple(w[i: i + 5])] > 1 for k in range(5)}
    return [len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", t)), dup, len(hit)]


def test_counts():
    r = random.Random(8)
    texts = [None, "", "\n", "a", "a\na", "a\na\n", "\n\na b c d e a b c d e", "#é|é#"]
    texts += ["".join(r.choice(["a", "b", "é", "\n", " ", " ", " ", "a b c d e f", "#", "the\n", "\r\n", " "]) for _ in range(r.randint(0, 60))) for _ in range(800)]
    got = [column.tolist() for _, stats in text_stats(pa.array(texts)) for column in stats.T]
    assert got == [plain(t) for t in texts]
