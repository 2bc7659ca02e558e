"""Packing: places without gaps, few sequences, exact ids."""

import itertools
import os
import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from trawl.llm.packing import completed, filling, pack_sequences, plan


def test_filling_wastes_least():
    r = random.Random(2)
    for _ in range(300):
        items = [r.randint(1, 15) for _ in range(r.randint(0, 7))]
        room = r.randint(0, 30)
        counts = np.bincount(items, minlength=31)
        got = filling(counts, room)
        best = max(sum(c) for k in range(len(items) + 1) for c in itertools.combinations(items, k) if sum(c) <= room)
        assert sum(got) == best and (np.bincount(got, minlength=31) <= counts).all()


def test_plan_is_near_the_lower_bound():
    r = np.random.default_rng(1)
    lengths = np.minimum(2048, r.lognormal(6, 1.2, 50_000).astype(int) + 1)
    places = plan(np.bincount(lengths, minlength=2049))
    n = max(places[:, 2]) + 1
    assert n <= -(-lengths.sum() // 2048) * 1.002 + 1


def least_sequences(items, size):
    """Fewest sequences by trying every subset as the last one's content."""
    sums = [sum(x for i, x in enumerate(items) if s >> i & 1) for s in range(1 << len(items))]
    best = [0] * len(sums)
    for s in range(1, len(sums)):
        low, best[s], part = s & -s, len(items), s
        while part:
            if part & low and sums[part] <= size:
                best[s] = min(best[s], best[s ^ part] + 1)
            part = (part - 1) & s
    return best[-1]


def test_few_documents_take_the_fewest_sequences():
    r = random.Random(5)
    cases = [[10, 9, 8, 5, 5, 4, 4, 2]] + [[r.randint(1, 13) for _ in range(r.randint(1, 9))] for _ in range(150)]
    for items in cases:
        found = completed(np.bincount(items, minlength=17))
        assert sorted(x for lengths, times in found for x in lengths * times) == sorted(items)
        assert all(sum(lengths) <= 16 for lengths, _ in found)
        assert sum(times for _, times in found) == least_sequences(items, 16), items


def test_search_is_never_worse_than_best_fit():
    r, size = np.random.default_rng(4), 512
    counts = np.bincount(r.integers(100, 260, 3000), minlength=size + 1)
    left, greedy = counts.copy(), 0
    while left.any():
        largest = np.flatnonzero(left)[-1]
        left[largest] -= 1
        np.subtract.at(left, filling(left, size - largest), 1)
        greedy += 1
    assert sum(times for _, times in completed(counts)) <= greedy


def test_sequences(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    r = random.Random(3)
    rows = [(i, " ".join(r.choice(["the", "of", "training", "xyzzy", "é"]) for _ in range(r.choice([0, 3, 40, 300])))) for i in range(200)]
    rows += [(500, None), (501, ""), (None, "no id"), rows[3], rows[3], (502, "word " * 1000), (503, "a" + " b" * 254)]
    size = 128
    got = pack_sequences(spark.createDataFrame(rows, "doc_id long, text string").repartition(4), path, size=size).collect()
    whole, want = Tokenizer.from_file(path), []
    for i, t in rows:
        ids = [*whole.encode(t or "", add_special_tokens=False).ids, 0]
        first = len(ids) % size or size
        cuts = [0, *range(first, len(ids) + 1, size)] if len(ids) > size else [0, len(ids)]
        want += [(i, k, x, y - x, zlib.crc32(np.array(ids[x:y], "<u4").tobytes())) for k, (x, y) in enumerate(zip(cuts, cuts[1:]))]
    assert sorted(map(str, want)) == sorted(str(tuple(g)[:5]) for g in got)
    bins = defaultdict(list)
    for g in got:
        bins[g.sequence_id].append((g.offset, g.length))
    for b in bins.values():
        at = 0
        for offset, length in sorted(b):
            assert offset == at
            at += length
        assert at <= size
    assert len(bins) <= -(-sum(g.length for g in got) // size) + 2


def test_empty_table(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    assert pack_sequences(spark.createDataFrame([], "doc_id long, text string"), path).count() == 0
