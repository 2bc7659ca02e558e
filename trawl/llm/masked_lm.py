"""Scores of documents under a masked language model.

The model predicts each word from the two words on either side: their vectors
are weighted by place and added up, and a two-step softmax gives the word's
class and the word within it. It is trained in numpy where the documents lie.
In each round every task starts from the shared weights, masks some words of
each of its documents, and follows the gradient; the weights of all tasks are
then averaged by the words they saw. The rounds mask different words, until
each was masked once. A document's score is the sum of the log-probabilities
of all its words, each given both sides.

The softmax knows the most frequent words, and symbols that rarer ones share.
A rare word has its symbol's probability times its own part of the symbol's
occurrences. The counts behind that stay in a table, which grows with the
corpus and is joined to the words of the documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .arrays import U64, flat, lower_ascii, pieces, word_names, words
from .sums import SUMS, added_up

CLASSES = 64  # and as many words in each; rarer words share the symbols of the last class by hash
WORDS = CLASSES * CLASSES
SIZE = 24  # numbers in a word's vector
AROUND = (-2, -1, 1, 2)
RARE = WORDS - CLASSES  # the first symbol of rare words
ROUNDS, STEP, TOGETHER = 2, 4096, 32
RATE = np.float32(0.35 / 256)  # of a word in a step
SHAPES = {"vectors": (WORDS + 1, SIZE), "places": (4, SIZE), "classes": (SIZE + 1, CLASSES), "inner": (CLASSES, SIZE + 1, CLASSES)}
TOTAL = sum(int(np.prod(s)) for s in SHAPES.values())
BLOCK = 1 << 14


class Model(NamedTuple):
    names: np.ndarray  # of the frequent words, sorted
    ids: np.ndarray
    counts: np.ndarray  # by id
    table: DataFrame  # (name, n) of every word of the corpus
    weights: np.ndarray


def model_parts(flat_weights: np.ndarray) -> dict:
    out, at = {}, 0
    for name, shape in SHAPES.items():
        n = int(np.prod(shape))
        out[name] = flat_weights[at: at + n].reshape(shape)
        at += n
    return out


def first_weights(counts: np.ndarray) -> np.ndarray:
    """Small random vectors; the biases hold the words' own frequencies."""
    weights = (np.random.default_rng(1).standard_normal(TOTAL) * 0.1).astype(np.float32)
    m = model_parts(weights)
    m["places"][:] = 0.5
    m["vectors"][WORDS] = 0  # beyond the text's ends
    per = counts.reshape(CLASSES, CLASSES) + 1.0
    m["classes"][:SIZE], m["inner"][:, :SIZE] = 0, 0
    m["classes"][SIZE] = np.log(per.sum(1) / per.sum())
    m["inner"][:, SIZE] = np.log(per / per.sum(1, keepdims=True))
    return weights


def word_ids(text: np.ndarray, offsets: np.ndarray, known: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(id of each word, first word of each row, name of each word); known: sorted names."""
    x = lower_ascii(text)
    starts, ends, first = words(x, offsets)
    names = word_names(x, starts, ends)
    at = np.searchsorted(known, names)
    at[at == len(known)] = 0
    rare = RARE + (names >> U64(58)).astype(np.int64)
    return (np.where(known[at] == names, ids[at], rare) if len(known) else rare), first, names


def masked_words(first: np.ndarray, turn: int) -> np.ndarray:
    """The words that a round masks; every word is in one of the rounds."""
    place = np.arange(first[-1]) - np.repeat(first[:-1], np.diff(first))
    return np.flatnonzero(place % ROUNDS == turn)


def sides(ids: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The words around each word; WORDS where its text ends."""
    row = np.repeat(np.arange(len(first) - 1), np.diff(first))
    out = np.full((len(ids), 4), WORDS)
    for k, d in enumerate(AROUND):
        a, b = max(0, -d), len(ids) - max(0, d)
        if b > a:
            out[a:b, k] = np.where(row[a:b] == row[a + d: b + d], ids[a + d: b + d], WORDS)
    return out


def softmax(x: np.ndarray) -> np.ndarray:
    """Of each row, in place. Beyond 60 a logit decides alone, so it is cut there
    and can't overflow."""
    np.clip(x, -60, 60, out=x)
    np.exp(x, out=x)
    x *= 1 / x.sum(-1, keepdims=True)
    return x


def by_class(ids: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    own = (ids // CLASSES).astype(np.uint8)
    order = np.argsort(own, kind="stable")
    cuts = np.append(0, np.cumsum(np.bincount(own, minlength=CLASSES)))
    for c in np.flatnonzero(np.diff(cuts)):
        yield int(c), order[cuts[c]: cuts[c + 1]]


def log_likelihood(m: dict, ids: np.ndarray, around: np.ndarray) -> np.ndarray:
    out, near = np.zeros(len(ids)), [m["vectors"] * m["places"][k] for k in range(4)]
    for c, rows in by_class(ids):
        both = np.concatenate([m["classes"], m["inner"][c]], axis=1).T.copy()
        for a in range(0, len(rows), 2048):
            at = rows[a: a + 2048]
            h = np.ones((len(at), SIZE + 1), np.float32)
            h[:, :SIZE] = sum(near[k].take(around[at, k], 0) for k in range(4))
            x = (both @ h.T).reshape(2, CLASSES, len(at))  # the class, and the word within it
            x -= x.max(1, keepdims=True)
            own = x[0, c] + x[1, ids[at] % CLASSES, np.arange(len(at))]
            np.exp(x, out=x)
            out[at] = own - np.log(x.sum(1)).sum(0)
    return out


def learn(m: dict, ids: np.ndarray, around: np.ndarray) -> None:
    """Gradient steps of STEP masked words each.

    A step's words lie in blocks of TOGETHER places, each block for one class,
    so that one stacked product serves all classes. Places left over hold
    zeros, which change nothing.
    """
    vectors, places = m["vectors"], m["places"]
    for a in range(0, len(ids), STEP):
        order = np.argsort((ids[a: a + STEP] // CLASSES).astype(np.uint8), kind="stable")
        own, near = np.divmod(ids[a: a + STEP].take(order), CLASSES), around[a: a + STEP].take(order, 0).T.copy()
        sizes = np.bincount(own[0], minlength=CLASSES)
        blocks = -(-sizes // TOGETHER)
        kind = np.repeat(np.arange(CLASSES), blocks)  # of each block
        at = np.arange(len(order)) + np.repeat(TOGETHER * (np.cumsum(blocks) - blocks) - np.cumsum(sizes) + sizes, sizes)

        beside = [vectors.take(words_there, 0) for words_there in near]
        h = np.zeros((len(kind) * TOGETHER, SIZE + 1), np.float32)
        h[at, :SIZE] = sum(v * p for v, p in zip(beside, places))
        h[at, SIZE] = 1
        h = h.reshape(-1, TOGETHER, SIZE + 1)

        miss = softmax(h @ m["classes"])
        miss[np.arange(len(kind)), :, kind] -= 1
        back = miss @ m["classes"].T
        m["classes"] -= RATE * (h.reshape(-1, SIZE + 1).T @ miss.reshape(-1, CLASSES))
        inner = m["inner"].take(kind, 0)
        miss = softmax(h @ inner)
        miss.reshape(-1, CLASSES)[at, own[1]] -= 1
        back += miss @ inner.swapaxes(1, 2)
        for c, change in zip(kind, RATE * (h.swapaxes(1, 2) @ miss)):
            m["inner"][c] -= change

        back = np.clip(back.reshape(-1, SIZE + 1)[:, :SIZE].take(at, 0), -1, 1)
        changes = (back.T[:, None] * places.T[:, :, None]).reshape(SIZE, -1)
        for k in range(4):
            places[k] -= RATE * np.float32(0.1) * np.einsum("ij,ij->j", back, beside[k])
        vectors -= RATE * np.array([np.bincount(near.ravel(), c, WORDS + 1) for c in changes], np.float32).T
        vectors[WORDS] = 0


def vocabulary(rows: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray, DataFrame]:
    """(sorted names, ids) of the most frequent words, counts by id, and the
    table of all words' counts. Ids follow frequency, so a class holds words
    that are about as frequent."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text, offsets = flat(batch.column("__text"))
            for a, b in pieces(offsets, 1 << 23):
                x = lower_ascii(text[offsets[a]: offsets[b]])
                starts, ends, _ = words(x, offsets[a: b + 1] - offsets[a])
                names, n = np.unique(word_names(x, starts, ends), return_counts=True)
                yield pa.record_batch([pa.array(names.view(np.int64)), pa.array(n)], names=["name", "n"])

    sums = materialize(rows.mapInArrow(counted, "name long, n long").groupBy("name").agg(F.sum("n").alias("n")))
    top = sums.orderBy(F.desc("n"), "name").limit(RARE).collect()
    names = np.array([r.name for r in top], np.int64).view(np.uint64)
    counts = np.zeros(WORDS)
    counts[: len(top)] = [r.n for r in top]
    for r in sums.groupBy(F.shiftrightunsigned("name", 58).alias("symbol")).agg(F.sum("n").alias("n")).collect():
        counts[RARE + r.symbol] = r.n
    counts[RARE:] -= np.bincount((names >> U64(58)).astype(np.int64), counts[: len(top)], CLASSES)
    order = np.argsort(names)
    return names[order], order, counts, sums


def train(docs: DataFrame, text_col: str = "text") -> Model:
    """The model of the texts' words."""
    rows = docs.where(F.col(text_col).isNotNull()).select(F.col(text_col).alias("__text"))
    known, ids, counts, table = vocabulary(rows)
    weights = first_weights(counts)
    for turn in range(ROUNDS):
        def learnt(batches: Iterator[pa.RecordBatch], start: np.ndarray = weights, turn: int = turn) -> Iterator[pa.RecordBatch]:
            own, seen = start.copy(), 0
            m = model_parts(own)
            for batch in batches:
                text, offsets = flat(batch.column("__text"))
                for a, b in pieces(offsets):
                    found, first, _ = word_ids(text[offsets[a]: offsets[b]], offsets[a: b + 1] - offsets[a], known, ids)
                    masked = masked_words(first, turn)
                    learn(m, found[masked], sides(found, first)[masked])
                    seen += len(masked)
            if seen:
                for k in range(0, TOTAL, BLOCK):
                    yield pa.record_batch([[str(k)], [seen], [(own[k: k + BLOCK].astype(np.float64) * seen).tobytes()]], names=["key", "weight", "sums"])

        new = weights.copy()
        for r in added_up(rows.mapInArrow(learnt, SUMS)):
            new[int(r.key): int(r.key) + BLOCK] = np.frombuffer(r.sums) / r.weight
        weights = new
    return Model(known, ids, counts, table, weights)


def score(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id_col, n_words, log_likelihood, per_word) of every row: the sum over
    all its words, and their mean (null without words). A word that the corpus
    doesn't have counts as seen once."""
    known, ids, counts, table, weights = model
    kind = docs.schema[id_col].dataType.simpleString()
    symbols = np.log(counts[RARE:] + 1)  # and one for all words never seen

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = model_parts(weights)
        for batch in batches:
            text, offsets = flat(batch.column("__text"))
            for a, b in pieces(offsets):
                found, first, names = word_ids(text[offsets[a]: offsets[b]], offsets[a: b + 1] - offsets[a], known, ids)
                each, rare = log_likelihood(m, found, sides(found, first)), found >= RARE
                each[rare] -= symbols[found[rare] - RARE]
                total = np.diff(np.append(0, np.cumsum(each))[first])
                cuts = np.append(0, np.cumsum(rare))[first]
                yield pa.record_batch([batch.column("__id").slice(a, b - a), pa.array(np.diff(first)), pa.array(total),
                                       pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(names[rare].view(np.int64)))],
                                      names=["__id", "n_words", "total", "rare"])

    rows = docs.select(F.col(id_col).alias("__id"), F.col(text_col).alias("__text"))
    rows = materialize(rows.mapInArrow(run, f"__id {kind}, n_words long, total double, rare array<long>").withColumn("row", F.monotonically_increasing_id()))
    # A rare word's own count; the logarithm of 1 adds nothing.
    own = rows.select("row", F.explode("rare").alias("name")).join(table.where("n > 1"), "name").groupBy("row").agg(F.sum(F.log("n")).alias("own"))
    out = rows.drop("rare").join(own, "row", "left").withColumn("log_likelihood", F.col("total") + F.coalesce("own", F.lit(0.0)))
    return out.select(F.col("__id").alias(id_col), "n_words", "log_likelihood", F.expr("if(n_words > 0, log_likelihood / n_words, null)").alias("per_word"))
