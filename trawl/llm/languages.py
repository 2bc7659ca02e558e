"""The languages of a text, found as a mixture.

Every language has a profile, the frequencies of its byte trigrams. A text may
mix languages: expectation maximisation estimates the share of each from how
likely the profiles make its words. More languages always fit better, so sets
of languages are compared by likelihood less a penalty for each member; the
text's language is the largest share of the best set.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .arrays import flat, lower_ascii, pieces
from .sums import SUMS, added_up

BINS = 1 << 16
BLOCK = 1 << 12
ROUNDS = 5
PENALTY = 3.0  # log-likelihood that one more language must gain, and again half the log of the words
LETTER = np.zeros(256, bool)
LETTER[list(range(97, 123)) + list(range(0x80, 0x100))] = True


def trigrams(text: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(bin of each trigram, first trigram of each word, row of each word).

    Words are runs of letters, lower-cased in ASCII, with a blank around."""
    out = np.full(len(text) + len(offsets), 32, np.uint8)  # a blank before and after each row
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    x = lower_ascii(text)
    out[np.arange(len(text)) + row + 1] = np.where(LETTER[x], x, 32)
    letter = LETTER[out]
    inner = np.flatnonzero(letter[1:-1])  # trigrams around a letter
    code = out.astype(np.uint32)
    name = code[:-2] * np.uint32(0x9E3779B1) + code[1:-1] * np.uint32(0x85EBCA77) + code[2:] * np.uint32(0xC2B2AE3D)
    first = np.flatnonzero(~letter[inner])  # the middle letter follows a blank
    starts = offsets[:-1] + np.arange(len(offsets) - 1)
    return (name[inner] >> np.uint32(16)).astype(np.int64), first, np.searchsorted(starts, inner[first], "right") - 1


def language_profiles(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> tuple[list[str], np.ndarray]:
    """(languages, log-probability of each trigram bin in each), from all rows
    with a text and a language. The result is BINS numbers a language."""
    rows = labelled.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull()).select(F.col(text_col).alias("__text"), F.col(lang_col).alias("lang"))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = {}
        for batch in batches:
            text, offsets = flat(batch.column("__text"))
            lang = np.array(batch.column("lang").to_pylist(), object)
            for a, b in pieces(offsets):
                bins, first, row = trigrams(text[offsets[a]: offsets[b]], offsets[a: b + 1] - offsets[a])
                own = np.repeat(lang[a:b][row], np.diff(np.append(first, len(bins))))
                for name in set(lang[a:b]):
                    counts[name] = counts.get(name, 0) + np.bincount(bins[own == name], minlength=BINS)
        for name, n in counts.items():
            for k, block in enumerate(n.astype(float).reshape(-1, BLOCK)):
                yield pa.record_batch([[f"{k} {name}"], [int(block.sum())], [block.tobytes()]], names=["key", "weight", "sums"])

    sums = [(*r.key.split(" ", 1), np.frombuffer(r.sums)) for r in added_up(rows.mapInArrow(counted, SUMS))]
    langs = sorted({lang for _, lang, _ in sums})
    counts = np.zeros((len(langs), BINS))
    for k, lang, block in sums:
        counts[langs.index(lang), int(k) * BLOCK: (int(k) + 1) * BLOCK] = block
    return langs, np.log((counts + 0.5) / (counts.sum(1, keepdims=True) + 0.5 * BINS))


def mixture(fit: np.ndarray, row: np.ndarray, n: int) -> np.ndarray:
    """Shares of the languages in each of ``n`` rows. fit: log-likelihood of
    each word in each language; row: the word's row, ascending."""
    k = fit.shape[1]
    top = fit.max(1, keepdims=True)
    like = np.exp(fit - top)
    have = np.flatnonzero(np.bincount(row, minlength=n))
    begin = np.searchsorted(row, have)
    words = np.maximum(np.bincount(row, minlength=n), 1)[:, None]
    add = lambda x: _spread(np.add.reduceat(x, begin, axis=0), have, n)

    def settled(allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        share = allowed / allowed.sum(1, keepdims=True)
        for _ in range(ROUNDS):
            joint = like * share[row]
            total = joint.sum(1, keepdims=True) + 1e-300
            share = add(joint / total) / words
        return share, add(np.log((like * share[row]).sum(1, keepdims=True) + 1e-300))[:, 0]

    allowed = np.ones((n, k))
    if not len(row):
        return allowed / k
    share, value = settled(allowed)
    best, cost = share, PENALTY + 0.5 * np.log(words[:, 0])
    value = value - cost * k
    for size in range(k - 1, 0, -1):  # leave out the smallest share, one after another
        allowed[np.arange(n), np.where(allowed > 0, share, np.inf).argmin(1)] = 0
        share, now = settled(allowed)
        now = now - cost * size
        better = now >= value
        best, value = np.where(better[:, None], share, best), np.where(better, now, value)
    return best


def _spread(x: np.ndarray, at: np.ndarray, n: int) -> np.ndarray:
    out = np.zeros((n, x.shape[1]))
    out[at] = x
    return out


def identify(docs: DataFrame, profiles: tuple[list[str], np.ndarray], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id_col, lang_pred, score, shares) of every row: the language with the
    largest share, that share, and the shares of the chosen set.

    Texts without letters (null and empty ones, too) are ``und`` with score 0,
    and so is every text if no profile was learnt.
    """
    langs, table = profiles
    table = np.ascontiguousarray(table.T.astype(np.float32))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text, offsets = flat(batch.column("__text"))
            for a, b in pieces(offsets):
                own, at = text[offsets[a]: offsets[b]], offsets[a: b + 1] - offsets[a]
                bins, first, row = trigrams(own, at)
                ascii_letters = np.append(0, np.cumsum(((own | 32) >= 97) & ((own | 32) <= 122)))
                known = np.diff(ascii_letters[at]) > 0
                for i in np.flatnonzero(~known & (np.diff(at) > 0)):  # rare: look at each character
                    known[i] = any(c.isalpha() for c in own[at[i]: at[i + 1]].tobytes().decode("utf-8", "replace"))
                known &= bool(langs)
                share = np.zeros((b - a, max(1, len(langs))))
                if langs and len(first):
                    share = mixture(np.add.reduceat(table[bins], first, axis=0).astype(np.float64), row, b - a)
                best = share.argmax(1)
                yield pa.record_batch([
                    batch.column("__id").slice(a, b - a), pa.array([langs[k] if ok else "und" for k, ok in zip(best, known)], pa.string()),
                    pa.array(np.where(known, np.minimum(share.max(1), 1.0), 0.0)),
                    pa.array([[(langs[k], x[k]) for k in np.flatnonzero(x > 0.005)] if ok else [] for x, ok in zip(share, known)], pa.map_(pa.string(), pa.float64()))],
                    names=["__id", "lang_pred", "score", "shares"])

    rows = docs.select(F.col(id_col).alias("__id"), F.col(text_col).alias("__text"))
    kind = docs.schema[id_col].dataType.simpleString()
    return rows.mapInArrow(run, f"__id {kind}, lang_pred string, score double, shares map<string,double>").withColumnRenamed("__id", id_col)
